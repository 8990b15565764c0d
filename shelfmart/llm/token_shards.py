"""Read and write a tokenized corpus as Simple-8b binary shards, sorted by ascending ``doc_id``.

A directory contains ``.s8b`` shards, whose names sort in corpus order, and a Parquet ``manifest``
listing them. A shard is ``MAGIC`` followed by frames of whole documents. All numbers are
little-endian, and each section of a frame is padded to a multiple of eight bytes:

    lengths    four uint64: the number of entries in each of the sections below
    documents  int64 id, uint32 token count, uint32 validity flag (0 if the id is null, else 1)
    offsets    uint32 word offset and uint32 escape offset of each block, followed by the totals
    words      uint64
    escapes    uint32

Each task attempt writes a uniquely named shard, and only shards listed in the manifest, which Spark
commits last, are valid. This makes writes safe under task failure, retry and speculative execution.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmart.llm import simple8b
from shelfmart.llm.batches import lengths_to_offsets, rebatch_by_bytes
from shelfmart.llm.rows import document_id, text_or_empty
from shelfmart.llm.word_encoder import WordEncoder
from shelfmart.sources import files

MAGIC = b"S8BTOK01"

_MANIFEST_SCHEMA = "shard string, n_documents long, n_tokens long"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")])
_FRAME_DTYPES = (
    _DOCUMENT_DTYPE,
    np.dtype(("<u4", 2)),
    np.dtype("<u8"),
    np.dtype("<u4"),
)

_ENCODE_BATCH_BYTES = 24 << 20
_FRAME_BYTES = 2 << 20


def _write_frame(file: BinaryIO, batch: pa.RecordBatch, eos_id: int) -> int:
    """Write a frame with ``eos_id`` after each document and return the number of tokens written."""
    lengths = batch["ids"].value_lengths().to_numpy()
    ids = np.insert(batch["ids"].flatten().to_numpy(), np.cumsum(lengths), eos_id)
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0)
    documents["has_id"] = batch["doc_id"].is_valid()
    documents["n_tokens"] = lengths + 1

    sections = (documents, *simple8b.pack(ids))
    file.write(np.array([len(section) for section in sections], "<u8").tobytes())
    for section, dtype in zip(sections, _FRAME_DTYPES):
        data = section.astype(dtype.base).tobytes()
        file.write(data + bytes(-len(data) % 8))
    return len(ids)


def read_frames(file: BinaryIO) -> Iterator[tuple[np.ndarray, simple8b.PackedIds]]:
    """Yield the documents and packed ids of each frame in an open shard. Needs no Spark session."""

    def read_section(count: int, dtype: np.dtype) -> np.ndarray:
        size = count * dtype.itemsize
        return np.frombuffer(file.read(size + -size % 8), dtype, count)

    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("this is not a token shard")
    while header := file.read(8 * len(_FRAME_DTYPES)):
        counts = np.frombuffer(header, "<u8", len(_FRAME_DTYPES)).tolist()
        documents, *packed = map(read_section, counts, _FRAME_DTYPES)
        yield documents, simple8b.PackedIds(*packed)


def _resolve_arrow_uri(spark: SparkSession, directory: str) -> str:
    """Convert a directory path to a URI accepted by PyArrow file systems."""
    return quote(files.qualify_path(spark, directory), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def write_token_shards(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    by_word: bool = False,
) -> None:
    """Encode each text in full without special tokens, append ``eos_id`` and write the shards.

    ``by_word`` is several times faster for compatible tokenizers; see :class:`WordEncoder`.

    Null text is treated as empty and yields only ``eos_id``. Null ids sort last, ties are broken by
    text hash, and duplicate rows are preserved. Other columns are ignored. The texts are shuffled
    once. Fails if the directory already contains a manifest.
    """
    spark = docs.sparkSession
    uri = _resolve_arrow_uri(spark, directory)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(broadcast_tokenizer.value)
        encode = encoder.by_word if by_word else encoder.whole
        task = TaskContext.get()
        file_system, root = FileSystem.from_uri(uri)
        shard = f"shard-{task.partitionId():08d}-{task.taskAttemptId()}.s8b"
        n_documents = n_tokens = 0
        with file_system.open_output_stream(f"{root}/{shard}") as file:
            file.write(MAGIC)
            for batch in rebatch_by_bytes(batches, _ENCODE_BATCH_BYTES):
                encoded = {"doc_id": batch["doc_id"], "ids": encode(batch["text"])}
                frames = rebatch_by_bytes([pa.record_batch(encoded)], _FRAME_BYTES)
                n_tokens += sum(_write_frame(file, frame, eos_id) for frame in frames)
                n_documents += len(batch)
        yield pa.record_batch(
            {"shard": [shard], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )

    # Duplicate rows are interchangeable, so salt by source partition to spread them across shards.
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    texts = docs.select(
        document_id(), text_or_empty(), F.spark_partition_id().alias("origin")
    )
    files.make_folder(spark, directory)
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{directory}/manifest"
    )


def _decode_shard(file: BinaryIO, start: int) -> Iterator[pa.RecordBatch]:
    for documents, packed in read_frames(file):
        offsets = lengths_to_offsets(documents["n_tokens"])
        arrays = (4 * offsets).astype(np.int32), simple8b.unpack(packed).astype(
            "<u4", copy=False
        )
        buffers = [None, *map(pa.py_buffer, arrays)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["has_id"] == 0
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(documents), buffers),
            }
        )
        start += int(offsets[-1])


def read_token_shards(spark: SparkSession, directory: str) -> DataFrame:
    """Read shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds its token ids, including
    EOS, as little-endian uint32. Fails if a shard's document count does not match the manifest.
    """
    uri = _resolve_arrow_uri(spark, directory)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            n_remaining = entry["n_documents"]
            with file_system.open_input_stream(f"{root}/{entry['shard']}") as file:
                for documents in _decode_shard(file, entry["start"]):
                    n_remaining -= len(documents)
                    yield documents
            if n_remaining:
                raise ValueError(f"{entry['shard']} does not match the manifest")

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.escape_glob(f"{directory}/manifest")
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards = manifest.withColumn("start", start).repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
