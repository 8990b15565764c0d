"""Tests for Simple-8b encoding and token shard files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from shelfmart.llm import queries, simple8b
from shelfmart.llm.tables import get_tokenizer_path
from shelfmart.llm.token_shards import (
    read_frames,
    read_token_shards,
    write_token_shards,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows


def encode_to_token_bytes(texts: list[str | None], tokenizer_name: str) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def test_packed_words_match_hand_computed_values():
    ids = [0] * 240 + [1, 2, 2**32 - 1, *[1] * 27, 70_000, 40_000]
    packed = simple8b.pack(np.array(ids, np.uint32))
    word_with_escape = 3 << 60 | int("01" * 27 + "11" + "10" + "01", 2)
    assert packed.words.tolist() == [
        0,
        word_with_escape,
        14 << 60 | 40_000 << 30 | 70_000,
    ]
    assert packed.escapes.tolist() == [2**32 - 1]


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 1025, 20_000])
def test_simple8b_round_trips_full_arrays_and_slices(size):
    rng = np.random.default_rng(size)
    bit_widths = np.resize(np.arange(33).repeat(400), size)
    bit_widths[rng.random(size) < 0.002] = 32
    ids = rng.integers(0, 2**bit_widths).astype(np.uint32)
    packed = simple8b.pack(ids)
    assert np.array_equal(simple8b.unpack(packed), ids)
    for start, stop in np.sort(rng.integers(0, size + 1, (20, 2))).tolist():
        assert np.array_equal(simple8b.unpack(packed, start, stop), ids[start:stop])
    assert size < 20_000 or (
        len(set(packed.words >> 60)) >= 15 and len(packed.escapes) > 5
    )


def test_corpus_is_stored_in_doc_id_order(spark, shop_archive, corpus_texts):
    doc_ids, texts = zip(*sorted(corpus_texts.items()))
    token_bytes = encode_to_token_bytes(texts, queries.WORD_TOKENIZER)
    counts = [len(ids) // 4 for ids in token_bytes]
    expected = zip(
        doc_ids, accumulate(counts, initial=0), counts, map(zlib.crc32, token_bytes)
    )
    assert_rows_equal(queries.token_shard_index(spark, shop_archive), expected)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(spark, tmp_path, configure, name, by_word):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    shard_dir, (doc_ids, texts, _) = tmp_path / "token shards", zip(
        *make_edge_case_rows()
    )
    docs_df = documents(spark, make_edge_case_rows())
    write_token_shards(
        docs_df, str(shard_dir), get_tokenizer_path(name), 1, by_word=by_word
    )
    actual = sorted(
        read_token_shards(spark, str(shard_dir)).collect(), key=lambda row: row.start
    )
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in actual],
        zip(doc_ids, encode_to_token_bytes(texts, name)),
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]

    stored_counts = []
    for shard in sorted(shard_dir.glob("*.s8b")):
        with shard.open("rb") as file:
            stored_counts += [
                count for frame, _ in read_frames(file) for count in frame["n_tokens"]
            ]
    assert stored_counts == [row.n_tokens for row in actual]


def test_accepts_empty_corpus_and_rejects_overwrites_and_truncated_shards(
    spark, tmp_path
):
    def write_shards(dir_name: str, rows: list) -> str:
        path = str(tmp_path / dir_name)
        write_token_shards(
            documents(spark, rows), path, get_tokenizer_path(queries.WORD_TOKENIZER), 1
        )
        return path

    assert read_token_shards(spark, write_shards("none", [])).isEmpty()
    shard_dir = write_shards("one", [(1, "text")])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards("one", [(2, "other")])
    (shard,) = (tmp_path / "one").glob("*.s8b")
    shard.write_bytes(shard.read_bytes()[:8])
    with pytest.raises(PythonException, match="does not match the manifest"):
        read_token_shards(spark, shard_dir).collect()
