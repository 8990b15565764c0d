"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Texts are read once. Fingerprints are deduplicated before the search, so a group of exact duplicates
costs no more than a single document.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.gray_index import link_fingerprints
from shelfmart.llm.rows import (
    ROW_KEY,
    document_id,
    replicate_rows,
    row_key,
    text_or_empty,
)
from shelfmart.operators.components import connected_components
from shelfmart.operators.joins import join_groups
from shelfmart.workspace import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hash_bytes = np.fromiter(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_BATCH].ravel())
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)).tobytes(), "big", signed=True
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute SimHash: the bits set in over half the XXH64 hashes of a text's word shingles.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than
    ``shingle_words`` forms a single shingle; null text or text with no words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64()
        )

    return simhash_texts(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return the ``fingerprint`` and near-duplicate group of each row in ``docs``.

    Groups are connected components, linking fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest ``doc_id``, null only if all its ids are null;
    ``component`` is one of its fingerprints and is never null. Null text is treated as empty and
    matched normally. Duplicate rows share a group, and other columns are ignored unless listed in
    ``carry``.
    """
    hashed = docs.select(
        document_id(),
        simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        *carry,
    )
    hashed = materialize_as_parquet(hashed, "simhashes")
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    edges = link_fingerprints(distinct.select("fingerprint"), max_distance)
    labelled = distinct.join(
        connected_components(edges, "fingerprint", ["hub"]), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    labelled = materialize_as_parquet(labelled, "simhash_components")
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    groups = join_groups(labelled.drop("doc_id"), component_ids, ["component"])
    return join_groups(hashed, groups, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by row hash, and
    identical rows are deduplicated.
    """
    first_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW_KEY))[ROW_KEY]
    groups = group_near_duplicates(docs, shingle_words, max_distance, carry=[row_key()])
    copy_counts = groups.groupBy("component").agg(
        first_key.alias(ROW_KEY), F.lit(1).alias("copies")
    )
    return replicate_rows(docs, copy_counts, most=1)
