"""From raw documents to token ids: filter, deduplicate, mask secrets, mix and encode.

This file belongs to the package ``shelfmart.llm``. Every stage takes ``(spark, docs, sf_dir)`` and
processes the full output of the previous stage. All but the last preserve their input columns,
whatever their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.llm.compression_bands import filter_by_quality
from shelfmart.llm.merge_replay import encode_documents
from shelfmart.llm.mixing import mix_sources
from shelfmart.llm.queries import standard_ranks, standard_recipe
from shelfmart.llm.secret_ledger import SecretLedger
from shelfmart.llm.simhash import drop_near_duplicates
from shelfmart.llm.tables import read_documents
from shelfmart.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents, including null and empty texts."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every secret. No rows are dropped, and rows without secrets are unchanged."""
    return SecretLedger.scratch(spark).redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words.

    Repeated rows keep their id. Documents without words are dropped.
    """
    return mix_sources(docs, standard_recipe())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, into ``doc_id``, ``n_tokens`` and ``ids``.

    Null text produces no token ids.
    """
    return encode_documents(docs, standard_ranks())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, storing each result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
