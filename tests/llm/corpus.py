"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.vocabulary import SPLIT_PATTERN, Ranks
from tests.builders import make_df
from tests.comparison import assert_rows_equal

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key copies size rate target blob findings version measures fingerprint component "
    "count term tokens position digest node ids _place _cell a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two Words",
    "It's 12,345 o'clock!!  We'll see…\n\n\nÉté İ ΑΣ ß e\u0301 \u0301 😀😀 中文没有空格 ",
    "no\u00a0break\u2003em\x1cfile\x85next\u2028line \x00 nul\ufeff",
    "<|endoftext|> same same same same same",
]


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    syllables = "an ble con de er fi gor ha in jo ka lu men no or pre qui re st tion un ve".split()
    vocabulary_rng = random.Random(0)
    rng = random.Random(seed)
    vocabulary = [
        "".join(vocabulary_rng.choices(syllables, k=1 + min(rank, 60) // 30))
        for rank in range(3000)
    ]
    sampled_words = rng.choices(
        vocabulary, [1 / (rank + 5) for rank in range(len(vocabulary))], k=n_words
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in sampled_words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with unusual and very long texts, null IDs and duplicates."""
    rows = [(n, text, "ab"[n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS, start=-2)]
    rows += [
        (20, generate_text(70_000), None),
        (None, generate_text(80, 1), "a"),
        (None, generate_text(90, 2), None),
    ]
    return [
        *rows,
        (21, generate_text(70, 3), "b"),
        *[(21, generate_text(60, 4), "b")] * 2,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows, adding columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )


def make_tiktoken_encoder(ranks: Ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches a DuckDB query over the documents, ignoring extra columns."""
    connection = duckdb.connect()
    connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
        "documents"
    )
    expected = connection.sql(sql)
    assert_rows_equal(actual_df.select(*expected.columns), expected.fetchall())
