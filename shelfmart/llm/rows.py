"""Shared helpers for corpus operators: text columns, row keys, replication and prefix sums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.hashing import fingerprint

ROW_KEY = "row_key"

_COPIES_PER_CHUNK = 1024


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def row_key() -> Column:
    """Hash all columns into a key. Unlike an id, it is never null and only equal rows share it."""
    return fingerprint("*").alias(ROW_KEY)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Tasks deduplicate locally first, avoiding hot-key skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def explode_copies(df: DataFrame, count_col: str, most: int) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``copy`` index.

    Counts must be positive, and ``most`` is an upper bound on them. If it is large, the copies of
    a single row are generated across multiple tasks.
    """
    last_index = F.col(count_col) - 1
    df = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    )
    if most > _COPIES_PER_CHUNK:
        df = df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    chunk_end = F.least(last_index, F.col("copy") + _COPIES_PER_CHUNK - 1)
    return df.withColumn("copy", F.explode(F.sequence("copy", chunk_end)))


def replicate_rows(df: DataFrame, copy_counts: DataFrame, most: int) -> DataFrame:
    """Emit each distinct row ``copies`` times, joining to ``copy_counts`` on :func:`row_key`.

    This applies a plan computed on row hashes to the full rows. ``most`` is an upper bound on
    ``copies``.
    """
    distinct = deduplicate_by_key(
        df.select(row_key(), F.struct("*").alias("row")), ROW_KEY
    )
    selected = distinct.join(copy_counts.where(F.col("copies") > 0), ROW_KEY)
    return explode_copies(selected, "copies", most).select("row.*")


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum for each entry in ``values``, partitioned by the first key.

    The remaining keys split each group into nested blocks. Rows are ordered by those keys, nulls
    last, and then by ``order_by``. Blocks are summed independently and only their totals are
    combined, so a group of any size is distributed over as many tasks as it has blocks.
    """
    block_key = F.struct(*keys).alias("_block")
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: F.zeroifnull(F.sum(value).over(preceding))
        for name, value in values.items()
    }
    keyed = df.select("*", block_key)
    if len(keys) > 1:
        sums = df.groupBy(*keys).agg(
            *(F.sum(values[name]).alias(f"_{name}") for name in values)
        )
        sum_cols = {name: F.col(f"_{name}") for name in values}
        offsets = with_prefix_sums(
            sums, keys[:-1], [F.asc_nulls_last(keys[-1])], sum_cols
        )
        keyed = keyed.join(offsets.select(block_key, *values), "_block")
        totals = {name: F.col(name) + total for name, total in totals.items()}
    return keyed.withColumns(totals).drop("_block")
