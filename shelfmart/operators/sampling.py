"""Exact-size stratified sampling that is deterministic for a given set of rows and seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.hashing import row_hash, hash_to_unit_interval
from shelfmart.functions.numbers import integer_divide
from shelfmart.operators.joins import join_groups
from shelfmart.operators.ranking import first_per_group


def _allocate_quotas(
    df: DataFrame, strata: Sequence[str], balance_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Allocate each stratum's sample across ``balance_col`` values in proportion to row counts.

    Quotas are rounded using a random offset, so every row has the same inclusion probability.
    """
    window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(window)
    cumulative_count = F.sum("count").over(window.orderBy(balance_col))
    num_sampled = F.least(stratum_size, F.lit(sample_size))
    offset = F.pmod(row_hash(strata, seed), stratum_size)

    def cumulative_quota(row_count: Column) -> Column:
        return integer_divide(row_count * num_sampled + offset, stratum_size)

    quota = cumulative_quota(cumulative_count) - cumulative_quota(
        cumulative_count - F.col("count")
    )
    return (
        df.groupBy(*strata, balance_col)
        .count()
        .select(
            *strata,
            balance_col,
            quota.alias("_quota"),
            (stratum_size / num_sampled).alias("sample_weight"),
        )
    )


def _assign_priorities(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Assign each row an exponentially distributed ``_priority``; the lowest are sampled.

    At most ``sample_size`` duplicates of a row can be sampled, so only their lowest priorities
    are generated. The gap between consecutive priorities is also exponential, divided by the
    number of remaining copies.
    """
    num_copies = F.col("count")
    copy_index = F.col("_copy")

    def add_gap(priority: Column, index: Column) -> Column:
        return priority - F.log(hash_to_unit_interval(F.xxhash64("_hash", index))) / (
            num_copies - index + 1
        )

    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("_hash", row_hash(df.columns, seed))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least(num_copies, F.lit(sample_size)))),
        )
        .withColumn(
            "_priority",
            F.aggregate(F.sequence(F.lit(1), copy_index), F.lit(0.0), add_gap),
        )
        .select(*df.columns, "_priority")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], balance_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, keeping smaller strata whole.

    Rows in a stratum are equally likely to be sampled, and ``sample_weight`` is the number of rows
    each one represents. The proportions of ``balance_col`` values are preserved to within one row.
    """
    group_cols = [*strata, balance_col]
    candidates = first_per_group(
        _assign_priorities(df, sample_size, seed),
        group_cols,
        ["_priority"],
        sample_size,
    )
    return (
        join_groups(
            candidates,
            _allocate_quotas(df, strata, balance_col, sample_size, seed),
            group_cols,
        )
        .where(F.col("place") <= F.col("_quota"))
        .select(*df.columns, "sample_weight")
    )
