"""Exact ranks, running minima and medians for groups too large for a single task.

A window function or ``percentile`` processes an entire group in one task. These operators split
the values into narrow bins instead. Work within a bin is distributed by group and bin, and only
one summary row per bin is combined at the group level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmart.functions.numbers import integer_divide
from shelfmart.operators.joins import join_groups
from shelfmart.workspace import materialize_with_stats

# Bins are about 0.1% wide, so prices up to one million span roughly 14,000 bins.
_BINS_PER_LOG_UNIT = 1024


def _band(col_name: str) -> Column:
    """Return a log-scale bin index that is non-decreasing in the column's value."""
    return F.floor(F.signum(col_name) * F.log1p(F.abs(col_name)) * _BINS_PER_LOG_UNIT)


def _preceding_rows_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_preceding(
    count_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    return F.coalesce(
        F.sum(count_col).over(_preceding_rows_window(partition_cols, order_col)),
        F.lit(0),
    )


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return rank statistics for each distinct non-null value in each group.

    ``tied`` counts the group's rows with that value, ``below`` counts rows with a smaller value
    and ``total`` counts all non-null rows. Each input row counts as ``weight`` rows (default 1).
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("tied"))
        .withColumn("_band", _band(value_col))
    )
    bin_stats = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("tied").alias("_rows"))
        .select(
            *keys,
            "_band",
            _sum_preceding("_rows", keys, "_band").alias("_below_band"),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    bin_keys = [*keys, "_band"]
    count_below = F.col("_below_band") + _sum_preceding("tied", bin_keys, value_col)
    return join_groups(value_counts, bin_stats, bin_keys).select(
        *keys, value_col, "tied", count_below.alias("below"), "total"
    )


def median_from_ranks(value_col: str) -> Column:
    """Return an aggregate that computes a group's exact median from :func:`rank_values` output."""
    twice_below = 2 * F.col("below")
    total = F.col("total")
    is_middle_value = (twice_below <= total) & (
        twice_below + 2 * F.col("tied") >= total
    )
    return F.avg(F.when(is_middle_value, F.col(value_col)))


def find_record_lows(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return the rows that set a new running minimum within their group.

    ``order_col`` must be numeric, non-null and unique within a group.
    """
    binned_df = df.withColumn("_band", _band(order_col))
    bin_keys = [*keys, "_band"]
    bin_stats = (
        binned_df.groupBy(*bin_keys)
        .agg(F.min(value_col).alias("_low"))
        .select(
            *bin_keys,
            F.min("_low")
            .over(_preceding_rows_window(keys, "_band"))
            .alias("_low_before_band"),
        )
    )
    previous_min = F.least(
        "_low_before_band",
        F.min(value_col).over(_preceding_rows_window(bin_keys, order_col)),
    )
    return (
        join_groups(binned_df, bin_stats, bin_keys)
        .withColumn("_record", previous_min)
        .where(F.col("_record").isNull() | (F.col(value_col) < F.col("_record")))
        .select(*df.columns)
    )


def _find_median_bins(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two rows per group, with the bin and in-bin position of each middle value.

    ``median`` is populated when the bins' minimum and maximum values are enough to determine it.
    """
    group_window = Window.partitionBy(*keys)
    bin_size, bin_min, bin_max, position, total = map(
        F.col, ("_rows", "_low", "_high", "_place", "value_count")
    )
    known_value = F.when((position == 1) | (bin_min == bin_max), bin_min).when(
        position == bin_size, bin_max
    )
    return (
        binned_df.groupBy(*keys, "_band")
        .agg(
            F.count("*").alias("_rows"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .withColumn("_before", _sum_preceding("_rows", keys, "_band"))
        .withColumn("value_count", F.sum(bin_size).over(group_window))
        .withColumn("_side", F.explode(F.lit([1, 2])))
        .withColumn(
            "_place", integer_divide(total + F.col("_side"), 2) - F.col("_before")
        )
        .where(position.between(1, bin_size))
        .withColumn(
            "median",
            F.when(
                F.count(known_value).over(group_window) == 2,
                F.avg(known_value).over(group_window),
            ),
        )
        .select(*keys, "value_count", "median", "_side", "_band", "_place")
    )


def median_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` of each group, ignoring null values.

    The first pass counts rows per bin, which resolves most groups. For the rest, a second pass
    examines only the values in the median bins. ``df`` is read once per pass, so materialise it
    first if it is expensive to compute.
    """
    binned_df = df.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("_value"), _band(value_col).alias("_band")
    )
    is_unresolved = F.col("median").isNull()
    median_bins, stats = materialize_with_stats(
        _find_median_bins(binned_df, keys).where(is_unresolved | (F.col("_side") == 1)),
        counted=is_unresolved,
    )
    first_pass_df = median_bins.where(~is_unresolved).select(
        *keys, "value_count", "median"
    )
    if not stats.rows:
        return first_pass_df

    position_in_ties = F.col("_place") - _sum_preceding(
        "count", [*keys, "_side"], "_value"
    )
    second_pass_df = (
        join_groups(
            binned_df,
            stats.join_side(median_bins.where(is_unresolved)),
            [*keys, "_band"],
        )
        .groupBy(*keys, "value_count", "_side", "_place", "_value")
        .count()
        .withColumn("_place", position_in_ties)
        .where(F.col("_place").between(1, F.col("count")))
        .groupBy(*keys, "value_count")
        .agg(F.avg("_value").alias("median"))
    )
    return first_pass_df.unionByName(second_pass_df)
