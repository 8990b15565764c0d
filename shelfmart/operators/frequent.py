"""Find frequent values (heavy hitters) without grouping by every distinct value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_FREQUENT_VALUE = 32
MIN_SHARE = 1e-5


def find_frequent_values(df: DataFrame, col_name: str, share: float) -> DataFrame:
    """Return the values in at least ``share`` of the non-null rows, with their exact ``count``.

    The first pass counts rows in a fixed number of hash buckets. Only a bucket that meets the
    threshold can contain a frequent value, so the second pass groups only those buckets' values.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_SHARE} and 1")
    num_buckets = math.ceil(_BUCKETS_PER_FREQUENT_VALUE / share)
    bucketed_df = df.select(
        col_name, F.pmod(F.xxhash64(col_name), F.lit(num_buckets)).alias("_cell")
    ).dropna()
    meets_threshold = F.col("count") / F.col("_rows") >= share
    # At most 1 / share buckets meet the threshold, which bounds the broadcast size.
    candidate_buckets = (
        bucketed_df.groupBy("_cell")
        .count()
        .withColumn("_rows", F.sum("count").over(Window.partitionBy()))
        .where(meets_threshold)
        .drop("count")
    )
    return (
        bucketed_df.join(F.broadcast(candidate_buckets), "_cell")
        .groupBy(col_name, "_rows")
        .count()
        .where(meets_threshold)
        .drop("_rows")
    )
