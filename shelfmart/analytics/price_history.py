"""Each product's price history as validity intervals (SCD Type 2).

A hot product has too many timestamps for one task to process. Its history is therefore split into
time buckets that are collapsed into intervals independently. Only the first and last intervals of
a bucket can extend into an adjacent one, so only those two take part in the per-product merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    has_timestamp,
    has_product_name,
    has_valid_price,
)
from shelfmart.functions.times import time_bucket
from shelfmart.operators.joins import join_groups
from shelfmart.schemas import NAME_COLUMN, PRICE_COLUMN
from shelfmart.workspace import materialize

_COLUMNS = [
    NAME_COLUMN,
    "version_number",
    "price",
    "valid_from",
    "valid_to",
    "instants",
]


def _build_intervals_per_time_bucket(
    listings: DataFrame, bucket_seconds: int
) -> DataFrame:
    """Build constant-price intervals, numbered from 0 within each time bucket.

    The last interval in a bucket has a null ``valid_to``.
    """
    bucket_window = Window.partitionBy(NAME_COLUMN, "slot")
    ordered_window = bucket_window.orderBy("collected_at")
    return (
        listings.where(has_product_name() & has_timestamp() & has_valid_price())
        .groupBy(NAME_COLUMN, "collected_at")
        .agg(F.min(PRICE_COLUMN).alias("price"))
        .withColumn("slot", time_bucket("collected_at", bucket_seconds))
        .withColumn(
            "change", F.when(F.col("price") != F.lag("price").over(ordered_window), 1)
        )
        .withColumn("stretch", F.count("change").over(ordered_window))
        .groupBy(NAME_COLUMN, "slot", "stretch", "price")
        .agg(F.min("collected_at").alias("valid_from"), F.count("*").alias("instants"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(bucket_window.orderBy("stretch"))
        )
    )


def build_price_intervals(listings: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Return one row per product and constant-price interval, using the lowest price per timestamp.

    ``valid_to`` is the start of the next interval, and null for the current one. The result does
    not depend on ``bucket_seconds``.
    """
    intervals = materialize(_build_intervals_per_time_bucket(listings, bucket_seconds))
    is_first_in_bucket = F.col("stretch") == 0
    is_boundary = is_first_in_bucket | F.isnull("valid_to")

    product_window = Window.partitionBy(NAME_COLUMN).orderBy("valid_from")
    price_changed = ~F.col("price").eqNullSafe(F.lag("price").over(product_window))
    version_increment = F.when(
        is_first_in_bucket, price_changed.cast("bigint")
    ).otherwise(F.col("stretch"))
    next_start = F.coalesce("valid_to", F.lead("valid_from").over(product_window))
    boundary_intervals = (
        intervals.where(is_boundary)
        .withColumns({"versions_ahead": version_increment, "valid_to": next_start})
        .withColumn("version_number", F.sum("versions_ahead").over(product_window))
    )
    merged_intervals = boundary_intervals.groupBy(
        NAME_COLUMN, "version_number", "price"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("instants").alias("instants"),
    )

    # Derive the interior intervals' versions from the version of their bucket's last interval.
    base_version = (F.col("version_number") - F.col("stretch")).alias("opening_version")
    bucket_versions = boundary_intervals.where(F.col("stretch") > 1).select(
        NAME_COLUMN, "slot", base_version
    )
    interior_intervals = join_groups(
        intervals.where(~is_boundary), bucket_versions, [NAME_COLUMN, "slot"]
    ).withColumn("version_number", F.col("opening_version") + F.col("stretch"))
    return merged_intervals.select(*_COLUMNS).unionByName(
        interior_intervals.select(*_COLUMNS)
    )
