"""Cleaning job with a row count guard that stops a few late rows from overwriting a whole month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.cleaning import clean_listings
from shelfmart.operators.joins import join_groups
from shelfmart.plans.mart import Mart
from shelfmart.schemas import MONTH_COLUMNS, require_columns
from shelfmart.sources.parquet import (
    partition_filter,
    overwrite_partitions,
    collect_partitions,
)
from shelfmart.sources.zone import read_zone, write_zone
from shelfmart.workspace import cached, materialize


def clean_with_row_count_guard(
    mart: Mart,
    feed_name: str,
    feed: DataFrame,
    min_row_ratio: float = 0.5,
    number_mode: str = "strip",
) -> DataFrame:
    """Overwrite only months where the feed has at least ``min_row_ratio`` of the stored row count.

    Rows for the other months are quarantined under ``feed_name``. Returns one row per delivered
    month with ``delivered_rows``, ``stored_rows`` and a ``held`` flag for quarantined months.
    """
    with cached(clean_listings(feed, number_mode=number_mode)) as cleaned_df:
        require_columns(
            cleaned_df.columns, MONTH_COLUMNS, f"{feed_name}, once cleaned,"
        )
        stored_df = read_zone(mart.spark, mart.zone)
        stored_df = stored_df.where(
            partition_filter(
                MONTH_COLUMNS, collect_partitions(cleaned_df, MONTH_COLUMNS)
            )
        )
        stored_counts = stored_df.groupBy(*MONTH_COLUMNS).agg(
            F.count("*").alias("stored_rows")
        )
        delivered_counts = cleaned_df.groupBy(*MONTH_COLUMNS).agg(
            F.count("*").alias("delivered_rows")
        )
        month_stats = materialize(
            join_groups(delivered_counts, stored_counts, MONTH_COLUMNS, "left")
            .fillna({"stored_rows": 0})
            .withColumn(
                "held", F.col("delivered_rows") < min_row_ratio * F.col("stored_rows")
            )
        )

        is_quarantined = partition_filter(
            MONTH_COLUMNS, collect_partitions(month_stats.where("held"), MONTH_COLUMNS)
        )
        overwrite_partitions(
            cleaned_df.where(is_quarantined),
            f"{mart.quarantine}/held_months/{feed_name}",
            MONTH_COLUMNS,
        )
        write_zone(cleaned_df.where(~is_quarantined), mart.zone)
    return month_stats
