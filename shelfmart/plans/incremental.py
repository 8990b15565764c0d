"""Incremental updates whose cost scales with the size of a delivery rather than the whole mart."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_timestamp, has_month, has_product_name
from shelfmart.operators.arrivals import ARRIVAL, listed_rows
from shelfmart.operators.cleaning import clean_listings
from shelfmart.operators.joins import union_all
from shelfmart.operators.star import Star, split_star
from shelfmart.plans.mart import Mart
from shelfmart.schemas import (
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    LONG,
    MONTH_COLUMNS,
    NAME_COLUMN,
    STAR_COLUMNS,
    ZONE_SCHEMA,
    StarTable,
    extend_schema,
    require_columns,
)
from shelfmart.session import map_concurrently
from shelfmart.sources.files import Journal
from shelfmart.sources.months import index_months_by_key
from shelfmart.sources.parquet import (
    Partition,
    partition_filter,
    create_empty_df,
    overwrite_partitions,
    overwrite_unpartitioned,
    partition_folder,
    collect_partitions,
)
from shelfmart.sources.zone import parquet_scan, read_months, read_zone, write_zone
from shelfmart.workspace import cached, materialize_with_stats

OBSERVATION_KEY = [NAME_COLUMN, "collected_at"]
MERGED_ZONE_SCHEMA = extend_schema(ZONE_SCHEMA, delivery_id=LONG)


def build_current_star(mart: Mart) -> Star:
    """Build the star schema for the whole zone, scanning only changed months for the dimensions.

    The dimensions come from a persisted index of months per product, which this call refreshes.
    """
    zone_df = read_zone(mart.spark, mart.zone)
    index_path = mart.folder("state/product_months")
    index_df = index_months_by_key(zone_df, DIM_PRODUCT.columns, mart.zone, index_path)
    return split_star(zone_df)._replace(
        dim_product=index_df.drop("months"),
        dim_date=index_df.select(F.inline("months")).distinct(),
    )


def refresh_star(mart: Mart) -> None:
    """Refresh the curated tables and catalog to match a rebuild, even after external zone writes."""
    star = build_current_star(mart)
    mart.curated.write_dimensions(star)
    _publish_fact(mart, star)


def _publish_fact(mart: Mart, star: Star) -> None:
    mart.curated.refresh_fact(star.fact_sales, mart.zone)
    mart.curated.register_as_declared(mart.database)


def _refresh_dimension(
    mart: Mart, table: StarTable, current_df: DataFrame
) -> DataFrame:
    """Sync a stored dimension with ``current_df`` and return the inserted and deleted rows."""
    combined_df = union_all(
        [
            mart.curated.read().rows(table).withColumn("_stored", F.lit(1)),
            current_df.withColumn("_current", F.lit(1)),
        ]
    )
    change_type = F.when(F.count("_stored") == 0, "inserted").when(
        F.count("_current") == 0, "deleted"
    )
    is_changed = F.col("change_type").isNotNull()
    diff_df, change_stats = materialize_with_stats(
        combined_df.groupBy(*table.columns).agg(change_type.alias("change_type")),
        counted=is_changed,
    )
    if change_stats.rows:
        refreshed_df = diff_df.where(~F.col("change_type").eqNullSafe("deleted"))
        overwrite_unpartitioned(
            refreshed_df.select(*table.columns), mart.curated.folder(table)
        )
    return diff_df.where(is_changed).withColumns(
        {"table_name": F.lit(table.name), "row_count": F.lit(1)}
    )


def refresh_months(mart: Mart, months: Collection[Partition]) -> DataFrame:
    """Refresh as in :func:`refresh_star` after ``months`` were delivered and return the changes."""
    star = build_current_star(mart)
    dimension_changes = map_concurrently(
        mart.spark,
        lambda table: _refresh_dimension(mart, table, star.rows(table)),
        DIMENSIONS,
    )
    _publish_fact(mart, star)
    fact_changes = (
        mart.curated.read()
        .fact_sales.where(partition_filter(MONTH_COLUMNS, months))
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {"table_name": F.lit(FACT_SALES.name), "change_type": F.lit("replaced")}
        )
    )
    return union_all([*dimension_changes, fact_changes]).select(
        "table_name",
        NAME_COLUMN,
        "category",
        *MONTH_COLUMNS,
        "change_type",
        "row_count",
    )


def refresh_changed_months(
    mart: Mart, feed: DataFrame, number_mode: str = "strip"
) -> DataFrame:
    """Overwrite the feed's months in the zone, then refresh the star schema and return its changes."""
    with cached(clean_listings(feed, number_mode=number_mode)) as cleaned_df:
        require_columns(cleaned_df.columns, STAR_COLUMNS, "the feed, once cleaned,")
        write_zone(cleaned_df, mart.zone)
        months = collect_partitions(cleaned_df, MONTH_COLUMNS)
    return refresh_months(mart, months)


def _merge_journal(mart: Mart) -> Journal:
    return Journal(mart.spark, mart.folder("state/merged_months"))


def _publish_merge(mart: Mart) -> None:
    """Write the staged merge to the zone, unless it is incomplete or already published."""
    journal = _merge_journal(mart)
    if "_stored" in journal and "_published" not in journal:
        merged_df = parquet_scan(mart.spark, journal.folder)
        overwrite_partitions(merged_df, mart.zone, MONTH_COLUMNS, rebalance=False)
        journal.record("_published")


def _rewrite_months(mart: Mart, merged_df: DataFrame) -> None:
    """Overwrite month partitions with rows derived from them, staging a full copy first."""
    journal = _merge_journal(mart)
    overwrite_partitions(merged_df, journal.folder, MONTH_COLUMNS, keep_others=False)
    journal.record("_stored")
    _publish_merge(mart)


def _remove_mispartitioned_rows(mart: Mart, keys_df: DataFrame) -> None:
    """Delete rows with the given keys from zone partitions that have a null year or month.

    A key's timestamp determines its month, but rows written by other tools may be missing their
    partition values.
    """
    spark, zone_path = mart.spark, mart.zone
    mispartitioned_df = read_zone(spark, zone_path).where(
        ~has_month() & has_timestamp()
    )
    if mispartitioned_df.isEmpty():
        return
    for partition in collect_partitions(
        mispartitioned_df.join(keys_df, OBSERVATION_KEY, "left_semi"), MONTH_COLUMNS
    ):
        remaining_df = read_months(spark, zone_path, [partition]).join(
            keys_df, OBSERVATION_KEY, "left_anti"
        )
        if remaining_df.isEmpty():
            empty_df = create_empty_df(spark, ZONE_SCHEMA).drop(*MONTH_COLUMNS)
            overwrite_unpartitioned(
                empty_df, partition_folder(zone_path, MONTH_COLUMNS, partition)
            )
        else:
            _rewrite_months(mart, remaining_df)


def _keep_latest_arrivals(df: DataFrame) -> DataFrame:
    """Keep the rows from each key's latest arrival. Only keys with multiple arrivals are joined."""
    latest_arrival = F.max(ARRIVAL)
    conflicting_keys, stats = materialize_with_stats(
        df.groupBy(*OBSERVATION_KEY)
        .agg(F.when(F.min(ARRIVAL) < latest_arrival, latest_arrival).alias("_last"))
        .dropna(subset="_last")
    )
    return (
        df.join(stats.join_side(conflicting_keys), OBSERVATION_KEY, "left")
        .where(F.col(ARRIVAL) == F.coalesce("_last", ARRIVAL))
        .drop(ARRIVAL, "_last")
    )


def upsert_observations(
    mart: Mart, raw_listings: DataFrame, deliveries: DataFrame
) -> None:
    """Upsert deliveries into the zone by product and timestamp instead of replacing whole months.

    The latest delivery containing a key supplies all rows for that key, tagged with its
    ``delivery_id``. Rows with an incomplete key are quarantined. Only months with delivered keys
    are rewritten. If the job is interrupted, rerun it before anything else writes to the zone: it
    first recovers the partitions it was overwriting.
    """
    _publish_merge(mart)
    has_key = has_product_name() & has_timestamp()
    delivered_df = listed_rows(raw_listings, deliveries)
    with cached(
        clean_listings(delivered_df, within=["delivery_id", ARRIVAL])
    ) as cleaned_df:
        missing_key_df = cleaned_df.where(~has_key).drop(ARRIVAL)
        overwrite_partitions(
            missing_key_df, f"{mart.quarantine}/keyless_listings", ["delivery_id"]
        )

        valid_df = cleaned_df.where(has_key)
        existing_df = read_months(
            mart.spark, mart.zone, collect_partitions(valid_df, MONTH_COLUMNS)
        )
        merged_df = _keep_latest_arrivals(
            union_all([existing_df.withColumn(ARRIVAL, F.lit(0)), valid_df])
        )
        _rewrite_months(mart, merged_df)
        _remove_mispartitioned_rows(mart, valid_df.select(*OBSERVATION_KEY).distinct())
