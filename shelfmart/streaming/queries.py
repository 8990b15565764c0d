"""Run the streaming jobs to completion on an archive directory and return their output tables."""

from __future__ import annotations

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.plans.batch import rebuild_star
from shelfmart.plans.mart import Mart
from shelfmart.sources.files import iter_entries, exists
from shelfmart.sources.tables import (
    read_listings,
    read_table,
    read_tables,
    stream_table,
)
from shelfmart.sources.zone import read_zone
from shelfmart.streaming.notifications import RebuildTriggers
from shelfmart.streaming.raw_listings import ListingArchive, UnknownProducts
from shelfmart.streaming.sightings import (
    CrawlSessions,
    LatestPrices,
    MonthlySnapshot,
    PriceDropAlerts,
)
from shelfmart.workspace import new_scratch_path

_PLANNED_STOP = "planned stop of the recovery drill"


def stream_rebuild_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which storage notifications report new cleaned files."""
    notifications_df = stream_table(spark, data_dir, "storage_notifications")
    return RebuildTriggers(spark, new_scratch_path(spark, "rebuild_triggers")).catch_up(
        notifications_df
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed raw listings into an archive table."""
    listings_df = stream_table(spark, data_dir, "raw_listings")
    return ListingArchive(spark, new_scratch_path(spark, "archive")).catch_up(
        listings_df
    )


def stream_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed product names that are missing from the product dimension."""
    read_products = partial(read_table, spark, data_dir, "dim_product")
    unknown_products = UnknownProducts(
        spark, new_scratch_path(spark, "unknown_products"), read_products
    )
    return unknown_products.catch_up(stream_table(spark, data_dir, "raw_listings"))


def stream_monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly snapshot from streamed listings."""
    listings_df = stream_table(spark, data_dir, "transformed_listings")
    return MonthlySnapshot(spark, new_scratch_path(spark, "monthly_snapshot")).catch_up(
        listings_df
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's latest, lowest and highest price from streamed listings."""
    listings_df = stream_table(spark, data_dir, "transformed_listings")
    return LatestPrices(spark, new_scratch_path(spark, "latest_prices")).catch_up(
        listings_df
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when streamed listings set a product's all-time low price."""
    listings_df = stream_table(spark, data_dir, "transformed_listings", bounded=False)
    return PriceDropAlerts(
        spark, new_scratch_path(spark, "price_drop_alerts")
    ).catch_up(listings_df)


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streamed listings into crawl sessions per category."""
    listings_df = stream_table(spark, data_dir, "transformed_listings")
    return CrawlSessions(spark, new_scratch_path(spark, "crawl_sessions")).catch_up(
        listings_df
    )
