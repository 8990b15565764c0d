"""Batch jobs that run on an archive directory. Each builds a new mart and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.joins import union_all
from shelfmart.plans import batch, dimensions, guarded_clean, incremental
from shelfmart.plans.mart import Mart
from shelfmart.quality.reconciliation import count_rows_per_layer
from shelfmart.schemas import LONG, ZONE_SCHEMA, extend_schema
from shelfmart.sources import tables
from shelfmart.sources.curated import CuratedStar
from shelfmart.sources.jdbc import named_or_rehearsal_warehouse
from shelfmart.sources.parquet import create_empty_df, overwrite_and_read
from shelfmart.sources.tables import (
    read_listings,
    read_star,
    read_tables,
    read_whole_feed,
)
from shelfmart.sources.zone import read_zone
from shelfmart.workspace import materialize


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full raw feed and write it to an empty transformed zone."""
    mart = Mart.scratch(spark)
    batch.clean(read_whole_feed(spark, data_dir), mart.zone)
    return read_zone(spark, mart.zone)


def clean_into_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full raw feed and overwrite only its month partitions in the archived zone."""
    mart = Mart.scratch(spark, read_listings(spark, data_dir))
    batch.clean(read_whole_feed(spark, data_dir), mart.zone)
    return read_zone(spark, mart.zone)


def hold_shrinking_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed into the archived zone, holding months that would lose over half their rows."""
    mart = Mart.scratch(spark, read_listings(spark, data_dir))
    return guarded_clean.clean_with_row_count_guard(
        mart, "archive", read_whole_feed(spark, data_dir)
    )


def replace_delivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deliveries in order, overwriting the months each contains, and return the zone."""
    mart = Mart.scratch(spark, read_listings(spark, data_dir))
    inputs = read_tables(spark, data_dir, "raw_listings", "deliveries")
    batch.replace_delivered_months(*inputs, mart.zone)
    return read_zone(spark, mart.zone)


def split_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the zone into the curated star schema and return the union of its three tables."""
    mart = Mart.scratch(spark, read_listings(spark, data_dir))
    batch.split(mart)
    return mart.curated.read().stacked()


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived star schema into a new warehouse twice and return the unioned tables."""
    warehouse = Mart.scratch(spark).warehouse
    star = CuratedStar(spark, data_dir, tables.SUFFIX).read_as_found()
    warehouse.load(star)
    warehouse.load(star)
    return warehouse.read().stacked()


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt a run twice, finish it, and return monthly row counts per layer."""
    mart = Mart.scratch(spark, read_listings(spark, data_dir))
    batch.BatchRun(mart, feeds={}).finish()

    feeds = {"archive": read_whole_feed(spark, data_dir)}
    for stop_after in ("zone/archive", "dimensions", None):
        for stage in batch.BatchRun(mart, feeds, run_id="drill").steps():
            if stage == stop_after:
                break
    return count_rows_per_layer(
        read_zone(spark, mart.zone), mart.curated.read(), mart.warehouse.read()
    )


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the star schema for the raw feed's months and return the changes."""
    mart = Mart.scratch(spark, read_listings(spark, data_dir))
    batch.rebuild_star(mart, fact_by_month=True)
    return incremental.refresh_changed_months(mart, read_whole_feed(spark, data_dir))


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the zone, keyed on product and timestamp, and return the zone."""
    mart = Mart.scratch(spark, read_listings(spark, data_dir))
    inputs = read_tables(spark, data_dir, "raw_listings", "deliveries")
    incremental.upsert_observations(mart, *inputs)
    return read_zone(spark, mart.zone, incremental.MERGED_ZONE_SCHEMA)


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone's observations into the product dimension, keeping one row per name."""
    inputs = read_tables(spark, data_dir, "dim_product", "transformed_listings")
    return overwrite_and_read(
        dimensions.upsert_dim_product(*inputs), Mart.scratch(spark).folder("products")
    )


def star_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema with surrogate keys; return each product's key and fact row count."""
    mart = Mart.scratch(spark)
    products, fact = dimensions.build_star_with_surrogate_keys(
        read_listings(spark, data_dir)
    )
    products = overwrite_and_read(products, mart.folder("keyed/dim_product"))
    fact = overwrite_and_read(fact, mart.folder("keyed/fact_sales"))
    fact_counts = fact.groupBy("product_key").agg(F.count("*").alias("fact_rows"))
    return products.join(fact_counts, "product_key").select(
        *products.columns, "fact_rows"
    )
