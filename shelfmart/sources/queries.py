"""Run the readers and writers on an archive directory, writing output to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.text import column
from shelfmart.operators.joins import union_all
from shelfmart.schemas import FEED_COLUMNS, LONG, STAR_TABLES, TEXT, build_schema
from shelfmart.sources import tables, warehouse, zone
from shelfmart.sources.catalog import Database
from shelfmart.sources.curated import CuratedStar
from shelfmart.sources.parquet import create_empty_df
from shelfmart.sources.tables import read_fact, read_listings, read_star, read_tables
from shelfmart.workspace import materialize, new_scratch_path


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> warehouse.Warehouse:
    scratch_warehouse = warehouse.Warehouse(Database.scratch(spark))
    scratch_warehouse.load(read_star(spark, data_dir))
    return scratch_warehouse


def stored_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned zone partitioned by month and read it back using partition discovery."""
    zone_path = new_scratch_path(spark, "zone")
    zone.write_zone(read_listings(spark, data_dir), zone_path)
    return zone.parquet_scan(spark, zone_path)


def stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three star schema tables to the curated layer, read them back and union them."""
    curated = CuratedStar(spark, new_scratch_path(spark, "curated"))
    curated.write(read_star(spark, data_dir))
    return curated.read().stacked()


def register_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive's star schema as external catalog tables and describe them."""
    database = Database.scratch(spark)
    table_names = CuratedStar(spark, data_dir, tables.SUFFIX).register(database)
    return union_all(map(database.describe, table_names))


def warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a loaded warehouse's columns and counts after rerunning its idempotent table creation."""
    scratch_warehouse = _loaded_warehouse(spark, data_dir)
    scratch_warehouse.create_tables()
    return union_all(
        scratch_warehouse.database.describe(table.name) for table in STAR_TABLES
    )


def emptied_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse table's row count before and after truncation."""
    scratch_warehouse = _loaded_warehouse(spark, data_dir)
    before_df = materialize(scratch_warehouse.row_counts()).withColumnRenamed(
        "row_count", "rows_before"
    )
    scratch_warehouse.truncate()
    after_df = scratch_warehouse.row_counts().withColumnRenamed(
        "row_count", "rows_after"
    )
    return before_df.join(after_df, "table_name")


def write_clustered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table bucketed by product and sorted by month, and read it back."""
    database = Database.scratch(spark)
    table = "fact_by_product"
    warehouse.write_clustered_fact(read_fact(spark, data_dir), database, table)
    return database.read(table)
