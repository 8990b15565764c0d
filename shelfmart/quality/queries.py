"""Data quality checks that run on an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.quality import csv_checks, deliveries, raw_feed, reconciliation
from shelfmart.sources.parquet import overwrite_and_read
from shelfmart.sources.tables import (
    read_fact,
    read_listings,
    read_star,
    read_table,
    read_tables,
)
from shelfmart.workspace import new_scratch_path


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV headers against the columns the star schema requires and report any errors."""
    return csv_checks.check_headers(
        *read_tables(spark, data_dir, "csv_files", "csv_lines")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every CSV column to show which feeds contain typed values."""
    return csv_checks.infer_types(
        *read_tables(spark, data_dir, "csv_files", "csv_lines")
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines and return them with their failure reasons."""
    malformed = csv_checks.find_malformed_lines(
        *read_tables(spark, data_dir, "csv_files", "csv_lines")
    )
    return overwrite_and_read(malformed, new_scratch_path(spark, "quarantine"))


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery's columns, including counts of values that cleaning will discard."""
    return raw_feed.profile_feed_quality(read_table(spark, data_dir, "raw_listings"))


def parse_first_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the first-number parser disagrees with the standard parser."""
    return raw_feed.compare_number_parsers(read_table(spark, data_dir, "raw_listings"))


def repeat_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each delivery's duplicate rows to the cleaning steps that produce them."""
    return raw_feed.repeat_causes(read_table(spark, data_dir, "raw_listings"))


def delivery_month_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count each month would have before and after each delivery."""
    inputs = read_tables(spark, data_dir, "deliveries", "raw_listings")
    return deliveries.compute_month_impact(read_listings(spark, data_dir), *inputs)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or repriced when a month is redelivered."""
    return deliveries.detect_product_changes(
        *read_tables(spark, data_dir, "deliveries", "raw_listings")
    )


def reconcile_zone_and_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the transformed zone by month."""
    return reconciliation.reconcile(
        read_listings(spark, data_dir), read_fact(spark, data_dir)
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how joining on product name distorts each month's row count and mean rating."""
    return reconciliation.measure_join_fanout(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )
