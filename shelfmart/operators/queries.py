"""Queries that run individual cleaning and modelling steps on an archive folder for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import cleaning, star
from shelfmart.schemas import NAME_COLUMN, NUMBER_COLUMNS, PRICE_COLUMN
from shelfmart.sources.tables import read_listings, read_tables, read_whole_feed


def trimmed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed with leading and trailing spaces trimmed."""
    return cleaning.trim_all(read_whole_feed(spark, data_dir))


def distinct_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed feed with duplicate rows removed."""
    return cleaning.drop_duplicate_rows(trimmed_feed(spark, data_dir))


def feed_without_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed feed with empty strings replaced by null."""
    return cleaning.blank_to_null(trimmed_feed(spark, data_dir))


def feed_without_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed without the product and image URL columns."""
    return cleaning.drop_columns(read_whole_feed(spark, data_dir))


def feed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw listing's prices, rating and review count as numbers."""
    return cleaning.parse_numbers(
        read_whole_feed(spark, data_dir).select(NAME_COLUMN, *NUMBER_COLUMNS)
    )


def feed_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trimmed listing's collection time as a timestamp."""
    return cleaning.parse_timestamp(
        trimmed_feed(spark, data_dir).select(NAME_COLUMN, "collected_at")
    )


def feed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trimmed listing with its year and month partition columns."""
    return cleaning.add_year_month(feed_instants(spark, data_dir))


def feed_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw listing's current price, listed price and discount amount."""
    prices = feed_numbers(spark, data_dir).select(
        NAME_COLUMN, PRICE_COLUMN, "listed_price"
    )
    return cleaning.add_discount_amount(prices)


def feed_discount_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw listing's prices with a discount flag."""
    return cleaning.add_discount_flag(feed_discounts(spark, data_dir))


def feed_rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw listing's rating and rating bucket."""
    return cleaning.add_rating_bucket(
        feed_numbers(spark, data_dir).select(NAME_COLUMN, "rating")
    )


def feed_description_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each trimmed listing's description."""
    lengths_df = cleaning.add_text_length(feed_without_blanks(spark, data_dir))
    return lengths_df.select(NAME_COLUMN, "about_product_length")


def zone_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the cleaned zone."""
    return star.split_star(read_listings(spark, data_dir)).dim_product


def zone_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the cleaned zone."""
    return star.split_star(read_listings(spark, data_dir)).dim_date


def zone_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the cleaned zone."""
    return star.split_star(read_listings(spark, data_dir)).fact_sales


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to their product categories to build a denormalised table for dashboards."""
    return star.join_product(*read_tables(spark, data_dir, "fact_sales", "dim_product"))
