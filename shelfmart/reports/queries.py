"""Report queries over an archive directory, plus drill-downs into the underlying listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.listings import is_best_seller, listing_type
from shelfmart.operators.cleaning import clean_listings
from shelfmart.operators.joins import union_all
from shelfmart.reports import dashboards, publishing, standard
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, NUMBER_COLUMNS, PRICE_COLUMN
from shelfmart.sources.parquet import overwrite_and_read
from shelfmart.sources.tables import (
    read_fact,
    read_listings,
    read_star,
    read_table,
    read_whole_feed,
)
from shelfmart.workspace import new_scratch_path


def most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings with the most reviews."""
    return standard.most_reviewed(read_fact(spark, data_dir))


def best_sellers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count best-seller listings per category."""
    dim_product = read_table(spark, data_dir, "dim_product")
    return standard.best_sellers_by_category(read_fact(spark, data_dir), dim_product)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of listings in each rating bucket."""
    return standard.rating_distribution(read_fact(spark, data_dir))


def price_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average prices per rating bucket."""
    return standard.price_by_rating(read_fact(spark, data_dir))


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average prices and counts for discounted and non-discounted listings."""
    return standard.discount_effectiveness(read_fact(spark, data_dir))


def sponsored_vs_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and review count for sponsored and organic listings."""
    dim_product = read_table(spark, data_dir, "dim_product")
    return standard.sponsored_vs_organic(read_fact(spark, data_dir), dim_product)


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced and ten lowest-priced listings."""
    return standard.price_extremes(read_fact(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names that appear more than once with the same listed price."""
    return standard.duplicate_listings(read_fact(spark, data_dir))


def average_discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average discount as a percentage of the listed price."""
    return standard.average_discount_pct(read_fact(spark, data_dir))


def monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, average rating and average price per crawl month."""
    return standard.monthly_snapshot(read_fact(spark, data_dir))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten reports and return the name and written row count of each."""
    return publishing.publish_reports(
        read_star(spark, data_dir), new_scratch_path(spark, "reports")
    )


def raw_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rating distribution directly from the raw feed without writing output."""
    return standard.rating_distribution(
        clean_listings(read_whole_feed(spark, data_dir))
    )


def category_month_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the aggregate cube over category, month and rating bucket."""
    cube_df = dashboards.category_month_cube(read_listings(spark, data_dir))
    return overwrite_and_read(cube_df, new_scratch_path(spark, "cube"))


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small weighted sample of the fact table, stratified by month and rating bucket."""
    return dashboards.dashboard_sample(read_fact(spark, data_dir))


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name, current price and listed price of each listing."""
    return read_fact(spark, data_dir).select(
        NAME_COLUMN, F.col(PRICE_COLUMN).alias("price"), "listed_price"
    )


def best_seller_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with the best-seller badge."""
    return read_fact(spark, data_dir).where(is_best_seller())


def listings_with_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a positive listed price, for which a discount percentage is defined."""
    return read_fact(spark, data_dir).where(F.col("listed_price") > 0)


def listings_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name and type (sponsored or organic) of each listing."""
    return read_fact(spark, data_dir).select(NAME_COLUMN, listing_type())


def listing_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and average price per listing type, including null product names."""
    by_type = read_fact(spark, data_dir).groupBy(listing_type())
    return by_type.agg(
        F.count("*").alias("listings"), F.avg(PRICE_COLUMN).alias("avg_price")
    )


def repeated_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product names in the product dimension, with their row counts."""
    by_name = read_table(spark, data_dir, "dim_product").groupBy(NAME_COLUMN)
    return by_name.agg(F.count("*").alias("row_count")).where(F.col("row_count") > 1)


def zone_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned listings."""
    return read_listings(spark, data_dir).agg(F.count("*").alias("row_count"))


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned listings per category."""
    return (
        read_listings(spark, data_dir)
        .groupBy("category")
        .agg(F.count("*").alias("listings"))
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of cleaned listings in each category."""
    return standard.share_of_total(read_listings(spark, data_dir), "category")


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average prices, rating and review count per category."""
    avg_exprs = (F.avg(name).alias(f"avg_{name}") for name in NUMBER_COLUMNS)
    return read_listings(spark, data_dir).groupBy("category").agg(*avg_exprs)


def monthly_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per month and listed price."""
    by_month_and_price = read_fact(spark, data_dir).groupBy(
        *MONTH_COLUMNS, "listed_price"
    )
    return by_month_and_price.agg(F.count("*").alias("listings"))


def average_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average difference between the listed and current price."""
    saving = F.col("listed_price") - F.col(PRICE_COLUMN)
    return read_fact(spark, data_dir).agg(F.avg(saving).alias("avg_saving"))


def products_by_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per product name, sorted by descending count."""
    counts_df = (
        read_fact(spark, data_dir)
        .groupBy(NAME_COLUMN)
        .agg(F.count("*").alias("listings"))
    )
    return counts_df.orderBy(F.desc("listings"), F.asc_nulls_last(NAME_COLUMN))


def monthly_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product names per month, sorted chronologically and then by name."""
    assortments_df = (
        read_fact(spark, data_dir).select(*MONTH_COLUMNS, NAME_COLUMN).distinct()
    )
    return assortments_df.orderBy(*map(F.asc_nulls_last, assortments_df.columns))
