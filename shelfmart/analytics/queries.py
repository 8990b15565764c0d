"""Entry points that run each analysis on an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.analytics import (
    catalogue,
    clipping,
    discounts,
    price_history,
    price_indices,
    prices,
    sketches,
)
from shelfmart.sources.parquet import overwrite_and_read
from shelfmart.sources.tables import read_fact, read_listings, read_table, read_tables
from shelfmart.workspace import new_scratch_path


def latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalogue: the latest listing for each product."""
    return catalogue.get_latest_listings(read_listings(spark, data_dir))


def product_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed, most expensive and cheapest products."""
    return catalogue.product_leaderboards(read_fact(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products per category and month."""
    fact, dim_product = read_tables(spark, data_dir, "fact_sales", "dim_product")
    return catalogue.top_products_per_category(fact, dim_product)


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and churned products per month."""
    return catalogue.assortment_churn(read_fact(spark, data_dir))


def best_seller_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and new best sellers per category and month."""
    return catalogue.best_seller_trend(read_listings(spark, data_dir))


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month product transitions between rating buckets."""
    return catalogue.rating_transitions(read_fact(spark, data_dir))


def sponsored_gap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sponsored and organic products within each category."""
    return catalogue.sponsored_gap_by_category(read_listings(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean prices with a three-month rolling mean and year-over-year ratio."""
    return prices.monthly_trend(read_fact(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly price changes."""
    return prices.price_changes(read_fact(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced far from their product's median price."""
    return prices.price_outliers(read_fact(spark, data_dir))


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price percentile within its category and month."""
    return prices.price_position(read_listings(spark, data_dir))


def best_value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-rating Pareto frontier of each category and month."""
    return prices.best_value_frontier(read_listings(spark, data_dir))


def price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and rating per category."""
    return prices.price_rating_correlation(read_listings(spark, data_dir))


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each product's price history as validity intervals."""
    intervals = price_history.build_price_intervals(read_listings(spark, data_dir))
    return overwrite_and_read(intervals, new_scratch_path(spark, "price_history"))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly matched-product price index per category."""
    return price_indices.matched_price_index(read_listings(spark, data_dir))


def fixed_effects_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one price index across all months, controlling for the observed product mix."""
    return price_indices.fixed_effects_price_index(read_fact(spark, data_dir))


def clipped_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per category, excluding outliers."""
    return clipping.clipped_category_prices(read_listings(spark, data_dir))


def discount_against_recent_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each discounted price with the lowest price of the previous 30 days."""
    return discounts.discount_against_recent_low(read_listings(spark, data_dir))


def discount_review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-month review growth for discounted and non-discounted products."""
    return discounts.discount_review_growth(read_fact(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products at three rollup levels from stored category-month sketches."""
    sketches_df = sketches.product_sketches(read_listings(spark, data_dir))
    return sketches.estimate_distinct_products(
        overwrite_and_read(sketches_df, new_scratch_path(spark, "product_sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category."""
    return sketches.estimate_price_quantiles(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def approx_most_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently listed products (heavy hitters) in the raw feed."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "raw_listings"))
