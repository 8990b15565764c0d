"""Entry points that train and apply each model on an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.models import categories, discounts, forecasts, prices, segments
from shelfmart.sources.tables import read_fact, read_listings, read_table


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into eight market segments by price, rating and popularity."""
    return segments.segment_products(read_fact(spark, data_dir))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of uncategorised and held-out products."""
    return categories.predict_category(read_table(spark, data_dir, "dim_product"))


def estimate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical price of unpriced and held-out products."""
    return prices.estimate_price(read_listings(spark, data_dir))


def predict_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's discount probability in the latest month from earlier months."""
    return discounts.predict_discount(read_fact(spark, data_dir))


def forecast_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of typical price and discount share per category, with intervals."""
    return forecasts.forecast_category_prices(read_listings(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the category forecasts over the last six months."""
    return forecasts.backtest_forecasts(read_listings(spark, data_dir))
