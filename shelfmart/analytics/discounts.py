"""Check advertised discounts against recent prices and measure subsequent review growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    has_timestamp,
    has_month,
    has_product_name,
    has_valid_price,
)
from shelfmart.functions.numbers import weighted_mean
from shelfmart.functions.times import month_number, utc_date
from shelfmart.operators.order_statistics import median_from_ranks, rank_values
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, PRICE_COLUMN


def discount_against_recent_low(
    listings: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compare each day's discounted price with the product's low in the prior ``lookback_days``."""
    product_window = Window.partitionBy(NAME_COLUMN).orderBy(F.unix_date("offer_date"))
    discount_status = (
        F.when(F.isnull("recent_low"), "unknown")
        .when(F.col("offer_price") < F.col("recent_low"), "real")
        .otherwise("not_lower")
    )
    return (
        listings.where(has_product_name() & has_timestamp() & has_valid_price())
        .groupBy(NAME_COLUMN, utc_date("collected_at").alias("offer_date"))
        .agg(
            F.min(F.when(F.col("discount_flag") == 1, F.col(PRICE_COLUMN))).alias(
                "offer_price"
            ),
            F.min(PRICE_COLUMN).alias("daily_low"),
        )
        .withColumn(
            "recent_low",
            F.min("daily_low").over(product_window.rangeBetween(-lookback_days, -1)),
        )
        .dropna(subset="offer_price")
        .select(
            NAME_COLUMN,
            "offer_date",
            "offer_price",
            "recent_low",
            discount_status.alias("verdict"),
        )
    )


def discount_review_growth(fact: DataFrame) -> DataFrame:
    """Compare next-month review growth for discounted and non-discounted products."""
    product_window = Window.partitionBy(NAME_COLUMN).orderBy(*MONTH_COLUMNS)
    seen_next_month = F.lead(month_number()).over(product_window) == month_number() + 1
    review_gains = (
        fact.where(
            has_product_name() & has_month() & F.col("number_of_reviews").isNotNull()
        )
        .groupBy(NAME_COLUMN, *MONTH_COLUMNS)
        .agg(
            F.max("number_of_reviews").alias("reviews"),
            F.max("discount_flag").alias("discount_flag"),
        )
        .withColumn(
            "next_reviews",
            F.when(seen_next_month, F.lead("reviews").over(product_window)),
        )
        .withColumn("gain", F.col("next_reviews") - F.col("reviews"))
    )
    keys = [*MONTH_COLUMNS, "discount_flag"]
    return (
        rank_values(review_gains, keys, "gain")
        .groupBy(*keys)
        .agg(
            F.sum("tied").alias("products"),
            weighted_mean(F.col("gain"), F.col("tied")).alias("avg_gain"),
            median_from_ranks("gain").alias("median_gain"),
        )
    )
