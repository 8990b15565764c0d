"""Price indices that track the same products over time to control for assortment changes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_month, has_product_name, has_valid_price
from shelfmart.functions.numbers import sum_if
from shelfmart.functions.times import month_number, year_and_month
from shelfmart.operators.order_statistics import median_by
from shelfmart.schemas import DOUBLE, INT, LONG, NAME_COLUMN, PRICE_COLUMN, build_schema
from shelfmart.session import create_small_df

BASE_INDEX_VALUE = 100.0


def _monthly_prices(listings: DataFrame) -> DataFrame:
    valid_listings = listings.where(
        has_product_name() & has_month() & has_valid_price()
    )
    return valid_listings.withColumn("month", month_number())


def matched_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained index per category from median prices of products seen in adjacent months.

    Each ``price_link`` is the geometric mean of the price ratios against the category's nearest
    earlier month with prices.
    """
    product_window = Window.partitionBy("category", NAME_COLUMN).orderBy("month")
    category_window = Window.partitionBy("category").orderBy("month")
    previous_month = F.max("month").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_matched = F.col("last_priced") == F.col("previous")
    log_link = F.try_divide("log_ratios", "matched_products")
    return (
        median_by(
            _monthly_prices(listings), ["category", NAME_COLUMN, "month"], PRICE_COLUMN
        )
        .select(
            "category",
            "month",
            F.lag("month").over(product_window).alias("last_priced"),
            F.log(F.col("median") / F.lag("median").over(product_window)).alias(
                "log_ratio"
            ),
        )
        .groupBy("category", "month", "last_priced")
        .agg(F.count("*").alias("products"), F.sum("log_ratio").alias("log_ratios"))
        .withColumn("previous", previous_month)
        .groupBy("category", "month")
        .agg(
            sum_if(is_matched, "products").alias("matched_products"),
            sum_if(is_matched, "log_ratios").alias("log_ratios"),
        )
        .select(
            "category",
            *year_and_month("month"),
            "matched_products",
            F.exp(log_link).alias("price_link"),
            (
                BASE_INDEX_VALUE
                * F.exp(F.sum(F.zeroifnull(log_link)).over(category_window))
            ).alias("price_index"),
        )
    )


def _build_normal_equations(prices: DataFrame, months: list[int]) -> DataFrame:
    """Build one least-squares normal equation per month, with product fixed effects eliminated.

    ``shares[j]`` sums ``1 / (months the product is seen in)`` over the products that the month
    has in common with ``months[j]``.
    """
    product_window = Window.partitionBy(NAME_COLUMN)
    share = 1 / F.size("seen_in")
    shares = [
        F.sum(F.when(F.array_contains("seen_in", m), share).otherwise(0.0))
        for m in months
    ]
    return (
        prices.groupBy(NAME_COLUMN, "month")
        .agg(F.avg(F.log(PRICE_COLUMN)).alias("log_price"))
        .select(
            "month",
            F.sort_array(F.collect_list("month").over(product_window)).alias("seen_in"),
            (F.col("log_price") - F.avg("log_price").over(product_window)).alias(
                "deviation"
            ),
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("products"),
            F.sum("deviation").alias("deviation"),
            F.array(*shares).alias("shares"),
        )
    )


def _solve_month_effects(
    product_counts: np.ndarray, shares: np.ndarray, deviations: np.ndarray
) -> np.ndarray:
    """Solve for the month effects, with the first fixed at 0.

    Months not connected to the first through shared products get NaN.
    """
    connected = np.arange(len(product_counts)) == 0
    while (expanded := shares[connected].any(axis=0)).sum() > connected.sum():
        connected = expanded
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    matrix = np.diag(product_counts) - shares
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    return effects


def fixed_effects_price_index(fact: DataFrame) -> DataFrame:
    """Compute one index across all months by regressing log price on product and month.

    Spark reduces the regression to one equation per month, regardless of the number of products,
    and that small system is solved exactly on the driver.
    """
    prices = _monthly_prices(fact)
    months = sorted(month for (month,) in prices.select("month").distinct().collect())
    rows = []
    if months:
        _, product_counts, deviations, shares = zip(
            *sorted(_build_normal_equations(prices, months).collect())
        )
        effects = _solve_month_effects(
            np.array(product_counts), np.array(shares), np.array(deviations)
        )
        index_values = [
            None if np.isnan(effect) else float(BASE_INDEX_VALUE * np.exp(effect))
            for effect in effects
        ]
        rows = list(zip(months, product_counts, index_values))
    schema = build_schema(month=INT, products=LONG, price_index=DOUBLE)
    index_df = create_small_df(fact.sparkSession, rows, schema)
    return index_df.select(*year_and_month("month"), "products", "price_index")
