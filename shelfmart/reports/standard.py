"""The ten standard reports over the star schema.

Reports count listings (fact rows), not distinct products. Those that join the product dimension
pre-aggregate the fact table by product name, so a hot key cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import is_best_seller, listing_type
from shelfmart.functions.numbers import percentage
from shelfmart.operators.ranking import bottom_k, top_k
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, PRICE_COLUMN


def _mean_prices() -> list[Column]:
    return [
        F.avg(PRICE_COLUMN).alias("avg_discounted_price"),
        F.avg("listed_price").alias("avg_listed_price"),
    ]


def most_reviewed(fact: DataFrame, k: int = 10, nulls: str = "high") -> DataFrame:
    """Return the top ``k`` listings by review count. Pass ``nulls="last"`` to rank nulls last."""
    return top_k(
        fact.select(NAME_COLUMN, "number_of_reviews"), "number_of_reviews", k, nulls
    )


def best_sellers_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Count best-seller listings per category, sorted by descending count.

    A product name that belongs to several categories is counted in each.
    """
    return (
        fact.where(is_best_seller())
        .groupBy(NAME_COLUMN)
        .count()
        .join(dim_product.where(is_best_seller()), NAME_COLUMN)
        .groupBy("category")
        .agg(F.sum("count").alias("bestseller_count"))
        .orderBy(F.desc("bestseller_count"), F.asc_nulls_last("category"))
    )


def share_of_total(df: DataFrame, group_key: str) -> DataFrame:
    """Return the count and percentage of rows for each value of ``group_key``.

    The unpartitioned window holds one row per group, so ``group_key`` should have low cardinality.
    """
    total_count = F.sum("product_count").over(Window.partitionBy())
    return (
        df.groupBy(group_key)
        .agg(F.count("*").alias("product_count"))
        .withColumn("pct_share", percentage(F.col("product_count"), total_count))
    )


def rating_distribution(fact: DataFrame) -> DataFrame:
    """Return the count and percentage of listings in each rating bucket."""
    return share_of_total(fact, "rating_bucket")


def price_by_rating(fact: DataFrame) -> DataFrame:
    """Return the average current and listed price per rating bucket."""
    return fact.groupBy("rating_bucket").agg(*_mean_prices())


def discount_effectiveness(fact: DataFrame) -> DataFrame:
    """Return average prices and counts for discounted and non-discounted listings."""
    return fact.groupBy("discount_flag").agg(
        *_mean_prices(), F.count("*").alias("product_count")
    )


def sponsored_vs_organic(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return the average rating and review count for sponsored and organic listings.

    Each listing is weighted by its number of matching dimension rows, so null or unmatched
    product names are excluded.
    """
    measure_aliases = {"rating": "avg_rating", "number_of_reviews": "avg_reviews"}
    product_totals_df = fact.groupBy(NAME_COLUMN).agg(
        *(F.sum(measure).alias(f"{measure}_sum") for measure in measure_aliases),
        *(F.count(measure).alias(f"{measure}_count") for measure in measure_aliases),
    )
    avg_exprs = (
        F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")).alias(alias)
        for measure, alias in measure_aliases.items()
    )
    return (
        product_totals_df.join(dim_product, NAME_COLUMN)
        .groupBy(listing_type())
        .agg(*avg_exprs)
    )


def price_extremes(fact: DataFrame, k: int = 10, nulls: str = "high") -> DataFrame:
    """Return the ``k`` highest-priced listings followed by the ``k`` lowest-priced.

    See :func:`most_reviewed` for ``nulls``.
    """
    prices_df = fact.select(NAME_COLUMN, PRICE_COLUMN)
    return top_k(prices_df, PRICE_COLUMN, k, nulls).unionByName(
        bottom_k(prices_df, PRICE_COLUMN, k)
    )


def duplicate_listings(fact: DataFrame) -> DataFrame:
    """Return product names that appear more than once with the same listed price."""
    counts_df = fact.groupBy(NAME_COLUMN, "listed_price").agg(
        F.count("*").alias("variants")
    )
    return counts_df.where(F.col("variants") > 1)


def average_discount_pct(fact: DataFrame) -> DataFrame:
    """Return the average discount as a percentage of listed price. Markups count as negative."""
    listed_price = F.col("listed_price")
    discount_pct = (listed_price - F.col(PRICE_COLUMN)) / listed_price * 100
    return fact.where(listed_price > 0).agg(
        F.avg(discount_pct).alias("avg_discount_pct")
    )


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Return the listing count, average rating and average price per crawl month.

    Accepts a batch or streaming DataFrame.
    """
    return fact.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("total_products"),
        F.avg("rating").alias("avg_rating"),
        F.avg(PRICE_COLUMN).alias("avg_price"),
    )


def monthly_snapshot(fact: DataFrame) -> DataFrame:
    """Return :func:`monthly_totals` in chronological order, with null months last."""
    return monthly_totals(fact).orderBy(*map(F.asc_nulls_last, MONTH_COLUMNS))
