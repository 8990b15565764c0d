"""Catalogue analyses: assortment, product popularity and month-over-month changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    has_timestamp,
    has_month,
    is_best_seller,
    has_product_name,
    has_valid_price,
    listing_type,
)
from shelfmart.functions.numbers import sum_if
from shelfmart.functions.times import month_number, year_and_month
from shelfmart.operators.joins import join_groups
from shelfmart.operators.order_statistics import median_from_ranks, rank_values
from shelfmart.operators.ranking import first_per_group
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, NUMBER_COLUMNS, PRICE_COLUMN
from shelfmart.workspace import materialize


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return each product's latest listing. On a tie, all values come from the cheapest row."""
    tiebreak_columns = (*NUMBER_COLUMNS, "category")
    nulls_last = (
        sort_key
        for name in tiebreak_columns
        for sort_key in (F.isnull(name), F.col(name))
    )
    latest = F.min(F.struct(-F.unix_micros("collected_at"), *nulls_last))
    return (
        listings.where(has_product_name() & has_timestamp())
        .groupBy(NAME_COLUMN)
        .agg(
            *(latest[name].alias(name) for name in ("category", *NUMBER_COLUMNS)),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
    )


def product_leaderboards(fact: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` most reviewed, most expensive and cheapest products, each once per board."""
    price = F.when(has_valid_price(), F.col(PRICE_COLUMN))
    scores = (
        fact.where(has_product_name())
        .groupBy(NAME_COLUMN)
        .agg(
            F.max("number_of_reviews").alias("most_reviewed"),
            F.max(price).alias("dearest"),
            F.min(price).alias("cheapest"),
        )
        .unpivot(NAME_COLUMN, None, "board", "score")
        .dropna()
    )
    sort_key = F.when(F.col("board") == "cheapest", F.col("score")).otherwise(
        -F.col("score")
    )
    leaderboards = first_per_group(scores, ["board"], [sort_key, NAME_COLUMN], k)
    return leaderboards.select("board", "place", NAME_COLUMN, "score")


def top_products_per_category(
    fact: DataFrame, dim_product: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most reviewed products per category and month."""
    reviews = (
        fact.where(has_month() & F.col("number_of_reviews").isNotNull())
        .groupBy(NAME_COLUMN, *MONTH_COLUMNS)
        .agg(F.max("number_of_reviews").alias("reviews"))
        .join(dim_product.distinct(), NAME_COLUMN)
    )
    top_products = first_per_group(
        reviews, ["category", *MONTH_COLUMNS], [F.desc("reviews"), NAME_COLUMN], k
    )
    return top_products.select(
        "category", *MONTH_COLUMNS, "place", NAME_COLUMN, "reviews"
    )


def _get_product_months(listings: DataFrame, *keys: str) -> DataFrame:
    """Return one row per product and active ``month``; ``last_seen`` is its prior active month."""
    last_seen = F.lag("month").over(
        Window.partitionBy(*keys, NAME_COLUMN).orderBy("month")
    )
    return (
        listings.where(has_product_name() & has_month())
        .select(*keys, NAME_COLUMN, month_number().alias("month"))
        .distinct()
        .withColumn("last_seen", last_seen)
    )


def assortment_churn(fact: DataFrame) -> DataFrame:
    """Count new, continuing, returning and churned products against the previous crawled month."""
    # These unpartitioned windows only process counts aggregated per pair of months.
    month_window = Window.orderBy("month")
    previous_month = F.max("month").over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    last_seen = F.col("last_seen")
    churned_count = F.lag("active_products", default=0).over(month_window) - F.col(
        "continuing_products"
    )
    counts = {
        "active_products": F.sum("count"),
        "new_products": sum_if(last_seen.isNull(), "count"),
        "continuing_products": sum_if(last_seen == F.col("previous"), "count"),
        "returning_products": sum_if(last_seen < F.col("previous"), "count"),
    }
    return (
        _get_product_months(fact)
        .groupBy("month", last_seen)
        .count()
        .withColumn("previous", previous_month)
        .groupBy("month")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            *year_and_month("month"), *counts, churned_count.alias("vanished_products")
        )
    )


def best_seller_trend(listings: DataFrame) -> DataFrame:
    """Count best sellers per category and month, and those not listed in the previous month."""
    in_previous_month = F.col("last_seen").eqNullSafe(F.col("month") - 1)
    product_count = F.count("*")
    best_seller_count = F.count_if("badged")
    return (
        _get_product_months(listings, "category")
        .withColumn("badged", is_best_seller())
        .groupBy("category", *year_and_month("month"))
        .agg(
            product_count.alias("products"),
            best_seller_count.alias("best_sellers"),
            (best_seller_count / product_count).alias("best_seller_share"),
            F.count_if(F.col("badged") & ~in_previous_month).alias("new_best_sellers"),
        )
    )


def rating_transitions(fact: DataFrame) -> DataFrame:
    """Count transitions between products' most frequent rating buckets in consecutive months."""
    product_window = Window.partitionBy(NAME_COLUMN).orderBy(
        "month", F.desc("count"), "to_bucket"
    )
    months_since = F.col("month") - F.lag("month").over(product_window)
    modal_buckets = (
        fact.where(has_product_name() & has_month() & F.col("rating").isNotNull())
        .groupBy(
            NAME_COLUMN,
            month_number().alias("month"),
            F.col("rating_bucket").alias("to_bucket"),
        )
        .count()
        .withColumn("runner_up", months_since.eqNullSafe(0))
        .where(~F.col("runner_up"))
    )
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_bucket"))
    return (
        modal_buckets.withColumn("from_bucket", F.lag("to_bucket").over(product_window))
        .withColumn("months_since", months_since)
        .where(F.col("months_since") == 1)
        .groupBy("from_bucket", "to_bucket")
        .agg(F.count("*").alias("moves"))
        .withColumn("move_share", share)
    )


def sponsored_gap_by_category(listings: DataFrame) -> DataFrame:
    """Compare sponsored and organic products per category, weighting each product equally."""
    measures = {
        "median_price": PRICE_COLUMN,
        "median_rating": "rating",
        "median_reviews": "number_of_reviews",
    }
    keys = ["category", "listing_type"]
    products = materialize(
        listings.where(has_product_name())
        .groupBy("category", NAME_COLUMN)
        .agg(
            F.count("*").alias("rows"),
            *(F.avg(c).alias(m) for m, c in measures.items()),
        )
        .select("category", listing_type(), "rows", *measures)
    )
    means = products.unpivot(keys, list(measures), "measure", "mean")
    medians = (
        rank_values(means, [*keys, "measure"], "mean")
        .groupBy(*keys)
        .pivot("measure", list(measures))
        .agg(median_from_ranks("mean"))
    )
    share = F.sum("rows") / F.sum(F.sum("rows")).over(Window.partitionBy("category"))
    group_sizes = products.groupBy(*keys).agg(
        F.count("*").alias("products"), share.alias("listing_share")
    )
    return join_groups(group_sizes, medians, keys, "left")
