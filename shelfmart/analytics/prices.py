"""Price analyses: trends, outliers, competitive position and correlation with ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    has_month,
    has_product_name,
    has_valid_price,
    has_valid_rating,
)
from shelfmart.functions.times import month_number, year_and_month
from shelfmart.operators.joins import join_groups
from shelfmart.operators.order_statistics import (
    median_by,
    find_record_lows,
    rank_values,
)
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, PRICE_COLUMN
from shelfmart.workspace import materialize_with_stats

_CATEGORY_MONTH_KEYS = ["category", *MONTH_COLUMNS]


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Compute monthly listing count, mean price, three-month rolling mean and year-over-year ratio.

    Missing months are filled in with zero listings.
    """
    # These unpartitioned windows only process one row per month.
    month_window = Window.orderBy("month")
    fill_end_month = F.coalesce(F.lead("month").over(month_window) - 1, F.col("month"))
    monthly_totals = (
        fact.where(has_month())
        .groupBy(month_number().alias("month"))
        .agg(
            F.struct(
                F.count("*").alias("rows"),
                F.sum(PRICE_COLUMN).alias("sum"),
                F.count(PRICE_COLUMN).alias("priced"),
            ).alias("totals")
        )
        .withColumn("until", fill_end_month)
        .select(
            F.posexplode(F.sequence("month", "until")).alias("gap", "month"), "totals"
        )
        .withColumn("totals", F.when(F.col("gap") == 0, F.col("totals")))
    )

    def mean_price(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return F.try_divide(
            F.sum("totals.sum").over(frame), F.sum("totals.priced").over(frame)
        )

    return monthly_totals.select(
        *year_and_month("month"),
        F.coalesce("totals.rows", F.lit(0)).alias("listings"),
        mean_price(0, 0).alias("avg_price"),
        mean_price(-2, 0).alias("avg_price_3m"),
        F.try_divide(mean_price(0, 0), mean_price(-12, -12)).alias("year_ago_ratio"),
    )


def price_changes(fact: DataFrame) -> DataFrame:
    """Return the months in which a product's lowest price changed from its last priced month."""
    product_window = Window.partitionBy(NAME_COLUMN).orderBy(*MONTH_COLUMNS)
    price = F.col("price")
    previous_price = F.col("previous_price")
    return (
        fact.where(has_product_name() & has_month() & has_valid_price())
        .groupBy(NAME_COLUMN, *MONTH_COLUMNS)
        .agg(F.min(PRICE_COLUMN).alias("price"))
        .withColumns(
            {
                "previous_price": F.lag(price).over(product_window),
                "months_apart": month_number()
                - F.lag(month_number()).over(product_window),
            }
        )
        .where(price != previous_price)
        .withColumn("price_ratio", price / previous_price)
    )


def price_outliers(
    fact: DataFrame, factor: float = 4.0, min_observations: int = 5
) -> DataFrame:
    """Return listings priced more than ``factor`` times above or below their product's median."""
    prices = fact.where(has_product_name() & F.col(PRICE_COLUMN).isNotNull()).select(
        NAME_COLUMN, *MONTH_COLUMNS, PRICE_COLUMN
    )
    median_prices = (
        median_by(prices, [NAME_COLUMN], PRICE_COLUMN)
        .where(F.col("value_count") >= min_observations)
        .select(NAME_COLUMN, F.col("median").alias("median_price"))
    )
    price = F.col(PRICE_COLUMN)
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    flagged_prices = join_groups(prices, median_prices, [NAME_COLUMN]).withColumn(
        "direction", direction
    )
    return flagged_prices.dropna(subset="direction")


def price_position(listings: DataFrame) -> DataFrame:
    """Count each product's cheaper competitors in the same category and month."""
    prices = (
        listings.where(has_product_name() & has_month() & has_valid_price())
        .groupBy(*_CATEGORY_MONTH_KEYS, NAME_COLUMN)
        .agg(F.min(PRICE_COLUMN).alias("price"))
    )
    competitor_count = F.col("total") - 1
    cheaper_count = F.col("below")
    return join_groups(
        prices,
        rank_values(prices, _CATEGORY_MONTH_KEYS, "price"),
        [*_CATEGORY_MONTH_KEYS, "price"],
    ).select(
        *prices.columns,
        competitor_count.alias("rivals"),
        cheaper_count.alias("cheaper_rivals"),
        (100 * cheaper_count / F.greatest(competitor_count, F.lit(1))).alias(
            "price_percentile"
        ),
    )


def best_value_frontier(listings: DataFrame) -> DataFrame:
    """Return the offers on the price-rating Pareto frontier of each category and month.

    In descending rating order, these are the offers that set a new minimum price.
    """
    offers = listings.where(
        has_product_name() & has_month() & has_valid_price() & has_valid_rating()
    )
    min_prices = (
        offers.groupBy(*_CATEGORY_MONTH_KEYS, "rating")
        .agg(F.min(PRICE_COLUMN).alias(PRICE_COLUMN))
        .withColumn("best_first", -F.col("rating"))
    )
    frontier, stats = materialize_with_stats(
        find_record_lows(min_prices, _CATEGORY_MONTH_KEYS, "best_first", PRICE_COLUMN)
    )
    frontier_offers = join_groups(
        offers,
        stats.join_side(frontier),
        [*_CATEGORY_MONTH_KEYS, "rating", PRICE_COLUMN],
    )
    return frontier_offers.select(
        *_CATEGORY_MONTH_KEYS, NAME_COLUMN, PRICE_COLUMN, "rating"
    ).distinct()


def _rank_correlation(listings: DataFrame) -> DataFrame:
    """Compute Spearman's coefficient per category; tied values share their mean rank."""
    pair_counts = listings.groupBy("category", PRICE_COLUMN, "rating").count()
    row_count = F.col("count")
    centred_rank = (2 * F.col("below") + F.col("tied") - F.col("total")) / 2
    ranked = pair_counts
    for value_column, rank_column in ((PRICE_COLUMN, "x"), ("rating", "y")):
        ranks = rank_values(pair_counts, ["category"], value_column, row_count)
        ranks = ranks.select("category", value_column, centred_rank.alias(rank_column))
        ranked = join_groups(ranked, ranks, ["category", value_column])
    x, y = F.col("x"), F.col("y")
    denominator = F.sqrt(F.sum(row_count * x * x) * F.sum(row_count * y * y))
    spearman = F.try_divide(F.sum(row_count * x * y), denominator)
    return ranked.groupBy("category").agg(spearman.alias("spearman"))


def price_rating_correlation(listings: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman price-rating correlations per category; null if undefined."""
    valid_listings = listings.where(has_valid_price() & has_valid_rating())
    both_vary = (F.min(PRICE_COLUMN) < F.max(PRICE_COLUMN)) & (
        F.min("rating") < F.max("rating")
    )
    denominator = F.stddev_pop(PRICE_COLUMN) * F.stddev_pop("rating")
    pearson = F.try_divide(F.covar_pop(PRICE_COLUMN, "rating"), denominator)
    pearson_df = valid_listings.groupBy("category").agg(
        F.count("*").alias("listings"), F.when(both_vary, pearson).alias("pearson")
    )
    return join_groups(pearson_df, _rank_correlation(valid_listings), ["category"])
