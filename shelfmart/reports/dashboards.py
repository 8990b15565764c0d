"""Small extracts that serve dashboard queries without scanning the listings."""

from __future__ import annotations

from itertools import chain, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.sampling import stratified_sample
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, PRICE_COLUMN

# Cube dimensions, keyed by the grouping flag that marks each as rolled up.
_DIMENSIONS = {
    "all_categories": ("category",),
    "all_months": MONTH_COLUMNS,
    "all_buckets": ("rating_bucket",),
}


def category_month_cube(listings: DataFrame) -> DataFrame:
    """Aggregate listings over every combination of category, month and rating bucket.

    Grouping flags distinguish a rolled-up dimension from a null value. Distinct product counts
    are exact: the name stays in the grouping key until the final aggregation, which distributes
    even the grand total across all tasks.
    """
    columns = list(chain(*_DIMENSIONS.values()))
    subsets = product(*((dimension, ()) for dimension in _DIMENSIONS.values()))
    measures = {
        "listings": F.count("*"),
        "discounted": F.count_if(F.col("discount_flag") == 1),
        "price_sum": F.sum(PRICE_COLUMN),
        "priced": F.count(PRICE_COLUMN),
    }
    return (
        listings.groupBy(NAME_COLUMN, *columns)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupingSets(
            [[NAME_COLUMN, *chain(*subset)] for subset in subsets],
            NAME_COLUMN,
            *columns,
        )
        .agg(
            *(
                (F.grouping(names[0]) == 1).alias(flag)
                for flag, names in _DIMENSIONS.items()
            ),
            *(F.sum(name).alias(name) for name in measures),
        )
        .groupBy(*_DIMENSIONS, *columns)
        .agg(
            F.sum("listings").alias("listings"),
            F.count(NAME_COLUMN).alias("products"),
            F.sum("discounted").alias("discounted_listings"),
            F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
        )
    )


def dashboard_sample(
    fact: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted sample stratified by month and rating bucket, reflecting discount share."""
    return stratified_sample(
        fact, [*MONTH_COLUMNS, "rating_bucket"], "discount_flag", per_stratum, seed
    )
