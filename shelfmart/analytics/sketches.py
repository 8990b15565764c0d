"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_product_name
from shelfmart.functions.text import trim_to_null
from shelfmart.operators.frequent import find_frequent_values
from shelfmart.operators.joins import union_all
from shelfmart.operators.star import join_product
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, PRICE_COLUMN

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def product_sketches(listings: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the product names per category and month."""
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(NAME_COLUMN), _SKETCH_BITS)
    return (
        listings.where(has_product_name())
        .groupBy("category", *MONTH_COLUMNS)
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct products per category-month, per category and overall."""
    scopes = {
        "category_month": ["category", *MONTH_COLUMNS],
        "category": ["category"],
        "all": [],
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products")
    return union_all(
        sketches.groupBy(*keys)
        .agg(estimate)
        .select(F.lit(scope).alias("scope_name"), "*")
        for scope, keys in scopes.items()
    )


def estimate_price_quantiles(
    fact: DataFrame,
    dim_product: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate price percentiles per category. Each is an observed price, never interpolated."""
    quantiles = F.percentile_approx(
        PRICE_COLUMN, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        join_product(fact.where(F.col(PRICE_COLUMN).isNotNull()), dim_product)
        .groupBy("category")
        .agg(F.count("*").alias("listings"), quantiles.alias("price"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("category", "listings", F.inline(F.arrays_zip("pct", "price")))
        .select("category", "pct", "listings", "price")
    )


def find_heavy_hitters(raw_listings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find names making up at least ``min_share`` of the feed; they skew any job keyed by name."""
    names = raw_listings.select(trim_to_null(NAME_COLUMN).alias(NAME_COLUMN))
    return find_frequent_values(names, NAME_COLUMN, min_share).withColumnRenamed(
        "count", "listings"
    )
