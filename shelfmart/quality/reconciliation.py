"""Per-month reconciliation checks between the layers of the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_product_name
from shelfmart.functions.numbers import sum_if
from shelfmart.operators.joins import union_all
from shelfmart.operators.star import Star
from shelfmart.schemas import FACT_SALES, MONTH_COLUMNS, NAME_COLUMN


def count_rows_per_layer(zone: DataFrame, curated: Star, warehouse: Star) -> DataFrame:
    """Count rows per month in the zone, both fact tables and the warehouse date dimension."""
    layers = {
        "zone_rows": zone,
        "curated_rows": curated.fact_sales,
        "warehouse_rows": warehouse.fact_sales,
        "date_rows": warehouse.dim_date,
    }
    tagged = union_all(
        df.select(*MONTH_COLUMNS, F.lit(1).alias(name)) for name, df in layers.items()
    )
    return tagged.groupBy(*MONTH_COLUMNS).agg(
        *(F.count(name).alias(name) for name in layers)
    )


def reconcile(zone: DataFrame, fact: DataFrame) -> DataFrame:
    """Count matched and unmatched zone and fact rows per month, matching duplicates one-to-one."""
    columns = FACT_SALES.columns
    tagged = union_all(
        [
            zone.select(*columns, F.lit(1).alias("in_zone")),
            fact.select(*columns, F.lit(1).alias("in_fact")),
        ]
    )
    zone_count = F.sum("in_zone")
    fact_count = F.sum("in_fact")
    matched_count = F.sum(F.least("in_zone", "in_fact"))
    return (
        tagged.groupBy(*columns)
        .agg(F.count("in_zone").alias("in_zone"), F.count("in_fact").alias("in_fact"))
        .groupBy(*MONTH_COLUMNS)
        .agg(
            zone_count.alias("zone_rows"),
            fact_count.alias("fact_rows"),
            matched_count.alias("matched_rows"),
            (zone_count - matched_count).alias("only_in_zone"),
            (fact_count - matched_count).alias("only_in_fact"),
            ((zone_count == matched_count) & (fact_count == matched_count)).alias(
                "in_step"
            ),
        )
    )


def measure_join_fanout(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Measure per month how joining on name drops or duplicates rows and biases the mean rating."""
    product_stats = fact.groupBy(NAME_COLUMN, *MONTH_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.sum("rating").alias("stars"),
        F.count("rating").alias("rated"),
    )
    dimension_counts = (
        dim_product.where(has_product_name()).groupBy(NAME_COLUMN).count()
    )
    match_count = F.coalesce("count", F.lit(0))
    joined_mean = F.try_divide(
        F.sum(F.col("stars") * match_count), F.sum(F.col("rated") * match_count)
    )
    return (
        product_stats.join(dimension_counts, NAME_COLUMN, "left")
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.sum("rows").alias("fact_rows"),
            sum_if(match_count == 0, "rows").alias("dropped_rows"),
            sum_if(match_count > 1, "rows").alias("multiplied_rows"),
            F.sum(F.col("rows") * match_count).alias("joined_rows"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
            joined_mean.alias("avg_rating_joined"),
        )
    )
