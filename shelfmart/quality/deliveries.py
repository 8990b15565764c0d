"""Dry-run analysis of how deliveries would change the month partitions they overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_month, has_product_name
from shelfmart.functions.numbers import stripped_number
from shelfmart.functions.text import trim_to_null
from shelfmart.operators.arrivals import with_future_month
from shelfmart.operators.cleaning import drop_duplicate_rows, trim_all
from shelfmart.operators.joins import join_groups
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, PRICE_COLUMN
from shelfmart.workspace import materialize, materialize_with_stats


def _monthly_delivery_window() -> WindowSpec:
    return Window.partitionBy(*MONTH_COLUMNS).orderBy("arrived_at", "delivery_id")


def compute_month_impact(
    zone: DataFrame, deliveries: DataFrame, raw_listings: DataFrame
) -> DataFrame:
    """Return before and after row counts per delivery and month, with a ``shrinks`` flag."""
    incoming_counts = (
        with_future_month(
            drop_duplicate_rows(trim_all(raw_listings, skip=["delivery_id"]))
        )
        .groupBy("delivery_id", *MONTH_COLUMNS)
        .agg(F.count("*").alias("rows_after"))
        .join(deliveries, "delivery_id")
    )
    stored_counts = zone.groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("stored_rows"))
    window = _monthly_delivery_window()
    rows_before = F.coalesce(F.lag("rows_after").over(window), "stored_rows", F.lit(0))
    return join_groups(incoming_counts, stored_counts, MONTH_COLUMNS, "left").select(
        "delivery_id",
        *MONTH_COLUMNS,
        F.lag("delivery_id").over(window).alias("previous_delivery_id"),
        rows_before.alias("rows_before"),
        "rows_after",
        (F.col("rows_after") < rows_before).alias("shrinks"),
    )


def detect_product_changes(deliveries: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Return products added, removed or repriced between consecutive deliveries of a month."""
    prices = materialize(
        with_future_month(raw_listings)
        .groupBy(
            "delivery_id", *MONTH_COLUMNS, trim_to_null(NAME_COLUMN).alias(NAME_COLUMN)
        )
        .agg(F.min(stripped_number(F.col(PRICE_COLUMN))).alias("price"))
    ).where(has_product_name() & has_month())

    # Each delivery is "new" when compared with the previous one and "old" against the next.
    window = _monthly_delivery_window()
    redelivery_id = F.when(F.row_number().over(window) > 1, F.col("delivery_id"))
    comparisons, stats = materialize_with_stats(
        prices.select("delivery_id", *MONTH_COLUMNS)
        .distinct()
        .join(deliveries, "delivery_id")
        .withColumns({"new": redelivery_id, "old": F.lead("delivery_id").over(window)})
        .unpivot(
            ["delivery_id", *MONTH_COLUMNS], ["old", "new"], "side", "later_delivery"
        )
        .dropna(subset="later_delivery")
    )

    is_old = F.col("side") == "old"
    is_new = F.col("side") == "new"
    old_price, new_price = (
        F.min(F.when(side, F.col("price"))) for side in (is_old, is_new)
    )
    change_type = (
        F.when(~F.bool_or(is_old), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(~old_price.eqNullSafe(new_price), "repriced")
    )
    return (
        join_groups(
            prices, stats.join_side(comparisons), ["delivery_id", *MONTH_COLUMNS]
        )
        .groupBy(
            F.col("later_delivery").alias("delivery_id"), *MONTH_COLUMNS, NAME_COLUMN
        )
        .agg(
            change_type.alias("change_type"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
        .where(F.col("change_type").isNotNull())
    )
