"""Mean prices that are robust to misread values, using iterative sigma clipping.

Clipping can take dozens of iterations, too many to run a Spark job for each. Spark therefore
aggregates a category's prices into a histogram with a bounded number of narrow bins, and a single
task iterates on those. This is exact as long as the bounds fall between bins. When a bound splits
a bin, Spark rebuilds the histogram from the remaining prices.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_valid_price
from shelfmart.functions.numbers import weighted_mean
from shelfmart.operators.joins import join_groups, union_all
from shelfmart.schemas import PRICE_COLUMN
from shelfmart.workspace import materialize, materialize_with_stats

# Prevents rounding error from dropping a price that lies exactly on a bound.
_BOUNDS_TOLERANCE_FACTOR = 1 + 1e-11

_CLIPPING_STATE_SCHEMA = """
    category STRING, rounds INT, all_rows BIGINT, floor DOUBLE, ceiling DOUBLE, unfinished BOOLEAN,
    kept_rows BIGINT, avg_price DOUBLE, lowest_price DOUBLE, highest_price DOUBLE
"""


def _build_price_histogram(
    prices: DataFrame, bounds: DataFrame, max_cells: int
) -> DataFrame:
    """Aggregate the prices within each category's bounds into equal-width log-price bins."""
    log_price = F.log(PRICE_COLUMN)
    row_count = F.col("count")
    lower_bound = F.col("floor")
    bin_width = (F.col("ceiling") - lower_bound) / (max_cells - 1)
    bin_edge = lower_bound + bin_width * F.zeroifnull(
        F.floor(F.try_divide(log_price - lower_bound, bin_width))
    )
    # Compute the variance on offsets from the bin edge to avoid losing precision.
    offset = log_price - F.col("edge")
    mean_offset = weighted_mean(offset, row_count)
    return (
        join_groups(prices, bounds, ["category"])
        .where(log_price.between(lower_bound, F.col("ceiling")))
        .withColumn("edge", bin_edge)
        .groupBy(*bounds.columns, "edge")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count * F.col(PRICE_COLUMN)).alias("price_sum"),
            F.min(PRICE_COLUMN).alias("lowest_price"),
            F.max(PRICE_COLUMN).alias("highest_price"),
            F.min(log_price).alias("low"),
            F.max(log_price).alias("high"),
            (F.col("edge") + mean_offset).alias("centre"),
            F.abs(
                weighted_mean(offset * offset, row_count) - mean_offset * mean_offset
            ).alias("variance"),
        )
    )


def _make_sigma_clipper(num_stddevs: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the clipping function as a closure so that executors need not import this package."""

    def clip(bins: pd.DataFrame) -> pd.DataFrame:
        state = bins[["category", "all_rows"]].head(1)
        needs_rebinning = False
        iterations, lower_bound, upper_bound = (
            bins[name].iloc[0] for name in ("rounds", "floor", "ceiling")
        )
        while not needs_rebinning and bins.low.min() < bins.high.max():
            mean = np.average(bins.centre, weights=bins.rows)
            variance = np.average(
                bins.variance + (bins.centre - mean) ** 2, weights=bins.rows
            )
            threshold = num_stddevs * _BOUNDS_TOLERANCE_FACTOR * np.sqrt(variance)
            lower_bound = max(lower_bound, mean - threshold)
            upper_bound = min(upper_bound, mean + threshold)
            within_bounds = (bins.low >= lower_bound) & (bins.high <= upper_bound)
            if within_bounds.all():
                break
            overlaps = (bins.high >= lower_bound) & (bins.low <= upper_bound)
            bins, iterations, needs_rebinning = (
                bins[overlaps],
                iterations + 1,
                (overlaps & ~within_bounds).any(),
            )
        return state.assign(
            rounds=iterations,
            floor=lower_bound,
            ceiling=upper_bound,
            unfinished=needs_rebinning,
            kept_rows=bins.rows.sum(),
            avg_price=bins.price_sum.sum() / bins.rows.sum(),
            lowest_price=bins.lowest_price.min(),
            highest_price=bins.highest_price.max(),
        )

    return clip


def clipped_category_prices(
    listings: DataFrame, num_stddevs: float = 3.0, max_cells: int = 100_000
) -> DataFrame:
    """Compute sigma-clipped price statistics per category.

    Log prices more than ``num_stddevs`` standard deviations from the mean are dropped until
    convergence. ``rounds`` counts the iterations that dropped rows. ``max_cells`` caps the
    histogram bins that a task holds and does not affect the result.
    """
    if num_stddevs < 1:
        raise ValueError("a limit below one deviation could drop every price")
    prices = materialize(
        listings.where(has_valid_price()).groupBy("category", PRICE_COLUMN).count()
    )
    bounds, pending_stats = materialize_with_stats(
        prices.groupBy("category").agg(
            F.lit(0).alias("rounds"),
            F.sum("count").alias("all_rows"),
            F.min(F.log(PRICE_COLUMN)).alias("floor"),
            F.max(F.log(PRICE_COLUMN)).alias("ceiling"),
        )
    )
    results = []
    while pending_stats.rows or not results:
        bins = _build_price_histogram(
            prices, pending_stats.join_side(bounds), max_cells
        )
        state, pending_stats = materialize_with_stats(
            bins.groupBy("category").applyInPandas(
                _make_sigma_clipper(num_stddevs), _CLIPPING_STATE_SCHEMA
            ),
            counted=F.col("unfinished"),
        )
        results.append(state.where(~F.col("unfinished")))
        bounds = state.where("unfinished").select(*bounds.columns)

    dropped_rows = (F.col("all_rows") - F.col("kept_rows")).alias("dropped_rows")
    return union_all(results).select(
        "category",
        "rounds",
        "kept_rows",
        dropped_rows,
        "avg_price",
        "lowest_price",
        "highest_price",
    )
