"""Forecast each category's typical price and discount share.

Each monthly series is smoothed with Holt's method (Hyndman and Athanasopoulos, "Forecasting:
Principles and Practice", chapter 8), using the smoothing parameters that best fit its history.
Histories are too short to estimate seasonality per category, so seasonal effects are pooled across
categories by comparing the same month of earlier years with its surrounding months.
"""

from __future__ import annotations

from collections.abc import Iterable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_month, has_product_name, has_valid_price
from shelfmart.functions.times import month_number, year_and_month
from shelfmart.operators.joins import join_groups
from shelfmart.operators.order_statistics import median_from_ranks, rank_values
from shelfmart.schemas import NAME_COLUMN, PRICE_COLUMN
from shelfmart.workspace import materialize

# Candidate [alpha, beta] pairs: the smoothing parameters for level and trend.
_SMOOTHING_RATE_GRID = [[0.2, 0.0], [0.5, 0.0], [0.9, 0.0], [0.5, 0.1], [0.9, 0.4]]

# Initial squared error of every series, so short series also get a nonzero prediction interval.
_PRIOR_VARIANCE = 0.04

_SEASONAL_HALF_WINDOW_MONTHS = 3

# Identifies a series as of the end of the ``cutoff`` month.
_SERIES_KEYS = ("cutoff", "category", "measure")


def monthly_history(listings: DataFrame) -> DataFrame:
    """Return the median product price and mean discount share per category and ``month``.

    Products are weighted equally, regardless of their listing count.
    """
    keys = ["category", "month"]
    products = materialize(
        listings.where(has_product_name() & has_month() & has_valid_price())
        .groupBy("category", month_number().alias("month"), NAME_COLUMN)
        .agg(F.avg(PRICE_COLUMN).alias("price"), F.avg("discount_flag").alias("share"))
        .drop(NAME_COLUMN)
    )
    prices = rank_values(products, keys, "price").groupBy(*keys)
    shares = products.groupBy(*keys).agg(
        F.count("*").alias("products"), F.avg("share").alias("discount_share")
    )
    return join_groups(
        shares, prices.agg(median_from_ranks("price").alias("typical_price")), keys
    )


def _build_series(listings: DataFrame) -> tuple[DataFrame, int]:
    """Return the log-price and log-odds series, and the last month.

    These scales keep back-transformed forecasts within the valid range.
    """
    share = (F.col("discount_share") * F.col("products") + 0.5) / (
        F.col("products") + 1
    )
    log_odds = F.log(share / (1 - share))
    measures = {"typical_price": F.log("typical_price"), "discount_share": log_odds}
    series = materialize(
        monthly_history(listings)
        .withColumns(measures)
        .unpivot(["category", "month"], list(measures), "measure", "value")
    )
    return series, series.agg(F.max("month")).first()[0] or 0


def _month_of_year() -> Column:
    return (F.col("month") % 12).alias("month_of_year")


def _estimate_seasonal_effects(history_df: DataFrame) -> DataFrame:
    """Estimate each calendar month's seasonal effect, soft-thresholded at two standard errors."""
    series_window = Window.partitionBy(*_SERIES_KEYS)
    ordered_window = series_window.orderBy("month")
    centered_window = ordered_window.rangeBetween(
        -_SEASONAL_HALF_WINDOW_MONTHS, _SEASONAL_HALF_WINDOW_MONTHS
    )
    value_diff, month_diff = (
        F.col(name) - F.lag(name).over(ordered_window) for name in ("value", "month")
    )
    slope = F.zeroifnull(F.percentile("slope", 0.5).over(series_window))
    mean_residual = F.avg("surprise")
    threshold = 2 * F.stddev("surprise") / F.sqrt(F.count("*"))
    return (
        history_df.withColumn("slope", value_diff / month_diff)
        .withColumn(
            "level", F.col("value") - slope * (F.col("month") - F.col("cutoff"))
        )
        .withColumn(
            "surprise",
            F.col("level") - F.percentile("level", 0.5).over(centered_window),
        )
        .groupBy("cutoff", "measure", _month_of_year())
        .agg(
            (
                F.signum(mean_residual)
                * F.greatest(F.abs(mean_residual) - threshold, F.lit(0))
            ).alias("season")
        )
    )


def _apply_exponential_smoothing(points: Column, alpha: Column, beta: Column) -> Column:
    """Apply Holt's method and return the final month, level, trend and sum of squared errors."""

    def build_state(month: Column, level: Column, trend: Column, sse: Column) -> Column:
        return F.struct(
            sse.alias("errors"),
            month.alias("origin"),
            level.alias("level"),
            trend.alias("trend"),
        )

    def update_state(state: Column, point: Column) -> Column:
        gap = point.month - state.origin
        expected = state.level + gap * state.trend
        error = point.value - expected
        level = expected + alpha * error
        trend = state.trend + beta * error / gap
        return build_state(point.month, level, trend, state.errors + error * error)

    initial_state = build_state(
        points[0].month - 1, points[0].value, F.lit(0.0), F.lit(_PRIOR_VARIANCE)
    )
    return F.aggregate(points, initial_state, update_state)


def _fit_smoothing(series: DataFrame) -> DataFrame:
    """Return the best smoothing fit for each series. Expects one point per series and month."""
    points = F.sort_array(F.collect_list(F.struct("month", "value")))
    num_months = F.size("points")

    def fit_candidate(rates: Column) -> Column:
        return _apply_exponential_smoothing(
            F.col("points"), rates[0], rates[1]
        ).withField("rates", rates)

    def score_by_aic(fit: Column) -> Column:
        """Pair a fit with its AIC, which penalises a trend for its two extra parameters."""
        penalty = F.when(fit.rates[1] > 0, 4).otherwise(0)
        return F.struct(num_months * F.log(fit.errors) + penalty, fit.alias("fit"))

    best_fit = F.array_min(
        F.transform(
            F.transform(F.lit(_SMOOTHING_RATE_GRID), fit_candidate), score_by_aic
        )
    )["fit"]
    return (
        series.groupBy(*_SERIES_KEYS)
        .agg(
            points.alias("points"), F.max_by("observed", "month").alias("last_observed")
        )
        .withColumn("fit", best_fit)
        .select(*_SERIES_KEYS, "last_observed", num_months.alias("months"), "fit.*")
    )


def _forecast_from_cutoffs(
    series: DataFrame, cutoffs: Iterable[int], horizon: int, coverage: float
) -> DataFrame:
    """Forecast the ``expected`` value and interval ``margin`` for the months after each cutoff."""
    history_df = series.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
    history_df = history_df.where(F.col("month") <= F.col("cutoff"))
    seasonal_df = _estimate_seasonal_effects(history_df)
    seasonal_effect = F.zeroifnull("season")

    def join_seasonal_effects(df: DataFrame) -> DataFrame:
        keys = ["cutoff", "measure", "month_of_year"]
        return join_groups(df.select("*", _month_of_year()), seasonal_df, keys, "left")

    adjusted_df = join_seasonal_effects(history_df).withColumns(
        {"observed": F.col("value"), "value": F.col("value") - seasonal_effect}
    )

    steps = F.col("month") - F.col("origin")
    alpha = F.col("rates")[0]
    beta = F.col("rates")[1]
    variance_growth = (
        alpha**2 + alpha * beta * steps + beta**2 * steps * (2 * steps - 1) / 6
    )
    stddev = F.sqrt(
        F.col("errors") / F.col("months") * (1 + (steps - 1) * variance_growth)
    )
    future_df = (
        _fit_smoothing(adjusted_df)
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month", F.col("cutoff") + F.col("months_ahead"))
    )
    return join_seasonal_effects(future_df).withColumns(
        {
            "expected": F.col("level") + steps * F.col("trend") + seasonal_effect,
            "margin": NormalDist().inv_cdf((1 + coverage) / 2) * stddev,
        }
    )


def forecast_category_prices(
    listings: DataFrame, horizon: int = 3, coverage: float = 0.9
) -> DataFrame:
    """Return one forecast row per category and month after the last crawled month.

    ``typical_price`` and ``discount_share`` are defined in :func:`monthly_history`. Each has
    ``_low`` and ``_high`` columns bounding a prediction interval at the nominal ``coverage`` level.
    """
    series, last_month = _build_series(listings)
    expected = F.col("expected")
    margin = F.col("margin")
    inverse_transforms = {
        "typical_price": F.exp,
        "discount_share": lambda log_odds: 1 / (1 + F.exp(-log_odds)),
    }
    estimates = {"": expected, "_low": expected - margin, "_high": expected + margin}
    columns = (
        F.max(F.when(F.col("measure") == measure, invert(estimate))).alias(
            measure + suffix
        )
        for measure, invert in inverse_transforms.items()
        for suffix, estimate in estimates.items()
    )
    forecasts = _forecast_from_cutoffs(series, [last_month], horizon, coverage)
    return forecasts.groupBy("category", *year_and_month("month"), "months_ahead").agg(
        *columns
    )


def backtest_forecasts(
    listings: DataFrame, cutoffs: int = 6, horizon: int = 3, coverage: float = 0.9
) -> DataFrame:
    """Run a rolling-origin backtest over the last ``cutoffs`` months.

    Returns one row per measure and ``months_ahead``. Errors are mean absolute errors of log prices
    or log odds; ``naive_error`` is the baseline of carrying the last observation forward.
    """
    series, last_month = _build_series(listings)
    abs_error = F.abs(F.col("value") - F.col("expected"))
    forecasts = _forecast_from_cutoffs(
        series, range(last_month - cutoffs, last_month), horizon, coverage
    )
    return (
        join_groups(forecasts, series, ["category", "measure", "month"])
        .groupBy("measure", "months_ahead")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(abs_error).alias("error"),
            F.avg(F.abs(F.col("value") - F.col("last_observed"))).alias("naive_error"),
            F.avg((abs_error <= F.col("margin")).cast("int")).alias("within_range"),
        )
    )
