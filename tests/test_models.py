"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from shelfmart.functions.times import month_number
from shelfmart.models import segments
from shelfmart.models.categories import predict_category
from shelfmart.models.discounts import predict_discount
from shelfmart.models.forecasts import (
    backtest_forecasts,
    forecast_category_prices,
    monthly_history,
)
from shelfmart.models.holdout import is_held_out
from shelfmart.models.prices import estimate_price
from shelfmart.models.ridge import predict_unlabelled
from shelfmart.models.segments import segment_products
from shelfmart.schemas import DIM_PRODUCT, MONTH_COLUMNS, NAME_COLUMN, PRICE_COLUMN
from shelfmart.sources.tables import read_fact, read_listings, read_table
from tests.builders import make_fact_sales_df, make_df, listings, make_listing
from tests.comparison import assert_rows_equal


@pytest.fixture(params=["shop_archive", "large_shop_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def test_segments_are_compact_and_converged(spark, archive):
    products_pdf = segment_products(read_fact(spark, archive)).toPandas()
    features = products_pdf[["log_price", "avg_rating", "log_reviews"]]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(products_pdf.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), products_pdf.segment]
    assert (
        list(centroids.index) == list(range(8)) and products_pdf[NAME_COLUMN].is_unique
    )
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (features.values**2).sum()


def test_segments_are_refined_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "KMeans", lambda **kwargs: KMeans(**kwargs | {"maxIter": 1})
    )
    prices = np.random.default_rng(0).lognormal(size=40).tolist()
    rows = [
        make_listing(str(price), price, rating=4.0, number_of_reviews=1.0)
        for price in prices
    ]
    products_pdf = segment_products(
        make_fact_sales_df(spark, rows), segments=4, min_settled=1.0
    ).toPandas()
    centroids = products_pdf.groupby("segment").log_price.mean()
    nearest = np.abs(products_pdf.log_price.values[:, None] - centroids.values).argmin(
        axis=1
    )
    assert (centroids.index[nearest] == products_pdf.segment).all()


def test_products_with_identical_features_form_one_segment(spark):
    rows = [
        make_listing(name, 0.1, rating=4.1, number_of_reviews=3.0)
        for name in "abbbccccccc"
    ]
    assert_rows_equal(
        segment_products(make_fact_sales_df(spark, rows)).select("segment"), [(0,)] * 3
    )


def test_category_predictions_halve_majority_class_baseline_errors(spark, archive):
    products_df = read_table(spark, archive, "dim_product")
    labelled_df = products_df.dropna()
    labels = set(map(tuple, labelled_df.collect()))
    (majority_class,) = (
        labelled_df.where(~is_held_out()).agg(F.mode("category")).first()
    )
    held_out_rows = (
        predict_category(products_df).where("row_role = 'held_out'").collect()
    )
    expected = {name for name, _ in labels if len(name) % 5 == 0}
    assert sorted(row[NAME_COLUMN] for row in held_out_rows) == sorted(expected)
    error_count = sum(
        (row[NAME_COLUMN], row.predicted_category) not in labels
        for row in held_out_rows
    )
    assert error_count <= 0.5 * sum(
        (row[NAME_COLUMN], majority_class) not in labels for row in held_out_rows
    )


def test_category_model_learns_only_from_training_names(spark):
    training_rows = [
        ("red kettle 1", "Home"),
        ("kettle", "Home"),
        ("red cable", "Tech"),
    ]
    scoring_rows = [
        ("cable", "Home"),
        ("cable", None),
        ("big kettle", "Toys"),
        ("★", None),
        ("new", None),
    ]
    predictions_df = predict_category(
        make_df(spark, [*training_rows, *scoring_rows], DIM_PRODUCT.schema)
    )
    assert_rows_equal(
        predictions_df,
        [
            ("cable", "held_out", "Tech"),
            ("big kettle", "held_out", "Home"),
            ("★", "missing", "Home"),
            ("new", "missing", "Home"),
        ],
    )
    untrained_predictions_df = predict_category(
        make_df(spark, scoring_rows, DIM_PRODUCT.schema)
    )
    assert_rows_equal(
        untrained_predictions_df.select("predicted_category"), [(None,)] * 4
    )


def test_price_estimates_beat_median_baseline(spark, archive):
    listings_df = read_listings(spark, archive)
    median_price = F.median(F.when(F.col(PRICE_COLUMN) > 0, F.col(PRICE_COLUMN))).alias(
        "price"
    )
    products_df = (
        listings_df.dropna(subset=NAME_COLUMN).groupBy(NAME_COLUMN).agg(median_price)
    )
    (baseline_price,) = products_df.where(~is_held_out()).agg(F.median("price")).first()

    estimates_df = estimate_price(listings_df)
    scoring_df = products_df.where(is_held_out() | F.isnull("price"))
    assert_rows_equal(estimates_df.drop("estimated_price"), scoring_df.collect())
    estimates_pdf = estimates_df.toPandas()
    assert (estimates_pdf.estimated_price > 0).all() and np.isfinite(
        estimates_pdf.estimated_price
    ).all()
    log_mae = (
        np.log(estimates_pdf.estimated_price / estimates_pdf.actual_price).abs().mean()
    )
    assert (
        log_mae
        <= 0.6 * np.log(baseline_price / estimates_pdf.actual_price).abs().mean()
    )


def test_price_model_learns_from_rare_token_in_large_vocabulary(spark):
    common_text = " ".join(f"w{index}" for index in range(2000))
    brand_prices = {"zenit": 900.0, "zebra": 9.0}
    prices = {
        f"{brand} {n}": price for brand, price in brand_prices.items() for n in "abc"
    }
    prices |= {"zenit x": None, "zebra y": None}
    rows = [
        make_listing(name, price, about_product=common_text)
        for name, price in prices.items()
    ]
    estimates = dict(
        estimate_price(listings(spark, rows)).drop("actual_price").collect()
    )
    assert estimates["zenit x"] > 10 * estimates["zebra y"]


def test_large_vocabulary_weights_are_not_collected_to_driver(spark, monkeypatch):
    monkeypatch.setattr(
        LinearRegression, "fit", lambda *_: pytest.fail("fetches every weight")
    )
    long_description = " ".join(f"w{index}" for index in range(20_000))
    rows = [make_listing(f"zenit {n}", 900.0) for n in "abc"]
    rows += [make_listing(f"zebra {n}", 9.0) for n in "abc"]
    rows += [make_listing("zenit x", None), make_listing("zebra y", None)]
    rows += [make_listing("manual", 90.0, about_product=long_description)]
    estimates = dict(
        estimate_price(listings(spark, rows)).drop("actual_price").collect()
    )
    assert estimates["zenit x"] > 10 * estimates["zebra y"]


def test_distributed_and_driver_weights_give_same_estimates(spark, monkeypatch):
    prices = {
        "red lamp": 20.0,
        "red desk": 300.0,
        "oak desk": 500.0,
        "big oak bed": 900.0,
    }
    prices |= {"oak lamp": None, "big red bed": None, "plain desk": 250.0}
    listings_df = listings(
        spark, [make_listing(name, price) for name, price in prices.items()]
    )
    driver_estimates = dict(estimate_price(listings_df).drop("actual_price").collect())
    monkeypatch.setattr("shelfmart.models.prices._MAX_FETCHED_FEATURES", 0)
    distributed_estimates = dict(
        estimate_price(listings_df).drop("actual_price").collect()
    )
    assert len(driver_estimates) == 3 and distributed_estimates == pytest.approx(
        driver_estimates, rel=1e-3
    )


def test_ridge_with_common_and_rare_features_matches_closed_form_solution(spark):
    rng = np.random.default_rng(0)
    feature_mask = rng.random((40, 8)) < 0.3
    labels = rng.normal(5, size=30)
    rows = [
        (
            n,
            float(labels[n]) if n < 30 else None,
            np.flatnonzero(feature_mask[n]).tolist(),
        )
        for n in range(40)
    ]
    df = make_df(spark, rows, "id long, label double, features array<int>")
    predictions_df = predict_unlabelled(
        df, penalty=0.7, common_features=3, tolerance=1e-16
    )
    x = np.c_[np.ones(40), feature_mask]
    weights = np.linalg.solve(
        x[:30].T @ x[:30] + np.diag([0] + [0.7] * 8), x[:30].T @ labels
    )
    expected = dict(enumerate(x[30:] @ weights, start=30))
    assert dict(predictions_df.select("id", "prediction").collect()) == pytest.approx(
        expected
    )


def test_held_out_prices_do_not_leak_into_estimates(spark, awkward_archive):
    listings_df = read_listings(spark, awkward_archive)
    repriced_df = listings_df.withColumn(
        PRICE_COLUMN, F.when(is_held_out(), 7.0).otherwise(F.col(PRICE_COLUMN))
    )
    before_df, after_df = (
        estimate_price(df).drop("actual_price") for df in (listings_df, repriced_df)
    )
    assert_rows_equal(after_df, before_df.collect())


@pytest.mark.parametrize(
    ("training", "estimate"), [([], None), ([make_listing("a", 8.0)], 8.0)]
)
def test_price_estimates_with_empty_or_single_row_training_set(
    spark, training, estimate
):
    estimates_df = estimate_price(
        listings(spark, [*training, make_listing("b", None), make_listing("12345")])
    )
    assert_rows_equal(estimates_df, [("b", None, estimate), ("12345", 1.0, estimate)])


def test_discount_probabilities_meet_auc_threshold(spark, archive):
    predictions_pdf = predict_discount(read_fact(spark, archive)).toPandas()
    assert predictions_pdf.discount_chance.between(0, 1).all()
    pos_scores, neg_scores = (
        predictions_pdf.discount_chance[predictions_pdf.discounted == flag].values
        for flag in (1, 0)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= (0.62 if min(len(pos_scores), len(neg_scores)) >= 1000 else 0.55)


def test_target_month_does_not_leak_into_discount_probabilities(spark, shop_archive):
    fact_df = read_fact(spark, shop_archive)
    is_target_month = month_number().eqNullSafe(
        fact_df.agg(F.max(month_number())).first()[0]
    )
    flipped_df = fact_df.where(is_target_month).withColumn(
        "discount_flag", 1 - F.col("discount_flag")
    )
    modified_df = fact_df.where(~is_target_month).union(flipped_df).union(flipped_df)
    before_df, after_df = (
        predict_discount(df).drop("discounted") for df in (fact_df, modified_df)
    )
    assert_rows_equal(after_df, before_df.collect())


def test_discount_probabilities_distinguish_similar_histories(spark):
    def make_month_rows(name: str, month: int, discounted_count: int) -> list[dict]:
        collected_at = f"2025-0{month}-01"
        return [
            make_listing(name, at=collected_at, discount_flag=int(n < discounted_count))
            for n in range(100)
        ]

    discount_counts = [("always", 100), ("never", 0), ("a", 50), ("b", 51)]
    rows = [
        row
        for name, count in discount_counts
        for n in (1, 2, 3)
        for row in make_month_rows(name, n, count)
    ]
    probabilities = dict(
        predict_discount(make_fact_sales_df(spark, rows)).drop("discounted").collect()
    )
    assert probabilities["a"] < probabilities["b"]


@pytest.mark.parametrize("earlier_flags", [[], [0], [1, 1]])
def test_discount_probabilities_with_empty_or_single_class_history(
    spark, earlier_flags
):
    rows = [
        make_listing("a", at="2025-01-01", discount_flag=flag) for flag in earlier_flags
    ]
    (row,) = predict_discount(
        make_fact_sales_df(spark, [*rows, make_listing("b", at="2025-02-01")])
    ).collect()
    assert 0 <= row.discount_chance <= 1


def test_forecast_accuracy_and_interval_coverage_on_held_out_months(spark, archive):
    listings_df = read_listings(spark, archive)
    history_pdf = monthly_history(listings_df).toPandas()
    cutoff_month = history_pdf.month.max() - 3
    forecasts = forecast_category_prices(
        listings_df.where(month_number() <= int(cutoff_month))
    )
    forecasts = forecasts.withColumn("month", month_number()).toPandas()
    eval_pdf = forecasts.merge(
        history_pdf, on=["category", "month"], suffixes=("", "_true")
    )
    eval_pdf = eval_pdf.merge(
        history_pdf[history_pdf.month == cutoff_month],
        on="category",
        suffixes=("", "_last"),
    )

    for measure in ("typical_price", "discount_share"):
        actuals = eval_pdf[f"{measure}_true"]
        assert (
            actuals.between(
                eval_pdf[f"{measure}_low"], eval_pdf[f"{measure}_high"]
            ).mean()
            >= 0.8
        )
        mae, naive_mae = (
            (eval_pdf[c] - actuals).abs().mean() for c in (measure, f"{measure}_last")
        )
        assert mae <= 1.1 * naive_mae


def test_forecasts_beat_naive_baseline_in_rolling_backtest(spark, archive):
    scores_pdf = (
        backtest_forecasts(read_listings(spark, archive))
        .toPandas()
        .groupby("measure")
        .mean()
    )
    assert len(scores_pdf) == 2
    assert (scores_pdf.error < scores_pdf.naive_error).all() and (
        scores_pdf.within_range >= 0.8
    ).all()


def test_forecasts_capture_yearly_seasonality_shared_by_all_categories(spark):
    months = [(2024, m) for m in range(7, 13)] + [(2025, m) for m in range(1, 11)]
    rows = [
        make_listing(
            "a", price / (1 + (month == 11)), f"{year}-{month:02}-01", category=category
        )
        for category, price in {"Home": 10.0, "Tech": 80.0}.items()
        for year, month in months
    ]
    forecasts_df = forecast_category_prices(listings(spark, rows)).where(
        "category = 'Home'"
    )
    prices_df = forecasts_df.select("crawl_month", "typical_price")
    assert_rows_equal(prices_df, [(11, 5.0), (12, 10.0), (1, 10.0)])


def test_forecasts_extrapolate_trend_across_gaps_and_year_boundary(spark):
    trend_rows = [
        make_listing("a", 1.1**m, f"2025-{m:02}-01")
        for m in (1, 2, 3, 5, 6, 7, 8, 10, 11, 12)
    ]
    single_observation = make_listing("b", 5.0, "2025-11-01", category="Home")
    forecasts_df = forecast_category_prices(
        listings(spark, [*trend_rows, single_observation])
    )
    rows = forecasts_df.orderBy("category", *MONTH_COLUMNS).collect()
    assert [row[:4] for row in rows] == [
        (c, 2026, m, m) for c in (None, "Home") for m in (1, 2, 3)
    ]
    expected = [1.1**13, 1.1**14, 1.1**15, 5, 5, 5]
    assert [row.typical_price for row in rows] == pytest.approx(expected, rel=0.03)
    for row in rows:
        assert 0 < row.typical_price_low < row.typical_price < row.typical_price_high
        assert (
            0
            < row.discount_share_low
            < row.discount_share
            < row.discount_share_high
            < 1
        )
