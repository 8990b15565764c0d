"""Tests for analytics with no SQL equivalent, checked against brute force or stated error bounds."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from shelfmart.analytics import queries, sql
from shelfmart.analytics.clipping import clipped_category_prices
from shelfmart.analytics.price_history import build_price_intervals
from shelfmart.analytics.price_indices import fixed_effects_price_index
from shelfmart.operators.star import join_product
from shelfmart.reports.dashboards import dashboard_sample
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, PRICE_COLUMN
from shelfmart.sources.tables import read_fact, read_listings, read_table, read_tables
from tests.builders import make_fact_sales_df, listings, make_listing
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture(params=["shop_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def group_prices_by_category(df: DataFrame) -> dict[str | None, list[float]]:
    prices = defaultdict(list)
    for category, price in (
        df.select("category", PRICE_COLUMN).dropna(subset=PRICE_COLUMN).collect()
    ):
        prices[category].append(price)
    return prices


def reference_clip_prices(df: DataFrame) -> list[tuple]:
    results = []
    for category, prices in group_prices_by_category(
        df.where(f"{PRICE_COLUMN} > 0")
    ).items():
        history = [prices]
        while len(history) < 2 or history[-1] != history[-2]:
            log_prices = [math.log(price) for price in history[-1]]
            mean, threshold = statistics.mean(log_prices), 3 * statistics.pstdev(
                log_prices
            )
            history.append(
                [
                    p
                    for p, log_p in zip(history[-1], log_prices)
                    if abs(log_p - mean) <= threshold
                ]
            )
        inliers = history[-1]
        counts = len(history) - 2, len(inliers), len(prices) - len(inliers)
        results.append(
            (category, *counts, statistics.mean(inliers), min(inliers), max(inliers))
        )
    return results


def test_sigma_clipping_matches_reference(spark, archive):
    expected = reference_clip_prices(read_listings(spark, archive))
    assert_rows_equal(queries.clipped_category_prices(spark, archive), expected)


@pytest.mark.parametrize("max_cells", [2, 40])
def test_sigma_clipping_is_exact_when_bounds_fall_inside_cells(spark, max_cells):
    rng = random.Random(6)
    rows = [
        make_listing("a", rng.paretovariate(1), category=c)
        for c in ["A", "A", None] * 300
    ]
    heavy_tailed_df = listings(spark, [*rows, make_listing("a", category="lone")])
    expected = reference_clip_prices(heavy_tailed_df)
    assert max(iterations for _, iterations, *_ in expected) > 2
    assert_rows_equal(
        clipped_category_prices(heavy_tailed_df, max_cells=max_cells), expected
    )


def test_sigma_clipping_keeps_price_at_exactly_three_sigma(spark):
    rows = [make_listing("a", 7.0, category="nine")] * 9 + [
        make_listing("a", 7.0, category="ten")
    ] * 10
    rows += [make_listing("a", 107.0, category=name) for name in ("nine", "ten")]
    assert_rows_equal(
        clipped_category_prices(listings(spark, rows)),
        [("nine", 0, 10, 0, 17.0, 7.0, 107.0), ("ten", 1, 10, 1, 7.0, 7.0, 7.0)],
    )


def test_fixed_effects_index_matches_least_squares_solution(spark, archive):
    log_prices = defaultdict(list)
    prices_df = (
        read_fact(spark, archive)
        .select(NAME_COLUMN, *MONTH_COLUMNS, PRICE_COLUMN)
        .where(f"{PRICE_COLUMN} > 0")
        .dropna()
    )
    for name, year, month, price in prices_df.collect():
        log_prices[name, (year, month)].append(math.log(price))
    names, months = (sorted(set(values)) for values in zip(*log_prices))
    design_matrix = [
        [key in observation for key in (*months[1:], *names)]
        for observation in log_prices
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, float), [*map(statistics.fmean, log_prices.values())]
    )[0]

    product_counts = Counter(month for _, month in log_prices)
    expected = [
        (*m, product_counts[m], 100 * math.exp(effect))
        for m, effect in zip(months, [0, *coefficients])
    ]
    assert_rows_equal(queries.fixed_effects_price_index(spark, archive), expected)


def test_index_is_null_for_months_disconnected_from_base_month(spark):
    observations = [("a", 1.0, 1), ("a", 2.0, 4), ("b", 6.0, 4), ("b", 9.0, 2)]
    observations += [("c", 5.0, 3), ("c", 5.0, 5)]
    fact_df = make_fact_sales_df(
        spark,
        [
            make_listing(name, price, f"2025-0{month}-01")
            for name, price, month in observations
        ],
    )
    index_df = fixed_effects_price_index(fact_df).select("crawl_month", "price_index")
    assert_rows_equal(
        index_df, [(1, 100.0), (2, 300.0), (3, None), (4, 200.0), (5, None)]
    )


@pytest.mark.parametrize("slot_seconds", [1, 86_400, 10**10])
def test_price_history_is_independent_of_time_bucket_size(
    spark, awkward_archive, slot_seconds
):
    intervals_df = build_price_intervals(
        read_listings(spark, awkward_archive), slot_seconds
    )
    assert_matches_sql(intervals_df, sql.PRICE_HISTORY_INTERVALS, awkward_archive)


def test_distinct_product_estimates_are_within_tolerance(spark, archive):
    names_by_group = defaultdict(set)
    named_df = read_listings(spark, archive).dropna(subset=NAME_COLUMN)
    for name, category, year, month in named_df.select(
        NAME_COLUMN, "category", *MONTH_COLUMNS
    ).collect():
        names_by_group["category_month", category, year, month].add(name)
        names_by_group["category", category, None, None].add(name)
        names_by_group["all", None, None, None].add(name)

    estimates = queries.approx_distinct_products(spark, archive).collect()
    assert Counter(row[:4] for row in estimates) == Counter(list(names_by_group))
    for row in estimates:
        assert row.products == pytest.approx(
            len(names_by_group[row[:4]]), rel=0.05, abs=2
        )


def test_price_quantile_rank_error_is_within_half_a_percent(spark, archive):
    fact_df, products_df = read_tables(spark, archive, "fact_sales", "dim_product")
    prices = group_prices_by_category(join_product(fact_df, products_df))
    quantiles = queries.approx_price_quantiles(spark, archive).collect()
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 6 * len(prices)
    for category, pct, count, price in quantiles:
        assert count == len(prices[category]) and price in prices[category]
        assert (
            sum(other < price for other in prices[category])
            <= count * (pct + 0.5) / 100 + 1
        )
        assert (
            sum(other <= price for other in prices[category])
            >= count * (pct - 0.5) / 100 - 1
        )


def test_most_listed_names_match_exact_counts(spark, archive):
    names_df = read_table(spark, archive, "raw_listings").select(NAME_COLUMN).dropna()
    counts = Counter(filter(None, (name.strip(" ") for (name,) in names_df.collect())))
    expected = [
        (name, count) for name, count in counts.items() if 500 * count >= counts.total()
    ]
    assert_rows_equal(queries.approx_most_listed(spark, archive), expected)


def test_dashboard_sample_is_representative_and_deterministic(spark, archive):
    def get_stratum(row) -> tuple:
        return row.crawl_year, row.crawl_month, row.rating_bucket

    fact_df = read_fact(spark, archive)
    rows = fact_df.collect()
    sample = dashboard_sample(fact_df, per_stratum=10).collect()
    stratum_sizes = Counter(map(get_stratum, rows))
    assert Counter(row[:-1] for row in sample) <= Counter(map(tuple, rows))
    assert Counter(map(get_stratum, sample)) == {
        key: min(size, 10) for key, size in stratum_sizes.items()
    }
    assert all(
        row.sample_weight == max(stratum_sizes[get_stratum(row)] / 10, 1)
        for row in sample
    )
    estimated_discount_count = sum(
        row.sample_weight * row.discount_flag for row in sample
    )
    assert abs(
        estimated_discount_count - sum(row.discount_flag for row in rows)
    ) < 0.05 * len(rows)

    assert_rows_equal(dashboard_sample(fact_df.repartition(7), per_stratum=10), sample)
    assert set(dashboard_sample(fact_df, per_stratum=10, seed=1).collect()) != set(
        sample
    )
