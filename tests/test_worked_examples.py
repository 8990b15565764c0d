"""Tests for analytics and data quality queries on small datasets with hand-computed results."""

from __future__ import annotations

import math

import pytest

from shelfmart.analytics import queries as analytics
from shelfmart.quality import queries as quality
from shelfmart.schemas import NAME_COLUMN, PRICE_COLUMN
from tests.builders import make_listing, parse_utc, write_archive
from tests.comparison import assert_rows_equal

# Delivery 3 arrives first; 1 and 2 share a timestamp, so the lower ID is treated as earlier.
DELIVERIES = [
    (1, parse_utc("2025-10-02")),
    (2, parse_utc("2025-10-02")),
    (3, parse_utc("2025-10-01")),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_archive(tmp_path, **tables))


def seen(name: str | None, month: int, price: float | None = 1.0, **overrides) -> dict:
    return make_listing(name, price, f"2025-{month:02d}-01", **overrides)


def raw(
    delivery_id: int,
    name: str | None,
    price: str | None,
    collected_at: str | None = "2025-08-01",
) -> dict:
    return {
        "delivery_id": delivery_id,
        NAME_COLUMN: name,
        PRICE_COLUMN: price,
        "collected_at": collected_at,
    }


def test_churn_compares_with_previous_non_empty_month(run):
    names_by_month = {1: ["a", "a", "b", None], 2: ["a", "c"], 4: ["a", "b", "d"]}
    rows = [
        seen(name, month) for month, names in names_by_month.items() for name in names
    ]
    assert_rows_equal(
        run(analytics.assortment_churn, fact_sales=[*rows, make_listing("undated")]),
        [(2025, 1, 2, 2, 0, 0, 0), (2025, 2, 2, 1, 1, 0, 1), (2025, 4, 3, 1, 1, 1, 1)],
    )


def test_rating_transitions_break_ties_by_bucket_name_and_skip_gaps(run):
    buckets = [
        ("a", 1, "Good"),
        ("a", 1, "Average"),
        ("a", 2, "Good"),
        ("a", 4, "Poor"),
    ]
    buckets += [("b", 1, "Average"), ("b", 2, "Average"), ("b", 3, "Good")]
    rows = [
        seen(name, month, rating=3.0, rating_bucket=bucket)
        for name, month, bucket in buckets
    ]
    assert_rows_equal(
        run(
            analytics.rating_transitions, fact_sales=[*rows, seen("b", 4, rating=None)]
        ),
        [("Average", "Good", 2, 2 / 3), ("Average", "Average", 1, 1 / 3)],
    )


def test_matched_price_index_chains_median_price_ratios(run):
    prices = [
        ("a", 1, 10.0),
        ("a", 1, 30.0),
        ("b", 1, 5.0),
        ("a", 3, 160.0),
        ("b", 3, 2.5),
    ]
    prices += [("b", 3, 0.0), ("c", 4, 7.0), ("c", 5, 3.5), (None, 5, 9.0)]
    assert_rows_equal(
        run(
            analytics.matched_price_index,
            transformed_listings=[seen(*row) for row in prices],
        ),
        [
            (None, 2025, 1, 0, None, 100.0),
            (None, 2025, 3, 2, 2.0, 200.0),
            (None, 2025, 4, 0, None, 200.0),
            (None, 2025, 5, 1, 0.5, 100.0),
        ],
    )


def test_monthly_trend_fills_gaps_and_weights_moving_average_by_price_count(run):
    prices = [
        ("2024-01", 10.0),
        ("2024-01", 10.0),
        ("2024-01", None),
        ("2024-03", 40.0),
    ]
    rows = [
        make_listing("a", price, f"{month}-01")
        for month, price in [*prices, ("2025-01", 15.0)]
    ]
    assert_rows_equal(
        run(analytics.monthly_trend, fact_sales=rows),
        [
            (2024, 1, 3, 10.0, 10.0, None),
            (2024, 2, 0, None, 10.0, None),
            (2024, 3, 1, 40.0, 20.0, None),
            *((2024, month, 0, None, 40.0, None) for month in (4, 5)),
            *((2024, month, 0, None, None, None) for month in range(6, 13)),
            (2025, 1, 1, 15.0, 15.0, 1.5),
        ],
    )


def test_outliers_differ_from_median_by_more_than_factor_of_four(run):
    rows = [seen("a", 1, price) for price in (0.0, 2.0, 7.0, 7.0, 9.0, 32.0, None)]
    rows += [make_listing("a", 33.0)] * 2
    rows += [seen("too few", 1, price) for price in (1.0, 1.0, 1.0, 99.0, None)]
    assert_rows_equal(
        run(analytics.price_outliers, fact_sales=rows),
        [("a", 2025, 1, 0.0, 8.0, "low"), *[("a", None, None, 33.0, 8.0, "high")] * 2],
    )


def test_rank_correlation_uses_average_ranks_for_ties(run):
    pairs = [
        (1.0, 1.0),
        (1.0, 2.0),
        (2.0, 3.0),
        (8.0, 4.0),
        (5.0, 45.0),
        (0.0, 1.0),
        (5.0, None),
    ]
    rows = [make_listing("a", price, rating=rating) for price, rating in pairs]
    rows += [
        make_listing("b", price, rating=4.0, category="Flat") for price in (1.0, 2.0)
    ]
    assert_rows_equal(
        run(analytics.price_rating_correlation, transformed_listings=rows),
        [
            (None, 4, 11 / math.sqrt(34 * 5), 4.5 / math.sqrt(4.5 * 5)),
            ("Flat", 2, None, None),
        ],
    )


def test_delivery_changes_compares_with_previous_delivery_for_same_month(run):
    rows = [raw(3, "a", "$5"), raw(3, "b", "7"), raw(3, "c", None), raw(3, "e", "n/a")]
    rows += [raw(1, "a", "1", "2025-09-01"), raw(2, "a", "5.00"), raw(2, "a", "9")]
    rows += [raw(2, "c", "2"), raw(2, "d", "3"), raw(2, "e", None)]
    rows += [raw(2, None, "1"), raw(2, "f", "1", "soon")]
    assert_rows_equal(
        run(quality.delivery_changes, deliveries=DELIVERIES, raw_listings=rows),
        [
            (2, 2025, 8, "b", "removed", 7.0, None),
            (2, 2025, 8, "c", "repriced", None, 2.0),
            (2, 2025, 8, "d", "added", None, 3.0),
        ],
    )


def test_delivery_impact_compares_with_overwritten_partition(run):
    rows = [raw(3, "a", "1"), raw(3, " a ", "1"), raw(1, "a", None), raw(1, "a", " ")]
    rows += [raw(2, "a", "1"), raw(2, "b", "1"), raw(2, "a", "1", None)]
    tables = {"deliveries": DELIVERIES, "transformed_listings": [seen("a", 8)] * 2}
    assert_rows_equal(
        run(quality.delivery_month_impact, raw_listings=rows, **tables),
        [
            (3, 2025, 8, None, 2, 1, True),
            (1, 2025, 8, 3, 1, 2, False),
            (2, 2025, 8, 1, 2, 2, False),
            (2, None, None, None, 0, 1, False),
        ],
    )


def test_profile_distinguishes_null_blank_and_unparseable_values(run):
    rows = [
        raw(1, "é", " $5 "),
        raw(1, "É", "$5", "2025-02-30"),
        raw(1, "  ", "1.2.3", None),
    ]
    profile_df = run(quality.feed_quality_profile, raw_listings=rows)
    assert_rows_equal(
        profile_df.where(
            profile_df.column_name.isin(
                NAME_COLUMN, PRICE_COLUMN, "collected_at", "rating"
            )
        ),
        [
            (1, NAME_COLUMN, 3, 0, 1, 0, 2, 2),
            (1, PRICE_COLUMN, 3, 0, 0, 1, 2, 5),
            (1, "collected_at", 3, 1, 0, 1, 2, 10),
            (1, "rating", 3, 3, 0, 0, 0, None),
        ],
    )


def test_single_incompatible_value_widens_inferred_type(run):
    header = "a,b,c,d,e,f"
    lines = [
        "007,1,1,2025-08-01 10:00:00,1,",
        header,
        '-2147483648,2147483648,1e3,,"1,234"',
    ]
    files = [(1, parse_utc("2025-10-01"), header)]
    numbered_lines = [(i, 1, line) for i, line in enumerate(lines)]
    expected_types = [("int", 2), ("bigint", 2), ("double", 2), ("timestamp", 1)]
    expected_types += [("string", 2), ("string", 0)]
    assert_rows_equal(
        run(quality.csv_infer_types, csv_files=files, csv_lines=numbered_lines),
        [
            (1, position, *type_and_count)
            for position, type_and_count in enumerate(expected_types, start=1)
        ],
    )
