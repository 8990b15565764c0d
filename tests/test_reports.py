"""Tests for the star schema and the ten reports against hand-computed results."""

from __future__ import annotations

import pytest

from shelfmart.errors import SchemaError
from shelfmart.operators.cleaning import clean_listings
from shelfmart.operators.star import Star, join_product, split_star
from shelfmart.reports import standard
from shelfmart.reports.publishing import REPORTS, publish_reports
from shelfmart.workspace import materialize
from tests.builders import (
    CABLE,
    LAMP,
    SHOP_ROWS,
    make_fact_sales_df,
    feed,
    listings,
    make_listing,
)
from tests.comparison import assert_rows_equal

PRICES = [(LAMP, 80.0)] * 2 + [
    (LAMP, 100.0),
    (CABLE, 12.0),
    ("Desk", 1500.0),
    ("Mug", 5.0),
]

EXPECTED = {
    "most_reviewed": [
        ("Mug", None),
        (LAMP, 1200.0),
        (LAMP, 1200.0),
        (LAMP, 300.0),
        (CABLE, 50.0),
        ("Desk", 10.0),
        (None, 7.0),
    ],
    "best_sellers_by_category": [("Home", 3), ("Office", 3)],
    "rating_distribution": [
        ("Excellent", 2, 28.57),
        ("Good", 2, 28.57),
        ("Average", 1, 14.29),
        ("Poor", 2, 28.57),
    ],
    "price_by_rating": [
        ("Excellent", 80.0, 100.0),
        ("Good", 800.0, 1050.0),
        ("Average", 12.0, 10.0),
        ("Poor", 5.0, 0.0),
    ],
    "discount_effectiveness": [(1, 1660 / 3, 2200 / 3, 3), (0, 39.0, 110 / 3, 4)],
    "sponsored_vs_organic": [
        ("Sponsored", 2.5, 50.0),
        ("Organic", 29.45 / 7, 5410 / 7),
    ],
    "price_extremes": [*PRICES, (None, None)] * 2,
    "duplicate_listings": [(LAMP, 100.0, 3)],
    "average_discount_pct": [(9.0,)],
    "monthly_snapshot": [
        (2025, 8, 3, 13.45 / 3, 1660 / 3),
        (2025, 9, 3, 2.8, 56.0),
        (None, None, 1, None, 5.0),
    ],
}


@pytest.fixture(scope="module")
def star(spark) -> Star:
    return split_star(materialize(clean_listings(feed(spark, SHOP_ROWS))))


def test_dimensions_preserve_nulls_and_all_categories_per_product(star):
    products = [(LAMP, "Home"), (LAMP, "Office"), (CABLE, "Tech"), ("Desk", "Office")]
    assert_rows_equal(star.dim_product, [*products, ("Mug", "Home"), (None, "Home")])
    assert_rows_equal(star.dim_date, [(2025, 8), (2025, 9), (None, None)])
    assert star.fact_sales.count() == 7
    assert join_product(star.fact_sales, star.dim_product).count() == 9


def test_split_star_error_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="category, rating$"):
        split_star(listings(spark, []).drop("rating", "category"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows(star, name):
    assert_rows_equal(REPORTS[name](star), EXPECTED[name])


def test_ordered_reports_return_sorted_rows(star):
    assert (
        standard.most_reviewed(star.fact_sales).collect() == EXPECTED["most_reviewed"]
    )
    snapshot_rows = standard.monthly_snapshot(star.fact_sales).collect()
    assert [row.crawl_month for row in snapshot_rows] == [8, 9, None]


def test_nulls_rank_highest_unless_nulls_last_is_set(star):
    cheapest = [("Mug", 5.0), (CABLE, 12.0)]
    extremes_df = standard.price_extremes(star.fact_sales, k=2)
    assert_rows_equal(extremes_df, [(None, None), ("Desk", 1500.0), *cheapest])
    extremes_df = standard.price_extremes(star.fact_sales, k=2, nulls="last")
    assert_rows_equal(extremes_df, [("Desk", 1500.0), (LAMP, 100.0), *cheapest])


def test_top_k_breaks_ties_by_name_ascending(spark):
    tied_df = make_fact_sales_df(
        spark,
        [make_listing(name, number_of_reviews=5.0) for name in (None, "b", "é", "Z")],
    )
    assert standard.most_reviewed(tied_df, k=3).collect() == [
        ("Z", 5.0),
        ("b", 5.0),
        ("é", 5.0),
    ]


def test_percentages_are_rounded_half_up(spark):
    rows = [make_listing("a", rating_bucket="Good")] * 23 + [make_listing("a")] * 137
    distribution_df = standard.rating_distribution(make_fact_sales_df(spark, rows))
    assert sorted(distribution_df.collect()) == [
        ("Good", 23, 14.38),
        ("Poor", 137, 85.63),
    ]


def test_republishing_overwrites_only_selected_report(spark, star, tmp_path):
    counts_df = publish_reports(star, str(tmp_path))
    assert_rows_equal(counts_df, [(name, len(rows)) for name, rows in EXPECTED.items()])

    empty_fact_star = star._replace(fact_sales=make_fact_sales_df(spark, []))
    assert_rows_equal(
        publish_reports(empty_fact_star, str(tmp_path), ["most_reviewed"]),
        [("most_reviewed", 0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/price_by_rating"), EXPECTED["price_by_rating"]
    )


def test_unknown_report_raises_before_any_write(star, tmp_path):
    with pytest.raises(ValueError, match="weather"):
        publish_reports(star, str(tmp_path), ["most_reviewed", "weather"])
    assert not list(tmp_path.iterdir())
