"""Tests for the cleaning steps against hand-computed expected values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmart.errors import SchemaError
from shelfmart.operators import cleaning
from shelfmart.schemas import ZONE_SCHEMA, build_string_schema
from tests.builders import CABLE, HEADERS, LAMP, SHOP_ROWS, feed, make_df, parse_utc
from tests.comparison import assert_rows_equal


def texts(spark, values, column_name):
    return make_df(
        spark,
        [(value, value) for value in values],
        build_string_schema(["text", column_name]),
    )


def test_cleans_feed_with_raw_headers(spark):
    cleaned_df = cleaning.clean_listings(
        make_df(spark, SHOP_ROWS, build_string_schema(HEADERS))
    )
    assert cleaned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ZONE_SCHEMA
    ]
    lamp_row = (LAMP, 80.0, 100.0, 4.5, 1200.0, 20.0, 1, "Excellent", 6, 2025, 8)
    assert_rows_equal(
        cleaned_df.drop("category", "collected_at", "about_product"),
        [
            lamp_row,
            lamp_row,
            (LAMP, 100.0, 100.0, 3.5, 300.0, 0.0, 0, "Good", 6, 2025, 9),
            (CABLE, 12.0, 10.0, 2.5, 50.0, -2.0, 0, "Average", 3, 2025, 9),
            ("Desk", 1500.0, 2000.0, 4.45, 10.0, 500.0, 1, "Good", None, 2025, 8),
            ("Mug", 5.0, None, None, None, None, 0, "Poor", 4, None, None),
            (None, None, 0.0, 2.4, 7.0, None, 0, "Poor", 1, 2025, 9),
        ],
    )


def test_header_normalization_preserves_repeated_separators_and_other_punctuation(
    spark,
):
    cleaned_df = cleaning.clean_listings(
        make_df(spark, ["xyz"], build_string_schema([" A/B  C ", "a.b", "`Q`"]))
    )
    assert cleaned_df.columns == ["a_b__c", "a.b", "`q`"]
    assert_rows_equal(cleaned_df, [("x", "y", "z")])


def test_header_collision_error_includes_column_name(spark):
    with pytest.raises(SchemaError, match="a_b"):
        cleaning.normalize_column_names(
            make_df(spark, [], build_string_schema(["A B", "a/b", "c"]))
        )


def test_trim_all_casts_to_string_and_trims_only_spaces(spark):
    df = make_df(spark, [(" a ", 7), ("\ta\u00a0", None)], "text STRING, number INT")
    assert_rows_equal(cleaning.trim_all(df), [("a", "7"), ("\ta\u00a0", None)])


def test_rows_equal_only_after_trimming_are_not_deduplicated(spark):
    rows = [{"listed_price": text} for text in ("$5", " $5", "$5.00", "  ", None)]
    cleaned_df = cleaning.clean_listings(feed(spark, rows)).select("listed_price")
    assert_rows_equal(cleaned_df, [(5.0,), (5.0,), (None,), (None,)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_numbers_in_strip_and_first_number_modes(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected_by_text = {
        "$1,299.99": (1299.99, 1299.99),
        "12.": (12.0, 12.0),
        ".5": (0.5, 0.5),
        "007": (7.0, 7.0),
        "-5": (5.0, 5.0),
        "1.2K": (1.2, 1.2),
        "4.6 out of 5 stars": (4.65, 4.6),
        "4 out of 5": (45.0, 4.0),
        "1.234,56": (1.23456, 1.23456),
        "$10.99 - $20.99": (None, 10.99),
        "1.2.3": (None, 1.2),
        **dict.fromkeys(["free", ".", "７５", "", None], (None, None)),
    }
    for index, mode in enumerate(["strip", "first_number"]):
        parsed_df = cleaning.parse_numbers(
            texts(spark, expected_by_text, "rating"), mode=mode
        )
        assert_rows_equal(
            parsed_df,
            [(text, values[index]) for text, values in expected_by_text.items()],
        )


def test_parse_numbers_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="first_number"):
        cleaning.parse_numbers(feed(spark, []), mode="guess")


@pytest.mark.parametrize("time_zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_timestamps_and_months_use_utc_regardless_of_session_time_zone(
    spark, configure, time_zone
):
    configure({"spark.sql.session.timeZone": time_zone})
    utc_by_text = {
        "2025": "2025-01-01",
        "2025-08": "2025-08-01",
        "2024-02-29": "2024-02-29",
        "2025-03-09 02:30": "2025-03-09 02:30",
        "2025-08-31T23:59:59.999999": "2025-08-31 23:59:59.999999",
        "2025-08-31T23:30:00-02:00": "2025-09-01 01:30",
        "2025-01-01T00:30+01": "2024-12-31 23:30",
        "1969-12-31 23:59:59.5": "1969-12-31 23:59:59.500",
    }
    invalid_texts = [
        "08/21/2025",
        "2025-02-30",
        "2025-13",
        "2025-8-1",
        "10:00:00",
        "now",
        "2025\n",
    ]
    parsed_df = cleaning.parse_timestamp(
        texts(spark, [*utc_by_text, *invalid_texts], "collected_at")
    )
    micros = F.unix_micros("collected_at")
    actual_df = cleaning.add_year_month(parsed_df).withColumn("collected_at", micros)
    timestamps = {text: parse_utc(utc_text) for text, utc_text in utc_by_text.items()}
    assert_rows_equal(
        actual_df,
        [
            (text, round(ts.timestamp() * 1e6), ts.year, ts.month)
            for text, ts in timestamps.items()
        ]
        + [(text, None, None, None) for text in invalid_texts],
    )


def test_rating_buckets_include_their_lower_bound(spark):
    buckets = {
        45.0: "Excellent",
        4.5: "Excellent",
        4.49: "Good",
        3.5: "Good",
        3.49: "Average",
    }
    buckets |= {2.5: "Average", 2.49: "Poor", None: "Poor"}
    ratings_df = make_df(spark, [(rating,) for rating in buckets], "rating DOUBLE")
    assert_rows_equal(cleaning.add_rating_bucket(ratings_df), buckets.items())


def test_rating_buckets_accept_thresholds_in_any_order(spark):
    ratings_df = make_df(spark, [(0.5,), (2.0,), (4.0,)], "rating DOUBLE")
    bucketed_df = cleaning.add_rating_bucket(
        ratings_df, {"fair": 1, "top": 4}, default="low"
    )
    assert_rows_equal(bucketed_df, [(0.5, "low"), (2.0, "fair"), (4.0, "top")])


@pytest.mark.parametrize(
    ("absent", "not_derived"),
    [
        ("listed_price", {"discount_amount", "discount_flag"}),
        ("rating", {"rating_bucket"}),
        ("collected_at", {"crawl_year", "crawl_month"}),
        ("about_product", {"about_product_length"}),
    ],
)
def test_skips_step_when_input_column_is_missing(spark, absent, not_derived):
    cleaned_df = cleaning.clean_listings(feed(spark, SHOP_ROWS).drop(absent))
    assert set(ZONE_SCHEMA.names) - set(cleaned_df.columns) == {absent, *not_derived}


def test_prefixes_feed_column_that_collides_with_derived_column(spark):
    cleaned_df = cleaning.clean_listings(
        make_df(spark, [("yes",)], build_string_schema(["Discount Flag"]))
    )
    assert cleaned_df.dtypes == [("feed_discount_flag", "string")]
