"""Tests for physical plan properties that affect performance on large, skewed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.cli import find_queries
from shelfmart.operators.cleaning import clean_listings
from shelfmart.operators.joins import join_groups
from shelfmart.operators.star import join_product
from shelfmart.schemas import NAME_COLUMN
from shelfmart.sources.tables import read_whole_feed
from shelfmart.sources.warehouse import write_clustered_fact
from shelfmart.sources.zone import write_zone
from tests.builders import list_parquet_files
from tests.comparison import get_physical_plan


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.fixture
def plan(spark, configure, awkward_archive):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_final_plan(find_queries()[name](spark, awkward_archive))


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return one month of data with half the rows on one key, and lower AQE thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        }
    )
    return spark.range(20_000, numPartitions=8).select(
        F.expr("if(id % 2 = 0, 'hot', string(id))").alias(NAME_COLUMN),
        F.sha1(F.col("id").cast("string")).alias("about_product"),
        F.lit(2025).alias("crawl_year"),
        F.lit(8).alias("crawl_month"),
    )


def test_cleaning_shuffles_once(spark, awkward_archive):
    assert (
        get_physical_plan(
            clean_listings(read_whole_feed(spark, awkward_archive))
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("name", ["most_reviewed", "price_extremes"])
def test_top_k_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name", ["product_leaderboards", "top_products_per_category", "dashboard_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    limits = [line for line in plan(name).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    query_plan = plan("average_discount_pct")
    assert "GreaterThan(listed_price,0.0)" in query_plan
    assert (
        "ReadSchema: struct<current_discounted_price:double,listed_price:double>"
        in query_plan
    )


def test_best_sellers_are_filtered_before_shuffle(plan):
    scans = [
        line
        for line in plan("best_sellers_by_category").splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 2 and all("RLIKE" in line for line in scans)


def test_repeat_causes_shuffles_on_hashes_instead_of_text(plan):
    shuffles = [
        line for line in plan("repeat_causes").splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 2 and not [
        line for line in shuffles if "about_product" in line
    ]


def test_name_normalization_is_not_pushed_into_scan(plan):
    scans = [
        line for line in plan("respelled_listings").splitlines() if "FileScan" in line
    ]
    assert scans and not [line for line in scans if "RLIKE" in line or "regexp" in line]


@pytest.mark.parametrize(
    "name",
    [
        "price_position",
        "discount_review_growth",
        "category_month_cube",
        "repeat_causes",
    ],
)
def test_input_is_scanned_once(plan, name):
    assert plan(name).count("FileScan") == 1


def test_join_product_splits_skewed_partition(spark, skewed):
    name_col = F.expr("if(id = 0, 'hot', string(id))").alias(NAME_COLUMN)
    products_df = spark.range(50).select(name_col, F.lit("Home").alias("category"))
    assert "skew=true" in get_final_plan(join_product(skewed, products_df))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_groups_splits_skewed_partition(skewed, how):
    assert "skew=true" in get_final_plan(
        join_groups(skewed, skewed.groupBy(NAME_COLUMN).count(), [NAME_COLUMN], how)
    )


def test_skewed_partition_is_written_by_multiple_tasks(mart, skewed):
    write_zone(skewed, mart.zone)
    assert len(list_parquet_files(mart.zone)) >= 4


def test_skewed_bucket_is_written_by_multiple_tasks(mart, skewed):
    write_clustered_fact(skewed.where(F.col(NAME_COLUMN) == "hot"), mart.database)
    assert len(list_parquet_files(mart.database.location)) >= 4
