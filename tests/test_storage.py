"""Tests for the data lake zone, curated datasets, catalog registration and warehouse tables."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfmart.errors import LayoutError, SchemaError
from shelfmart.operators.star import Star, split_star
from shelfmart.plans.mart import Mart
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN
from shelfmart.sources.warehouse import write_clustered_fact
from shelfmart.sources.zone import parquet_scan, read_zone, write_zone
from tests.builders import (
    list_parquet_files,
    make_fact_sales_df,
    listings,
    make_listing,
)
from tests.comparison import assert_rows_equal, get_physical_plan

AUGUST = make_listing("a", at="2025-08-01")
SEPTEMBER = make_listing("s", at="2025-09-01")
UNDATED_LISTING = make_listing("u")


@pytest.fixture
def star(spark) -> Star:
    return split_star(listings(spark, [AUGUST, AUGUST, SEPTEMBER, UNDATED_LISTING]))


def row_counts(mart: Mart) -> list[int]:
    return [row.row_count for row in mart.warehouse.row_counts().collect()]


def test_write_overwrites_only_partitions_in_input(spark, mart):
    write_zone(listings(spark, [AUGUST, SEPTEMBER, UNDATED_LISTING]), mart.zone)
    files_before = list_parquet_files(mart.zone)
    write_zone(
        listings(spark, [make_listing("s2", at="2025-09-30"), make_listing("u2")]),
        mart.zone,
    )
    assert_rows_equal(
        read_zone(spark, mart.zone).select(NAME_COLUMN), [("a",), ("s2",), ("u2",)]
    )
    assert files_before & list_parquet_files(mart.zone) == {
        path for path in files_before if "month=8" in path
    }


def test_failed_write_raises_and_leaves_zone_unchanged(spark, mart):
    write_zone(listings(spark, [AUGUST]), mart.zone)
    files_before = list_parquet_files(mart.zone)
    failing_df = read_zone(spark, mart.zone).withColumn(
        NAME_COLUMN, F.raise_error(NAME_COLUMN).cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_zone(failing_df, mart.zone)
    assert list_parquet_files(mart.zone) == files_before


def test_all_null_partition_columns_keep_integer_type(spark, mart):
    write_zone(listings(spark, [UNDATED_LISTING]), mart.zone)
    for reader in (read_zone, parquet_scan):
        months_df = reader(spark, mart.zone).select(*MONTH_COLUMNS)
        assert [dtype for _, dtype in months_df.dtypes] == ["int", "int"]
        assert_rows_equal(months_df, [(None, None)])


def test_parquet_scan_merges_schemas_across_partitions(spark, mart):
    write_zone(listings(spark, [AUGUST]).drop("about_product"), mart.zone)
    write_zone(listings(spark, [SEPTEMBER]).withColumn("seller", F.lit("x")), mart.zone)
    result_df = parquet_scan(spark, mart.zone).select(
        NAME_COLUMN, "about_product", "seller"
    )
    assert_rows_equal(result_df, [("a", None, None), ("s", None, "x")])


def test_unpartitioned_write_overwrites_entire_zone(spark, mart):
    write_zone(listings(spark, [AUGUST, SEPTEMBER]), mart.zone)
    write_zone(listings(spark, [UNDATED_LISTING]).drop(*MONTH_COLUMNS), mart.zone)
    assert not [path for path in Path(mart.zone).iterdir() if path.is_dir()]
    assert_rows_equal(parquet_scan(spark, mart.zone).select(NAME_COLUMN), [("u",)])
    with pytest.raises(LayoutError):
        write_zone(listings(spark, [AUGUST]), mart.zone)


def test_reregistering_picks_up_new_files_and_columns(spark, mart, star):
    mart.curated.write(star)
    mart.curated.register(mart.database)
    assert mart.database.read("curated_fact_sales").count() == 4

    with_seller_df = star.fact_sales.where(F.col(NAME_COLUMN) == "a").withColumn(
        "seller", F.lit("x")
    )
    mart.curated.write(star._replace(fact_sales=with_seller_df), follows=mart.zone)
    mart.curated.register(mart.database)
    registered_df = spark.table(f"{mart.database_name}.curated_fact_sales")[
        "seller", "crawl_month"
    ]
    assert_rows_equal(registered_df, [("x", 8)] * 2)
    assert not list_parquet_files(mart.database.location)


def test_register_does_not_drop_managed_table(spark, mart, star):
    mart.curated.write(star)
    mart.database.create()
    spark.range(3).write.saveAsTable(mart.database.qualified("curated_dim_date"))
    with pytest.raises(LayoutError):
        mart.curated.register(mart.database)
    assert mart.database.read("curated_dim_date").count() == 3


def test_load_is_idempotent_and_truncate_keeps_tables(mart, star):
    mart.warehouse.load(star)
    mart.warehouse.load(star)
    assert row_counts(mart) == [3, 3, 4]
    mart.warehouse.truncate()
    assert row_counts(mart) == [0, 0, 0]


def test_schema_mismatch_leaves_all_tables_unchanged(mart, star):
    mart.warehouse.load(star)
    invalid_df = star.fact_sales.drop("rating").withColumns(
        {"listed_price": F.lit("9"), "x": F.lit(1)}
    )
    with pytest.raises(
        SchemaError, match="rating is missing.*x is not declared.*is string, not"
    ):
        mart.warehouse.load(Star(star.dim_product.limit(1), star.dim_date, invalid_df))
    assert row_counts(mart) == [3, 3, 4]


@pytest.mark.parametrize("table", ["dim_product", "fact_sales"])
def test_failed_load_leaves_existing_rows_readable(mart, star, table):
    mart.warehouse.load(star)
    failing_df = getattr(star, table).withColumn(
        NAME_COLUMN, F.raise_error(NAME_COLUMN).cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        mart.warehouse.load(star._replace(**{table: failing_df}))
    assert_rows_equal(mart.warehouse.read().stacked(), star.stacked().collect())


def test_incremental_load_reverts_external_writes(spark, mart, star):
    write_zone(listings(spark, [AUGUST, AUGUST, SEPTEMBER, UNDATED_LISTING]), mart.zone)
    mart.warehouse.load(star, fact_folder=mart.zone)
    extra_rows_df = make_fact_sales_df(
        spark, [AUGUST, make_listing("stray", at="2020-01-01")]
    )
    extra_rows_df.write.insertInto(mart.database.qualified("fact_sales"))
    mart.warehouse.load(star, fact_folder=mart.zone)
    assert_rows_equal(mart.warehouse.read().stacked(), star.stacked().collect())


def test_bucketed_warehouse_is_fully_overwritten_and_stays_bucketed(spark, mart, star):
    Mart(
        spark, mart.root, f"{mart.database_name}_first", fact_buckets=3
    ).warehouse.load(star)
    august_star = split_star(listings(spark, [AUGUST]))
    mart.warehouse.load(august_star)
    assert_rows_equal(mart.warehouse.read().stacked(), august_star.stacked().collect())
    product_counts_df = mart.warehouse.read().fact_sales.groupBy(NAME_COLUMN).count()
    assert "Exchange" not in get_physical_plan(product_counts_df)
    assert_rows_equal(product_counts_df, [("a", 1)])


def test_load_keeps_existing_table_definition_and_inserts_by_name(spark, mart, star):
    mart.database.create()
    table_name = mart.database.qualified("dim_date")
    spark.sql(
        f"CREATE TABLE {table_name} (crawl_month BIGINT, crawl_year INT) USING orc"
    )
    mart.warehouse.load(star)
    assert_rows_equal(spark.table(table_name), [(8, 2025), (9, 2025), (None, None)])


def test_create_tables_in_new_database_recovers_existing_data(spark, mart, star):
    mart.warehouse.load(star)
    reopened_mart = Mart(spark, mart.root, f"{mart.database_name}_again")
    reopened_mart.warehouse.create_tables()
    assert row_counts(reopened_mart) == [3, 3, 4]


def test_clustered_fact_is_bucketed_sorted_and_overwritten(spark, mart):
    names = [None, *"abcdefgh", *["hot"] * 5]
    rows = [
        make_listing(n, at=f"{y}-0{m}-01")
        for m in (9, 3)
        for y in (2025, 2024)
        for n in names
    ]
    write_clustered_fact(
        make_fact_sales_df(spark, rows[:5]), mart.database, "clustered", buckets=7
    )
    write_clustered_fact(
        make_fact_sales_df(spark, rows), mart.database, "clustered", buckets=3
    )

    clustered_df = mart.database.read("clustered")
    assert_rows_equal(clustered_df, make_fact_sales_df(spark, rows).collect())
    assert "Exchange" not in get_physical_plan(
        clustered_df.groupBy(NAME_COLUMN, "listed_price").count()
    )
    buckets_by_name = defaultdict(set)
    for path in Path(mart.database.location).rglob("*.parquet"):
        file_rows = pq.read_table(path).to_pylist()
        months = [(row["crawl_year"], row["crawl_month"]) for row in file_rows]
        assert months == sorted(months)
        for row in file_rows:
            buckets_by_name[row[NAME_COLUMN]].add(
                re.search(r"_(\d{5})\.", path.name)[1]
            )
    assert {len(bucket_ids) for bucket_ids in buckets_by_name.values()} == {1}
