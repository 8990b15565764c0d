"""Tests for the optimizations that reduce shuffle and write volume during ingestion."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfmart.operators.cleaning import clean_listings, drop_duplicate_rows
from shelfmart.operators.star import split_star
from shelfmart.plans import batch
from shelfmart.plans.incremental import build_current_star
from shelfmart.schemas import NAME_COLUMN, build_string_schema
from shelfmart.sources.files import Journal, walk
from shelfmart.sources.zone import read_zone, write_zone
from tests.builders import (
    CABLE_ROW,
    SHOP_ROWS,
    list_parquet_files,
    feed,
    make_df,
    listings,
    make_listing,
    parse_utc,
)
from tests.comparison import assert_rows_equal, get_physical_plan


def get_compression_codecs(directory: str) -> set[str]:
    footers = (
        pq.read_metadata(Path(directory, name))
        for name in list_parquet_files(directory)
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def assert_star_is_current(mart) -> None:
    rebuilt_star = split_star(read_zone(mart.spark, mart.zone))
    assert_rows_equal(
        build_current_star(mart).stacked(), rebuilt_star.stacked().collect()
    )


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the last Parquet write to each path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


@pytest.fixture
def name_counts(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each collect() call that counts names."""
    dataframe_class = type(spark.range(0))
    plans = []
    original_collect = dataframe_class.collect

    def capture_plan(df):
        if "cell" in df.columns:
            plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(dataframe_class, "collect", capture_plan)
    return plans


@pytest.fixture
def many_tasks(configure) -> None:
    """Use eight shuffle partitions without AQE coalescing to simulate a large feed."""
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_feed_rows(name: str | None, count: int) -> list[tuple]:
    """Build synthetic feed rows that differ only in their URL."""
    return [(name, *CABLE_ROW[1:8], f"u{index}", "i") for index in range(count)]


def count_files_per_product(spark, directory: str) -> dict[str | None, int]:
    files_df = spark.read.parquet(directory).select(NAME_COLUMN, "_metadata.file_path")
    return dict(
        files_df.groupBy(NAME_COLUMN).agg(F.count_distinct("file_path")).collect()
    )


def test_clean_writes_feed_to_zone_with_one_shuffle(spark, mart, written_plans):
    batch.clean(feed(spark, SHOP_ROWS), mart.zone)
    assert written_plans[mart.zone].count("Exchange") == 1
    assert get_compression_codecs(mart.zone) == {"ZSTD"}


def test_dim_product_reflects_overwritten_months_without_reshuffling_history(
    spark, mart
):
    august, september = "2025-08-01", "2025-09-01"
    for batch_rows in (
        [("both", august), ("both", september), ("gone", september), (None, None)],
        [("new", september), (None, september)],
        [("new", august), ("undated", None)],
    ):
        write_zone(
            listings(spark, [make_listing(name, at=ts) for name, ts in batch_rows]),
            mart.zone,
        )
        assert_star_is_current(mart)
    files_before = list_parquet_files(mart.root)
    assert "Exchange" not in get_physical_plan(build_current_star(mart).dim_product)
    assert list_parquet_files(mart.root) == files_before


def test_interrupted_dim_product_update_is_retried(spark, mart, monkeypatch):
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    for name, ts in [("a", "2025-08-01"), ("b", "2025-09-01"), ("c", "2025-08-01")]:
        write_zone(listings(spark, [make_listing(name, at=ts)]), mart.zone)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Journal, "record", raise_interrupted)
            build_current_star(mart)
        assert_star_is_current(mart)


def test_reload_from_zone_compresses_fact_table_with_zstd(spark, mart):
    batch.clean(feed(spark, SHOP_ROWS), mart.zone)
    mart.warehouse.load(build_current_star(mart), fact_folder=mart.zone)
    assert mart.warehouse.read().fact_sales.count() == 7
    assert get_compression_codecs(mart.folder("warehouse/fact_sales")) == {"ZSTD"}


@pytest.mark.parametrize("hot", ["Cable", None])
def test_clean_spreads_only_hot_keys_across_tasks(spark, mart, many_tasks, hot):
    feed_df = feed(spark, [*make_feed_rows(hot, 5000), *make_feed_rows("Lamp", 30)] * 2)
    batch.clean(feed_df, mart.zone)
    assert count_files_per_product(spark, mart.zone) == {hot: 8, "Lamp": 1}
    assert_rows_equal(read_zone(spark, mart.zone), clean_listings(feed_df).collect())


@pytest.mark.parametrize("key", ["a.b", "count", "absent"])
def test_deduplication_returns_exactly_the_distinct_rows(spark, key):
    distinct_rows = list(product([None, "", "x", "X"], repeat=3))
    columns = ["`q`", "a.b", "count"]
    deduped_df = drop_duplicate_rows(
        make_df(spark, distinct_rows * 3, build_string_schema(columns)).repartition(4),
        key,
    )
    assert deduped_df.columns == columns
    assert_rows_equal(deduped_df, distinct_rows)
