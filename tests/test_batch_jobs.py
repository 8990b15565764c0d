"""Tests for end-to-end batch runs, failure recovery and incremental updates."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmart.errors import SchemaError
from shelfmart.operators.star import split_star
from shelfmart.plans import batch, incremental, queries
from shelfmart.plans.dimensions import (
    build_star_with_surrogate_keys,
    upsert_dim_product,
)
from shelfmart.plans.mart import Mart
from shelfmart.schemas import DIM_PRODUCT, FACT_SALES, NAME_COLUMN, PRICE_COLUMN
from shelfmart.sources.tables import SCHEMAS, read_listings, read_table
from shelfmart.sources.warehouse import Warehouse
from shelfmart.sources.zone import parquet_scan, read_zone, write_zone
from tests.builders import (
    CABLE,
    CABLE_ROW,
    DESK_ROW,
    HEADERS,
    LAMP,
    MUG_ROW,
    SHOP_ROWS,
    list_parquet_files,
    feed,
    make_df,
    listings,
    make_listing,
    parse_utc,
    write_csv,
)
from tests.comparison import assert_rows_equal, get_physical_plan


def count_facts_by_month(mart: Mart) -> dict:
    return dict(
        mart.warehouse.read().fact_sales.groupBy("crawl_month").count().collect()
    )


def test_feeds_load_in_order_and_rerun_is_idempotent(mart, tmp_path):
    write_csv(tmp_path / "in/1.csv", SHOP_ROWS)
    write_csv(tmp_path / "in/2.csv", [CABLE_ROW[::-1]], HEADERS[::-1])
    write_csv(tmp_path / "in/3.csv", [DESK_ROW[:6]], HEADERS[:6])
    for _ in range(2):
        rejected_feeds = batch.csv_to_warehouse(mart, str(tmp_path / "in"))
        assert [feed.name for feed in rejected_feeds] == ["3.csv"]
        assert count_facts_by_month(mart) == {8: 3, 9: 1, None: 1}
    assert mart.database.read("curated_fact_sales").count() == 5


@pytest.mark.parametrize("prefix", ["part", "feed"])
def test_feed_file_names_only_affect_load_order(mart, tmp_path, prefix):
    write_csv(tmp_path / f"in/{prefix}-1.csv", SHOP_ROWS)
    write_csv(tmp_path / f"in/{prefix}-2.csv", [CABLE_ROW[::-1]], HEADERS[::-1])
    assert not batch.csv_to_warehouse(mart, str(tmp_path / "in"))
    assert_rows_equal(
        mart.warehouse.read().fact_sales.where("crawl_month = 9").select(NAME_COLUMN),
        [(CABLE,)],
    )
    write_ids = {
        name.rpartition("part-")[2].partition("-")[2]
        for name in list_parquet_files(mart.zone)
    }
    assert len(write_ids) == 1


def test_run_validates_all_feeds_before_writing(spark, mart):
    valid_feed = feed(spark, SHOP_ROWS)
    with pytest.raises(SchemaError, match="second.*collected_at"):
        batch.BatchRun(
            mart, {"first": valid_feed, "second": valid_feed.drop("collected_at")}
        )
    assert not Path(mart.root).exists()


def test_run_resumes_from_failed_stage(spark, mart, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    feeds = {"shop": feed(spark, SHOP_ROWS)}
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "load_fact", raise_connection_error)
        batch.BatchRun(mart, feeds, "nightly").finish()

    files_before = list_parquet_files(mart.root)
    assert batch.BatchRun(mart, feeds, "nightly").finish() == ["fact"]
    assert files_before < list_parquet_files(mart.root)
    assert count_facts_by_month(mart) == {8: 3, 9: 3, None: 1}
    assert batch.BatchRun(mart, feeds, "nightly").finish() == []

    feeds["late"] = feed(spark, [DESK_ROW])
    assert next(batch.BatchRun(mart, feeds, "nightly").steps()) == "zone/late"
    assert batch.BatchRun(mart, feeds, "nightly").finish()[0] == "star"
    assert count_facts_by_month(mart) == {8: 1, 9: 3, None: 1}


def test_split_job_validates_schema_and_returns_row_count(spark, mart):
    batch.clean(feed(spark, SHOP_ROWS).drop("category", "rating"), mart.folder("thin"))
    with pytest.raises(SchemaError, match="category, rating, rating_bucket"):
        batch.split(mart, "thin")
    assert not Path(mart.curated.root).exists()

    batch.clean(feed(spark, SHOP_ROWS), mart.zone)
    assert batch.split(mart) == 7


@pytest.mark.parametrize("fact_by_month", [True, False])
def test_incremental_star_refresh_matches_full_rebuild(spark, mart, fact_by_month):
    batch.clean(feed(spark, SHOP_ROWS), mart.zone)
    batch.rebuild_star(mart, fact_by_month)
    files_before = list_parquet_files(mart.curated.folder(FACT_SALES))

    changes_df = incremental.refresh_changed_months(
        mart, feed(spark, [("Fan", *CABLE_ROW[1:])])
    )
    deleted_products = [(LAMP, "Office"), (CABLE, "Tech"), (None, "Home")]
    assert_rows_equal(
        changes_df,
        [
            *(
                ("dim_product", *product, None, None, "deleted", 1)
                for product in deleted_products
            ),
            ("dim_product", "Fan", "Tech", None, None, "inserted", 1),
            ("fact_sales", None, None, 2025, 9, "replaced", 1),
        ],
    )
    rebuilt_star = split_star(read_zone(spark, mart.zone))
    assert_rows_equal(mart.curated.read().stacked(), rebuilt_star.stacked().collect())
    unchanged_files = {
        name for name in files_before if fact_by_month and "month=9" not in name
    }
    assert (
        files_before & list_parquet_files(mart.curated.folder(FACT_SALES))
        == unchanged_files
    )


def test_upsert_preserves_other_keys_partitions_and_columns(spark, mart):
    existing_rows = [
        make_listing(CABLE, price, "2025-09-02 08:00") for price in (1.0, 2.0)
    ]
    existing_rows += [
        make_listing(CABLE, 3.0, "2025-09-05"),
        make_listing("Desk", 4.0, "2025-08-01"),
    ]
    existing_rows += [make_listing(CABLE, 5.0, "2025-09-02 08:00", crawl_year=None)]
    write_zone(
        listings(spark, existing_rows).withColumn("seller", F.lit("x")), mart.zone
    )
    august_files = {name for name in list_parquet_files(mart.zone) if "month=8" in name}

    raw_df = make_df(spark, [(7, *CABLE_ROW), (7, *MUG_ROW)], SCHEMAS["raw_listings"])
    deliveries_df = make_df(
        spark, [(7, parse_utc("2025-10-01"))], SCHEMAS["deliveries"]
    )
    for _ in range(2):
        incremental.upsert_observations(mart, raw_df, deliveries_df)
        assert_rows_equal(
            parquet_scan(spark, mart.zone).select(
                NAME_COLUMN, PRICE_COLUMN, "seller", "delivery_id"
            ),
            [(CABLE, 12.0, None, 7), (CABLE, 3.0, "x", None), ("Desk", 4.0, "x", None)],
        )
    assert august_files < list_parquet_files(mart.zone)
    assert_rows_equal(
        spark.read.parquet(f"{mart.quarantine}/keyless_listings").select(NAME_COLUMN),
        [("Mug",)],
    )


def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    spark, mart, monkeypatch
):
    original_overwrite = incremental.overwrite_partitions

    def fail_between_delete_and_rename(df, path, *args, **kwargs):
        if path == mart.zone:
            shutil.rmtree(Path(mart.zone, "crawl_year=2025", "crawl_month=9"))
            raise ConnectionError
        original_overwrite(df, path, *args, **kwargs)

    write_zone(listings(spark, [make_listing("Desk", 4.0, "2025-09-01")]), mart.zone)
    raw_df = make_df(spark, [(7, *CABLE_ROW)], SCHEMAS["raw_listings"])
    deliveries_df = make_df(
        spark, [(7, parse_utc("2025-10-01"))], SCHEMAS["deliveries"]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            incremental, "overwrite_partitions", fail_between_delete_and_rename
        )
        incremental.upsert_observations(mart, raw_df, deliveries_df)
    incremental.upsert_observations(mart, raw_df, deliveries_df)
    assert_rows_equal(
        read_zone(spark, mart.zone).select(NAME_COLUMN, PRICE_COLUMN),
        [("Desk", 4.0), (CABLE, 12.0)],
    )


def test_dim_product_upsert_is_idempotent(spark, awkward_archive):
    listings_df = read_listings(spark, awkward_archive)
    merged_df = upsert_dim_product(
        read_table(spark, awkward_archive, "dim_product"), listings_df
    )
    remerged_df = upsert_dim_product(
        merged_df.select(*DIM_PRODUCT.columns), listings_df
    )
    assert {row.change_type for row in remerged_df.collect()} == {"unchanged"}


@pytest.mark.parametrize("hash_bits", [2, 55])
def test_product_keys_are_unique_and_stable_if_hashes_collide(
    spark, awkward_archive, hash_bits
):
    listings_df = read_listings(spark, awkward_archive)
    products_df, fact_df = build_star_with_surrogate_keys(listings_df, hash_bits)
    keys = [row.product_key for row in products_df.collect()]
    assert None not in keys and len(keys) == len(set(keys))
    assert_rows_equal(
        build_star_with_surrogate_keys(listings_df.repartition(5), hash_bits)[0],
        products_df.collect(),
    )

    columns = [*FACT_SALES.columns, "category"]
    assert_rows_equal(
        fact_df.join(products_df, "product_key").select(columns),
        listings_df.select(columns).collect(),
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(fact_df)


def test_surrogate_key_query_counts_fact_rows_per_product(spark, shop_archive):
    expected_df = (
        read_listings(spark, shop_archive).groupBy(*DIM_PRODUCT.columns).count()
    )
    actual_df = queries.star_surrogate_keys(spark, shop_archive)
    assert_rows_equal(actual_df.drop("product_key"), expected_df.collect())
