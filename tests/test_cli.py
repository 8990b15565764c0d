"""Tests for the CLI commands, run in-process."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfmart import cli
from shelfmart.sources.tables import SCHEMAS
from shelfmart.sources.zone import read_zone
from tests.builders import (
    CABLE,
    CABLE_ROW,
    DESK_ROW,
    HEADERS,
    SHOP_ROWS,
    list_parquet_files,
    write_csv,
    write_parquet,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(mart):
    return lambda *args: cli.main(
        [*args, "--root", mart.root, "--database", mart.database_name]
    )


def test_runs_pipeline_jobs_individually(spark, mart, run, tmp_path):
    commands = [
        ["clean", write_csv(tmp_path / "shop.csv", SHOP_ROWS)],
        ["split"],
        ["refresh", write_csv(tmp_path / "late.csv", [CABLE_ROW])],
        ["load"],
        ["report", "--name", "average_discount_pct"],
        ["load", "--quarantine"],
    ]
    assert {run(*command) for command in commands} == {cli.SUCCESS}
    assert_rows_equal(
        spark.read.parquet(mart.folder("reports/average_discount_pct")), [(11.25,)]
    )
    assert_rows_equal(mart.warehouse.read().dim_date, [(2025, 8), (2025, 9)])


def test_run_reports_rejected_feed_in_exit_code(mart, run, tmp_path):
    write_csv(tmp_path / "in/1.csv", [DESK_ROW])
    write_csv(tmp_path / "in/2.csv", [], HEADERS[1:])
    assert (
        run("run", str(tmp_path / "in"), "--numbers", "first_number")
        == cli.FAULTS_FOUND
    )
    assert_rows_equal(mart.warehouse.read().fact_sales.select("rating"), [(4.4,)])


def test_undated_feed_overwrites_zone_only_with_allow_undated(mart, run, tmp_path):
    undated_csv = write_csv(tmp_path / "undated.csv", [DESK_ROW[:6]], HEADERS[:6])
    assert run("clean", undated_csv) == cli.FAILURE and not list_parquet_files(
        mart.root
    )
    assert run(
        "clean", undated_csv, "--allow-undated"
    ) == cli.SUCCESS and list_parquet_files(mart.zone)


def test_quarantines_late_row_instead_of_overwriting_month_partition(
    spark, mart, run, tmp_path
):
    min_share_args = ["--min-share", "0.5"]
    assert (
        run("clean", write_csv(tmp_path / "1.csv", SHOP_ROWS), *min_share_args)
        == cli.SUCCESS
    )
    late_csv = write_csv(tmp_path / "2.csv", [DESK_ROW, *SHOP_ROWS[3:5]])
    assert run("clean", late_csv, *min_share_args) == cli.FAULTS_FOUND
    monthly_counts_df = read_zone(spark, mart.zone).groupBy("crawl_month").count()
    assert_rows_equal(monthly_counts_df, [(8, 3), (9, 2), (None, 1)])
    quarantined_df = read_zone(spark, f"{mart.quarantine}/held_months/2.csv")
    assert_rows_equal(quarantined_df.select("product_name"), [("Desk",)])


def test_stream_accepts_csv_reader_options(spark, mart, run):
    Path(mart.landing).mkdir(parents=True)
    Path(mart.landing, "1.csv").write_text(
        "\n".join(map(";".join, [HEADERS, DESK_ROW]))
    )
    assert (
        run("stream", "--once", "--up-to", "zone", "--csv-option", "sep=;")
        == cli.SUCCESS
    )
    assert_rows_equal(read_zone(spark, mart.zone).select("listed_price"), [(2000.0,)])


def test_audit_passes_consistent_mart_and_detects_stale_month(run, tmp_path, capsys):
    run("run", write_csv(tmp_path / "1.csv", [DESK_ROW]))
    assert run("audit") == cli.SUCCESS
    run("clean", write_csv(tmp_path / "2.csv", [CABLE_ROW]))
    assert run("audit") == cli.FAULTS_FOUND
    assert "months_out_of_step: 1" in capsys.readouterr().out


def test_watch_detects_products_missing_from_mart_dimension(spark, mart, run, tmp_path):
    run("run", write_csv(tmp_path / "1.csv", [DESK_ROW]))
    incoming_rows = [(1, *DESK_ROW), (1, *CABLE_ROW)]
    write_parquet(
        tmp_path / "arriving/1.parquet", incoming_rows, SCHEMAS["raw_listings"]
    )
    assert (
        run("watch", "unknown_products", str(tmp_path / "arriving"), "--once")
        == cli.SUCCESS
    )
    assert (
        run("export", "unknown_products", "--output", str(tmp_path / "copy"))
        == cli.SUCCESS
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "copy")), [(CABLE, 1, 1)])


def test_query_writes_result_to_output_path(spark, empty_archive, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["query", "zone_size", empty_archive, "--output", output_path])
        == cli.SUCCESS
    )
    assert_rows_equal(spark.read.parquet(output_path), [(0,)])
