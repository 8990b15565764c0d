"""Tests for live tables across multiple micro-batches, with a restart and a replayed batch."""

from __future__ import annotations

import json
import random

import pytest
from shelfmart.sources.tables import SCHEMAS, read_table
from shelfmart.streaming import sql
from shelfmart.streaming.notifications import RebuildTriggers
from shelfmart.streaming.raw_listings import ListingArchive, UnknownProducts
from shelfmart.streaming.sightings import (
    CrawlSessions,
    LatestPrices,
    MonthlySnapshot,
    PriceDropAlerts,
)
from tests.awkward import make_edge_case_tables
from tests.builders import listings, make_listing, parse_utc, write_parquet
from tests.comparison import assert_rows_equal


def in_any_order(rows: list) -> list[list]:
    shuffled = random.Random(1).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def in_whole_days(rows: list) -> list[list]:
    def get_batch_index(row: dict) -> int:
        event_time = row["collected_at"] or parse_utc("2025-06-01")
        return (event_time >= parse_utc("2025-01-02")) + (
            event_time >= parse_utc("2025-08-02")
        )

    return [
        [row for row in rows if get_batch_index(row) == index] for index in range(3)
    ]


CASES = {
    MonthlySnapshot: (
        "transformed_listings",
        in_any_order,
        sql.STREAM_MONTHLY_SNAPSHOT,
    ),
    LatestPrices: ("transformed_listings", in_any_order, sql.STREAM_LATEST_PRICE),
    CrawlSessions: ("transformed_listings", in_any_order, sql.STREAM_CRAWL_SESSIONS),
    PriceDropAlerts: (
        "transformed_listings",
        in_whole_days,
        sql.STREAM_PRICE_DROP_ALERTS,
    ),
    ListingArchive: ("raw_listings", in_any_order, sql.STREAM_DROP_REPEATS),
    UnknownProducts: ("raw_listings", in_any_order, sql.STREAM_UNKNOWN_PRODUCTS),
    RebuildTriggers: (
        "storage_notifications",
        in_any_order,
        sql.STREAM_REBUILD_TRIGGERS,
    ),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to the input directory and returns a stream over it."""

    def append_batch(table: str, rows: list):
        input_dir = tmp_path / "input"
        write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            rows,
            SCHEMAS[table],
        )
        return spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))

    return append_batch


def test_late_event_merges_two_crawl_sessions(spark, tmp_path, arrive):
    def process_events(*event_times: str):
        rows = [
            make_listing("a", at=f"2025-08-01 {event_time}")
            for event_time in event_times
        ]
        sessions = CrawlSessions(spark, str(tmp_path / "live"))
        return sessions.catch_up(arrive("transformed_listings", rows)).select(
            "listings"
        )

    assert_rows_equal(
        process_events("10:10", "11:10", "11:40:00.000001"), [(1,), (1,), (1,)]
    )
    assert_rows_equal(process_events("10:40"), [(3,), (1,)])


def test_notification_batch_triggers_one_rebuild_only_when_relevant(
    spark, tmp_path, arrive
):
    rebuild_calls = []
    triggers = RebuildTriggers(
        spark, str(tmp_path / "live"), rebuild=lambda: rebuild_calls.append(1)
    )
    triggers.catch_up(
        arrive(
            "storage_notifications", make_edge_case_tables()["storage_notifications"]
        )
    )
    triggers.catch_up(
        arrive("storage_notifications", [(1, parse_utc("2025-12-01"), "{}")])
    )
    assert rebuild_calls == [1]


def test_rejects_malformed_payloads_but_skips_invalid_records_individually(
    spark, tmp_path, arrive
):
    def make_payload(size: int, *extra_records) -> str:
        s3_entity = {"object": {"key": f"transformed/{size}.parquet", "size": size}}
        return json.dumps(
            {
                "Records": [
                    *extra_records,
                    {"eventTime": "2025-12-01T10:05:00Z", "s3": s3_entity},
                ]
            }
        )

    payloads = [make_payload(1) + " junk", make_payload(2, 7, None, {"s3": 1})]
    payloads += [make_payload(4) + "]", make_payload(8) + ",1", make_payload(16) + " "]
    rows = [(n, parse_utc("2025-12-01"), payload) for n, payload in enumerate(payloads)]
    triggers = RebuildTriggers(spark, str(tmp_path / "live"))
    actual_df = triggers.catch_up(arrive("storage_notifications", rows))
    assert_rows_equal(actual_df.select("new_files", "new_bytes"), [(2, 18)])
