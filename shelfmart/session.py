"""SparkSession setup and utilities."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; jobs return the same rows in any time zone and ANSI mode.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("shelfmart").config(
        map={**SETTINGS, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few JSON-serializable rows without using Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    records = F.from_json(F.lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(records))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Waits for every action to finish before returning the results or raising the first failure.
    """
    items = list(items)
    if len(items) == 1:
        return [action(items[0])]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
