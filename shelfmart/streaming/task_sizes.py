"""Limit task sizes for streams that sort wide rows, without changing the caller's configuration.

Spark sizes tasks by compressed bytes, but a sort holds uncompressed rows, which are much larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfmart.workspace import generate_unique_name

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def limit_task_size(session: SparkSession, task_bytes: int) -> None:
    """Cap the session's file and shuffle partition size settings at ``task_bytes``."""
    parse_bytes = session._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for setting in _TASK_SIZE_SETTINGS:
        session.conf.set(
            setting, min(task_bytes, parse_bytes(session.conf.get(setting)))
        )


def scale_shuffle_partitions(
    session: SparkSession,
    caller_session: SparkSession,
    input_bytes: int,
    task_bytes: int,
) -> None:
    """Use one initial shuffle partition per ``task_bytes`` of input, or the caller's count if higher."""
    min_partitions = caller_session.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or caller_session.conf.get("spark.sql.shuffle.partitions")
    session.conf.set(
        _INITIAL_PARTITIONS_SETTING,
        max(int(min_partitions), math.ceil(input_bytes / task_bytes)),
    )


def read_in_small_tasks(
    spark: SparkSession,
    read_stream: Callable[[DataStreamReader], DataFrame],
    task_bytes: int,
) -> DataFrame:
    """Return the file stream built by ``read_stream``, with input partitions capped at ``task_bytes``.

    A source takes its partition size from the session that defines it, so it is defined in a cloned
    session. The returned stream belongs to ``spark``, so it remains visible to that session's
    listeners and list of active streams.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    limit_task_size(cloned_session, task_bytes)
    view_name = generate_unique_name("stream")
    read_stream(cloned_session.readStream).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
