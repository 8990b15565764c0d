"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfmart.errors import SettingError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"

_BYTES_PER_FIELD = 16
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured on a cluster. Local mode falls back to a temporary directory that is
    removed when the process exits.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise SettingError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return temp_dir


def generate_unique_name(prefix: str) -> str:
    """Return a name that is unique across runs and valid for directories and databases."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    threshold = spark.conf.get(BROADCAST_LIMIT_SETTING).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


class SizeStats(NamedTuple):
    """Row count and estimated size in bytes of materialized data."""

    rows: int
    bytes: int

    def join_side(self, df: DataFrame) -> DataFrame:
        """Hint a broadcast join if this size is within the threshold, otherwise a sort-merge join.

        ``df`` must be no larger than the data these statistics describe.
        """
        return df.hint(
            "broadcast" if self.bytes <= broadcast_limit(df.sparkSession) else "merge"
        )


def materialize_with_stats(
    df: DataFrame, counted: Column | None = None
) -> tuple[DataFrame, SizeStats]:
    """Materialize a flat DataFrame, collecting size stats for rows matching ``counted`` in the same pass."""
    counted = F.lit(True) if counted is None else counted
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = F.octet_length(
        F.concat_ws("", *string_columns)
    ) + _BYTES_PER_FIELD * len(df.columns)
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            F.count(F.when(counted, 1)).alias("rows"),
            F.sum(F.when(counted, row_bytes)).alias("bytes"),
        )
    )
    metrics = observation.get
    return materialized_df, SizeStats(metrics["rows"], metrics["bytes"] or 0)


def materialize_as_parquet(df: DataFrame, prefix: str, **options) -> DataFrame:
    """Write ``df`` as Parquet to a scratch path with the given writer options and read it back.

    Unlike a checkpoint, the result lets Spark prune columns and plan joins from its actual size.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
