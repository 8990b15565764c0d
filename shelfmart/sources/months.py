"""Incremental refresh of derived tables, rewriting only the month partitions that changed.

Every write produces new file names, so a partition's file listing identifies its version. Each
target partition holds an empty marker file named after a hash of its source and target listings.
A change to either partition, by any job, invalidates the marker.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.schemas import MONTH_COLUMNS
from shelfmart.sources import files, parquet
from shelfmart.sources.parquet import Partition

_PartitionListing = dict[Partition, set[str]]

_VERSION_MARKER_PREFIX = "_edition_"


def _list_partition_files(spark: SparkSession, table_path: str) -> _PartitionListing:
    """Return the file names in each month partition; empty if the table is not partitioned by month."""
    pattern = "/".join(
        [files.escape_glob(table_path), *(f"{name}=*" for name in MONTH_COLUMNS), "*"]
    )
    listing = defaultdict(set)
    for path in files.matching(spark, pattern):
        *folders, name = path.split("/")[-len(MONTH_COLUMNS) - 1 :]
        listing[parquet.parse_partition(folders)].add(name)
    return dict(listing)


def _get_data_files(listing: _PartitionListing, month: Partition) -> list[str]:
    return sorted(name for name in listing.get(month, ()) if not files.is_hidden(name))


def _marker(
    source_files: _PartitionListing, target_files: _PartitionListing, month: Partition
) -> str:
    file_names = repr(
        (_get_data_files(source_files, month), _get_data_files(target_files, month))
    )
    return "_built_from_" + hashlib.sha256(file_names.encode()).hexdigest()[:16]


def mark_current(spark: SparkSession, source: str, target: str) -> None:
    """Mark every month partition of ``target`` as up to date with ``source``."""
    source_files = _list_partition_files(spark, source)
    target_files = _list_partition_files(spark, target)
    for month in {*source_files, *target_files}:
        if (
            marker := _marker(source_files, target_files, month)
        ) not in target_files.get(month, ()):
            files.touch(
                spark,
                f"{parquet.partition_folder(target, MONTH_COLUMNS, month)}/{marker}",
            )


def rewrite_stale_months(
    spark: SparkSession,
    source: str | None,
    target: str,
    write: Callable[[Column], None],
) -> None:
    """Rewrite the stale months of ``target``, or all months if ``source`` has no month partitions.

    ``write`` receives a filter on year and month, and must overwrite the partitions it has rows for.
    Stale partitions that receive no rows are truncated.
    """
    source_files = _list_partition_files(spark, source) if source else {}
    files_before = _list_partition_files(spark, target)
    current_months = {
        month
        for month in files_before
        if _marker(source_files, files_before, month) in files_before[month]
    }
    stale_months = (
        {*source_files, *files_before} - current_months
        if source_files
        else {*files_before}
    )
    if source_files and not stale_months:
        return
    write(
        parquet.partition_filter(MONTH_COLUMNS, stale_months)
        if source_files
        else F.lit(True)
    )

    files_after = _list_partition_files(spark, target)
    for month in stale_months:
        if _get_data_files(files_before, month) and _get_data_files(
            files_before, month
        ) == _get_data_files(files_after, month):
            parquet.truncate_path(
                spark, parquet.partition_folder(target, MONTH_COLUMNS, month)
            )
    if source_files:
        mark_current(spark, source, target)


def materialize_by_month(
    df: DataFrame, source: str, target: str, rebalance: bool
) -> DataFrame:
    """Materialize ``df`` at ``target``, recomputing only changed months, and return the full table.

    Each month of ``df`` must depend only on the same month of ``source``.
    """
    spark = df.sparkSession

    def write_months(month_filter: Column) -> None:
        is_partitioned = files.layout(spark, target) is files.Layout.PARTITIONED
        parquet.overwrite_partitions(
            df.where(month_filter),
            target,
            MONTH_COLUMNS,
            keep_others=is_partitioned,
            rebalance=rebalance,
        )

    rewrite_stale_months(spark, source, target, write_months)
    return parquet.read_or_empty(spark, target, df.schema)


def index_months_by_key(
    df: DataFrame, keys: Sequence[str], source: str, target: str
) -> DataFrame:
    """Return each distinct key of ``df`` (read from ``source``) with the ``months`` it appears in.

    The index is persisted at ``target``, so an update shuffles only the changed months and one row
    per key, regardless of history length. Versions alternate between two directories and are
    committed by a marker file, so an interrupted update leaves the previous version active.
    """
    spark = df.sparkSession
    listing = _list_partition_files(df.sparkSession, source)
    fingerprints = {month: _marker(listing, {}, month) for month in listing}
    month_markers = {
        month: "{}_{}_{}".format(fingerprint, *month)
        for month, fingerprint in fingerprints.items()
    }
    version_markers = files.matching(
        spark, f"{files.escape_glob(target)}/*/{_VERSION_MARKER_PREFIX}*"
    )
    version = max((int(path.rpartition("_")[2]) for path in version_markers), default=0)
    current_journal, next_journal = (
        files.Journal(spark, f"{target}/{n % 2}") for n in (version, version + 1)
    )
    snapshot_marker = (
        "_all_of_"
        + hashlib.sha256(repr(sorted(month_markers.values())).encode()).hexdigest()[:16]
    )

    def to_index_entries(source_df: DataFrame) -> DataFrame:
        return source_df.select(
            *keys, F.array(F.struct(*MONTH_COLUMNS)).alias("months")
        )

    entries_df = to_index_entries(df)
    if unchanged_months := [
        month for month, marker in month_markers.items() if marker in current_journal
    ]:
        index_df = parquet.read_or_empty(
            spark, current_journal.folder, entries_df.schema
        )
        if snapshot_marker in current_journal:
            return index_df
        retained_months = F.filter(
            "months",
            lambda m: parquet.partition_filter(
                [m[c] for c in MONTH_COLUMNS], unchanged_months
            ),
        )
        unchanged_df = index_df.withColumn("months", retained_months).where(
            F.size("months") > 0
        )
        entries_df = to_index_entries(
            df.where(~parquet.partition_filter(MONTH_COLUMNS, unchanged_months))
        ).unionByName(unchanged_df)

    months = F.array_sort(F.array_distinct(F.flatten(F.collect_set("months"))))
    index_df = parquet.overwrite_and_read(
        entries_df.groupBy(*keys).agg(months.alias("months")), next_journal.folder
    )
    for marker in (
        *month_markers.values(),
        snapshot_marker,
        f"{_VERSION_MARKER_PREFIX}{version + 1}",
    ):
        next_journal.record(marker)
    return index_df
