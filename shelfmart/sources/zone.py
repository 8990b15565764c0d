"""Cleaned zone storage: Parquet partitioned by crawl month, with a null partition for undated rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmart.operators.joins import union_all
from shelfmart.schemas import MONTH_COLUMNS, NAME_COLUMN, ZONE_SCHEMA
from shelfmart.sources.files import Layout, exists, layout
from shelfmart.sources.parquet import (
    Partition,
    create_empty_df,
    overwrite_partitions,
    overwrite_unpartitioned,
    partition_folder,
    read_or_empty,
)


def write_zone(cleaned_df: DataFrame, zone: str, spread_evenly: bool = False) -> None:
    """Overwrite only the month partitions present in ``cleaned_df``.

    Set ``spread_evenly`` to skip the shuffle when the data is already balanced across well-sized
    tasks; each task then writes one file per month it holds. Files are sorted by product to
    improve compression.

    Data without year and month columns is written unpartitioned and overwrites the entire zone.
    """
    if set(MONTH_COLUMNS) <= set(cleaned_df.columns):
        sort_cols = [
            name for name in (*MONTH_COLUMNS, NAME_COLUMN) if name in cleaned_df.columns
        ]
        balanced_df = (
            cleaned_df
            if spread_evenly
            else cleaned_df.hint("rebalance", *MONTH_COLUMNS)
        )
        overwrite_partitions(
            balanced_df.sortWithinPartitions(*sort_cols),
            zone,
            MONTH_COLUMNS,
            rebalance=False,
        )
    else:
        overwrite_unpartitioned(cleaned_df, zone)


def read_zone(
    spark: SparkSession, zone: str, schema: StructType = ZONE_SCHEMA
) -> DataFrame:
    """Read the entire zone with the given schema. Columns missing from a partition are null."""
    return read_or_empty(spark, zone, schema)


def parquet_scan(spark: SparkSession, path: str, *folders: str) -> DataFrame:
    """Read a zone, or selected partition directories, with schema merging.

    Year and month come from partition discovery. Merging reads every file's footer, so prefer
    :func:`read_zone` when the schema is known.
    """
    if exists(spark, path) and layout(spark, path) is Layout.EMPTY:
        return create_empty_df(spark, ZONE_SCHEMA)
    df = spark.read.options(mergeSchema=True, basePath=path).parquet(
        *(folders or [path])
    )
    # Spark cannot infer partition column types when all partition values are null.
    return df.withColumns(
        {c: F.col(c).cast("int") for c in MONTH_COLUMNS if c in df.columns}
    )


def read_months(
    spark: SparkSession, zone: str, months: Iterable[Partition]
) -> DataFrame:
    """Read the given month partitions with the zone schema plus any extra columns they contain."""
    folders = (partition_folder(zone, MONTH_COLUMNS, month) for month in months)
    existing_folders = [folder for folder in folders if exists(spark, folder)]
    empty_df = create_empty_df(spark, ZONE_SCHEMA)
    return (
        union_all([empty_df, parquet_scan(spark, zone, *existing_folders)])
        if existing_folders
        else empty_df
    )
