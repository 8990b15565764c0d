"""Readers for an archive of the mart's inputs and layers, stored as one Parquet dataset per table.

Every ``queries`` module takes an archive directory and runs a job or report over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators.star import Star
from shelfmart.schemas import (
    FEED_COLUMNS,
    TIMESTAMP,
    LONG,
    STAR_TABLES,
    TEXT,
    ZONE_SCHEMA,
    build_schema,
)
from shelfmart.sources.files import escape_glob, stream_reader

SUFFIX = ".parquet"

SCHEMAS = {
    "raw_listings": build_schema(delivery_id=LONG, **dict.fromkeys(FEED_COLUMNS, TEXT)),
    "deliveries": build_schema(delivery_id=LONG, arrived_at=TIMESTAMP),
    "csv_files": build_schema(file_id=LONG, arrived_at=TIMESTAMP, header_line=TEXT),
    "csv_lines": build_schema(line_id=LONG, file_id=LONG, line_text=TEXT),
    "storage_notifications": build_schema(
        notification_id=LONG, received_at=TIMESTAMP, payload=TEXT
    ),
    "transformed_listings": ZONE_SCHEMA,
    **{table.name: table.schema for table in STAR_TABLES},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}{SUFFIX}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned listings."""
    return read_table(spark, data_dir, "transformed_listings")


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_sales")


def read_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.build(lambda table: read_table(spark, data_dir, table.name))


def read_whole_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings from all deliveries as a single feed."""
    return read_table(spark, data_dir, "raw_listings").drop("delivery_id")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    """Read a table as a file stream; see :func:`stream_reader`."""
    # The file source requires a directory or glob; the braces also allow a single-file dataset.
    pattern = f"{escape_glob(data_dir)}/{{{name}{SUFFIX}}}"
    return stream_reader(spark, SCHEMAS[name], bounded).parquet(pattern)
