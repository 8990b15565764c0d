"""Data quality checks for unparsed CSV feeds.

Each check takes a manifest with one row per file (``file_id``, ``header_line``) and the remaining
lines (``line_id``, ``file_id``, ``line_text``). Lines are validated independently, so a file of
any size can be distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import csv_text
from shelfmart.functions.evaluation import evaluate_once
from shelfmart.functions.text import normalized_name
from shelfmart.schemas import REQUIRED_FEED_COLUMNS


def _header_fields() -> Column:
    return csv_text.fields(F.col("header_line"))


def _join_lines_to_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    headers = files.select(
        "file_id", "header_line", F.size(_header_fields()).alias("width")
    )
    return lines.where(~csv_text.is_blank_line(F.col("line_text"))).join(
        headers, "file_id"
    )


def check_headers(
    files: DataFrame,
    lines: DataFrame,
    required_columns: Sequence[str] = REQUIRED_FEED_COLUMNS,
) -> DataFrame:
    """Report each file's column names, missing or duplicate columns, and whether it is accepted."""
    names = F.col("names")
    missing = F.array_except(F.lit(list(required_columns)), names)
    duplicates = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    colliding = F.array_sort(F.array_distinct(duplicates))
    return (
        files.withColumn("names", F.transform(_header_fields(), normalized_name))
        .join(lines.groupBy("file_id").count(), "file_id", "left")
        .select(
            "file_id",
            F.array_join(names, ",").alias("column_names"),
            F.array_join(missing, ",").alias("missing_columns"),
            F.array_join(colliding, ",").alias("colliding_columns"),
            (F.size(missing) + F.size(colliding) == 0).alias("accepted"),
            F.coalesce("count", F.lit(0)).alias("line_count"),
        )
    )


def find_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines the permissive reader would pad, truncate or misread as data, with a ``reason``."""
    line = F.col("line_text")
    outline = F.col("outline")
    field_count = csv_text.field_count(outline)
    reason = (
        F.when(line == F.col("header_line"), "repeated_header")
        .when(csv_text.ends_inside_quotes(outline), "unclosed_quote")
        .when(field_count < F.col("width"), "too_few_fields")
        .when(field_count > F.col("width"), "too_many_fields")
    )
    return (
        _join_lines_to_headers(files, lines)
        .withColumn("outline", evaluate_once(csv_text.outline(line)))
        .select("line_id", "file_id", reason.alias("reason"), line)
        .dropna(subset="reason")
    )


def infer_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, returning one row per file and column."""
    line = F.col("line_text")
    inferred_types = (
        _join_lines_to_headers(files, lines)
        .where(line != F.col("header_line"))
        .select("file_id", F.posexplode(csv_text.fields(line)).alias("index", "value"))
        .where(F.col("value") != "")
        .withColumn("type", csv_text.narrowest_type(F.col("value")))
        .groupBy("file_id", (F.col("index") + 1).alias("column_position"))
        .agg(
            csv_text.common_type(F.col("type")).alias("inferred_type"),
            F.count("*").alias("non_null_values"),
        )
    )
    positions = F.sequence(F.lit(1), F.size(_header_fields()))
    return (
        files.select("file_id", F.explode(positions).alias("column_position"))
        .join(inferred_types, ["file_id", "column_position"], "left")
        .fillna({"inferred_type": "string", "non_null_values": 0})
    )
