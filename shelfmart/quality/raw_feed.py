"""Profile raw listings to find data that cleaning will discard, deduplicate or misparse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.hashing import fingerprint
from shelfmart.functions.numbers import first_number, stripped_number, sum_if
from shelfmart.functions.times import iso_instant
from shelfmart.operators import cleaning
from shelfmart.schemas import FEED_COLUMNS, NUMBER_COLUMNS


def profile_feed_quality(raw_listings: DataFrame) -> DataFrame:
    """Return null, blank, unparseable and distinct counts and max bytes per delivery and column.

    Rows are pre-aggregated by value, so each value is parsed once and a hot key becomes one row.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    is_non_blank = value != ""
    is_unparseable = F.when(
        column_name.isin(*NUMBER_COLUMNS), stripped_number(value).isNull()
    ).when(column_name == "collected_at", iso_instant(value).isNull())
    return (
        cleaning.trim_all(raw_listings, skip=["delivery_id"])
        .unpivot("delivery_id", list(FEED_COLUMNS), "column_name", "value")
        .groupBy("delivery_id", column_name, value)
        .count()
        .groupBy("delivery_id", column_name)
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_values"),
            sum_if(~is_non_blank, "count").alias("blank_values"),
            sum_if(is_non_blank & is_unparseable, "count").alias("unreadable_values"),
            F.count_if(is_non_blank).alias("distinct_values"),
            F.max(F.octet_length(value)).alias("max_bytes"),
        )
    )


def compare_number_parsers(raw_listings: DataFrame) -> DataFrame:
    """Compare the standard and first-number parsers on each distinct raw numeric value."""
    text = F.col("raw_text")
    return (
        raw_listings.unpivot([], list(NUMBER_COLUMNS), "column_name", "raw_text")
        .where(text.isNotNull())
        .groupBy("column_name", text)
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "stripped_value": stripped_number(text),
                "first_number": first_number(text),
            }
        )
        .withColumn(
            "differs", ~F.col("stripped_value").eqNullSafe(F.col("first_number"))
        )
    )


def repeat_causes(raw_listings: DataFrame) -> DataFrame:
    """Count each delivery's distinct rows after each successive cleaning step.

    Each row is hashed to a 128-bit digest per step during the scan, so no text is shuffled.
    """
    steps = {
        "distinct_raw": lambda df: df,
        "after_trim": cleaning.trim_all,
        "after_blanks": cleaning.blank_to_null,
        "after_urls": cleaning.drop_columns,
        "after_parsing": lambda df: cleaning.parse_timestamp(
            cleaning.parse_numbers(df)
        ),
    }
    steps["after_trim"] = partial(cleaning.trim_all, skip=["delivery_id", *steps])

    df = raw_listings
    for step_name, step in steps.items():
        df = step(df)
        df = df.withColumn(
            step_name, fingerprint(*(c for c in FEED_COLUMNS if c in df.columns))
        )
    step_index = F.col("step")
    return (
        df.select("delivery_id", F.posexplode(F.array(*steps)).alias("step", "digest"))
        .groupBy("delivery_id", step_index, "digest")
        .count()
        .groupBy("delivery_id")
        .agg(
            sum_if(step_index == 0, "count").alias("raw_rows"),
            *(
                F.count_if(step_index == i).alias(step_name)
                for i, step_name in enumerate(steps)
            ),
        )
    )
