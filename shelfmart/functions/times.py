"""Timestamp, date and month expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.schemas import TIMESTAMP

_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NAIVE_TIMESTAMP_PATTERN = rf"^\d{{4}}(?:-\d\d(?:-\d\d(?:{_TIME_PATTERN})?)?)?\z"
_OFFSET_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\d{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"

SECONDS_PER_DAY = 86_400


def iso_instant(text: Column) -> Column:
    """Parse an ISO year, month, date or datetime as a timestamp, assuming UTC if it has no offset.

    Any other format returns null. Spark's cast alone is too permissive: it resolves a time-only
    string to the current date, so the same feed would land in different months on different runs.
    """
    since_epoch = text.try_cast("timestamp_ntz") - F.lit("1970").cast("timestamp_ntz")
    with_seconds = F.regexp_replace(text, "^(.{16})(?=[Z+-])", "$1:00")
    return F.when(
        text.rlike(_NAIVE_TIMESTAMP_PATTERN),
        F.timestamp_seconds(since_epoch.cast("decimal(18,6)")),
    ).when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), with_seconds.try_cast(TIMESTAMP))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def month_number() -> Column:
    """Encode the crawl month as an integer where consecutive months differ by 1; null if undated."""
    return F.col("crawl_year") * 12 + F.col("crawl_month") - 1


def year_and_month(month_index: Column | str) -> list[Column]:
    """Decode a :func:`month_number` into ``crawl_year`` and ``crawl_month`` columns."""
    month_index = F.col(month_index) if isinstance(month_index, str) else month_index
    return [
        F.floor(month_index / 12).cast("int").alias("crawl_year"),
        (F.pmod(month_index, F.lit(12)) + 1).cast("int").alias("crawl_month"),
    ]
