"""Clean a raw string feed into typed, enriched listings.

Each step is a no-op when its required columns are missing, so feeds with a partial schema can still
be cleaned. Unknown columns pass through as trimmed strings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.errors import SchemaError
from shelfmart.functions.listings import LOWEST_BUCKET, RATING_BANDS, rating_bucket
from shelfmart.functions.numbers import NUMBER_PARSERS
from shelfmart.functions.text import column, normalize_name, null_if_empty
from shelfmart.functions.times import iso_instant, utc_date
from shelfmart.schemas import DERIVED_COLUMNS, NUMBER_COLUMNS, PRICE_COLUMN, URL_COLUMNS

# Keys with more rows than this are treated as skewed and salted.
MAX_ROWS_PER_KEY = 4096

# Keys are counted by hash bucket, which bounds the list of skewed buckets for any input.
_NUM_HASH_BUCKETS = 1 << 16


def _transform_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {name: transform(column(name)) for name in names if name in df.columns}
    )


def _add_derived_columns(
    df: DataFrame, required_cols: Iterable[str], **derived: Column
) -> DataFrame:
    return df.withColumns(derived) if set(required_cols) <= set(df.columns) else df


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the names that occur more than once, sorted."""
    return sorted(name for name, count in Counter(names).items() if count > 1)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalise headers into column names, raising ``SchemaError`` if any collide."""
    names = [normalize_name(header) for header in df.columns]
    if collisions := find_duplicate_names(names):
        raise SchemaError(f"headers collide as: {', '.join(collisions)}")
    return df.toDF(*names)


def trim_all(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Convert columns not in ``skip`` to trimmed strings. Tabs and non-breaking spaces are kept."""
    return _transform_columns(
        df, (name for name in df.columns if name not in skip), F.trim
    )


def _cell(key: str) -> Column:
    return F.pmod(F.xxhash64(column(key)), F.lit(_NUM_HASH_BUCKETS))


def find_skewed_buckets(
    df: DataFrame, key: str, within: Collection[str] = ()
) -> DataFrame:
    """Find hash buckets (``cell``) of ``key`` above ``MAX_ROWS_PER_KEY``, per ``within`` group."""
    bucket_counts = df.groupBy(*within, _cell(key).alias("cell")).count()
    return bucket_counts.where(F.col("count") > MAX_ROWS_PER_KEY).drop("count")


def _is_skewed_key(df: DataFrame, key: str, crowded: Collection[int] | None) -> Column:
    """Return a predicate matching skewed keys and any keys that share their hash buckets."""
    if crowded is None:
        crowded = [row.cell for row in find_skewed_buckets(df, key).collect()]
    return _cell(key).isin(list(crowded))


def drop_duplicate_rows(
    df: DataFrame, gather_by: str | None = None, crowded: Collection[int] | None = None
) -> DataFrame:
    """Drop exact duplicate rows. Map-side aggregation makes any number of duplicates safe.

    Rows with the same ``gather_by`` value are shuffled together into one partition, so their shared
    values compress well regardless of the partition count. An eager extra pass counts that column
    so that skewed keys can be salted across all partitions. Pass the buckets from
    :func:`find_skewed_buckets` as ``crowded`` to skip that pass. They never affect the result.
    """
    other_cols = [column(name) for name in df.columns if name != gather_by]
    if gather_by not in df.columns or not other_cols:
        return df.distinct()
    key = column(gather_by)
    salt = F.when(_is_skewed_key(df, gather_by, crowded), F.xxhash64(*other_cols))
    grouped_df = df.groupBy(key, salt).agg(
        F.collect_set(F.struct(*other_cols)).alias("distinct rows")
    )
    return grouped_df.select(key, F.inline("distinct rows")).select(
        *map(column, df.columns)
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null."""
    return _transform_columns(
        df, (name for name, dtype in df.dtypes if dtype == "string"), null_if_empty
    )


def drop_columns(df: DataFrame, columns: Collection[str] = URL_COLUMNS) -> DataFrame:
    """Drop columns that the mart does not keep."""
    return df.drop(*columns)


def parse_numbers(
    df: DataFrame, columns: Collection[str] = NUMBER_COLUMNS, mode: str = "strip"
) -> DataFrame:
    """Parse strings as numbers using ``NUMBER_PARSERS[mode]``; unparseable values become null."""
    if mode not in NUMBER_PARSERS:
        raise ValueError(
            f"mode must be one of {', '.join(NUMBER_PARSERS)}, not {mode!r}"
        )
    return _transform_columns(df, columns, NUMBER_PARSERS[mode])


def parse_timestamp(df: DataFrame, name: str = "collected_at") -> DataFrame:
    """Parse ISO 8601 strings as timestamps; other values become null."""
    return _transform_columns(df, [name], iso_instant)


def add_year_month(df: DataFrame, name: str = "collected_at") -> DataFrame:
    """Add the UTC year and month columns that partition the zone."""
    day = utc_date(column(name))
    return _add_derived_columns(
        df, [name], crawl_year=F.year(day), crawl_month=F.month(day)
    )


def add_discount_amount(df: DataFrame) -> DataFrame:
    """Add ``discount_amount``, the listed price minus the current price (negative for a markup)."""
    discount = F.col("listed_price") - F.col(PRICE_COLUMN)
    return _add_derived_columns(
        df, ["listed_price", PRICE_COLUMN], discount_amount=discount
    )


def add_discount_flag(df: DataFrame) -> DataFrame:
    """Add ``discount_flag``: 1 if the discount is positive, 0 if it is zero, negative or null."""
    is_discounted = (F.col("discount_amount") > 0).eqNullSafe(True)
    return _add_derived_columns(
        df, ["discount_amount"], discount_flag=is_discounted.cast("int")
    )


def add_rating_bucket(
    df: DataFrame,
    bands: Mapping[str, float] = RATING_BANDS,
    default: str = LOWEST_BUCKET,
) -> DataFrame:
    """Add ``rating_bucket``. Null ratings fall into ``default``."""
    return _add_derived_columns(
        df, ["rating"], rating_bucket=rating_bucket(F.col("rating"), bands, default)
    )


def add_text_length(df: DataFrame, name: str = "about_product") -> DataFrame:
    """Add the string length in code points as ``<name>_length``."""
    return _add_derived_columns(
        df, [name], **{f"{name}_length": F.length(column(name))}
    )


def clean_listings(
    feed: DataFrame,
    within: Collection[str] = (),
    number_mode: str = "strip",
    gather_by: str | None = None,
    crowded: Collection[int] | None = None,
) -> DataFrame:
    """Clean a feed with a single shuffle of its rows.

    Rows are deduplicated once, on the trimmed strings. Rows that differ only in a URL or in number
    formatting are separate observations and are kept, even though they are identical once cleaned.

    Args:
        feed: Input rows with raw or normalised headers. An input column whose name collides with
            a derived column is kept with the prefix ``feed_``.
        within: Columns that distinguish multiple feeds, such as a delivery id. They keep their
            type, and rows that differ in them are never duplicates.
        number_mode: Number parsing mode; see :func:`parse_numbers`.
        gather_by: Column used to co-locate rows; see :func:`drop_duplicate_rows`.
        crowded: Precomputed skewed buckets of that column's trimmed values, if available; see
            :func:`find_skewed_buckets`.
    """
    return (
        normalize_column_names(feed)
        .withColumnsRenamed({name: f"feed_{name}" for name in DERIVED_COLUMNS})
        .transform(trim_all, skip=within)
        .transform(drop_duplicate_rows, gather_by, crowded)
        .transform(blank_to_null)
        .transform(drop_columns)
        .transform(parse_numbers, mode=number_mode)
        .transform(parse_timestamp)
        .transform(add_discount_amount)
        .transform(add_discount_flag)
        .transform(add_rating_bucket)
        .transform(add_text_length)
        .transform(add_year_month)
    )
