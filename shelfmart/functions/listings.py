"""Column expressions for listings: rating buckets, badges and validity checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions.text import contains_phrase
from shelfmart.schemas import NAME_COLUMN, PRICE_COLUMN

# Inclusive lower bound of each bucket, and the default bucket for lower or null ratings.
RATING_BANDS = {"Excellent": 4.5, "Good": 3.5, "Average": 2.5}
LOWEST_BUCKET = "Poor"

# Ratings at or above this threshold are parsing errors, such as "4 out of 5" parsed as 45.
INVALID_RATING_THRESHOLD = 6.0


def rating_bucket(
    rating: Column,
    bands: Mapping[str, float] = RATING_BANDS,
    default: str = LOWEST_BUCKET,
) -> Column:
    """Return the highest band whose lower bound the rating meets, or ``default`` if none."""
    bands_desc = sorted(bands, key=bands.get, reverse=True)
    return F.coalesce(
        *(F.when(rating >= bands[b], b) for b in bands_desc), F.lit(default)
    )


def is_best_seller() -> Column:
    """Check whether the title contains the best-seller badge."""
    return contains_phrase(F.col(NAME_COLUMN), "best seller")


def is_sponsored() -> Column:
    """Check whether the title marks the listing as sponsored."""
    return contains_phrase(F.col(NAME_COLUMN), "sponsored")


def listing_type() -> Column:
    return (
        F.when(is_sponsored(), "Sponsored").otherwise("Organic").alias("listing_type")
    )


def has_product_name() -> Column:
    return F.col(NAME_COLUMN).isNotNull()


def has_valid_price() -> Column:
    return F.col(PRICE_COLUMN) > 0


def has_valid_rating() -> Column:
    return F.col("rating") < INVALID_RATING_THRESHOLD


def has_timestamp() -> Column:
    return F.col("collected_at").isNotNull()


def has_month() -> Column:
    return F.col("crawl_year").isNotNull() & F.col("crawl_month").isNotNull()
