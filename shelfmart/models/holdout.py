"""The holdout set: products excluded from training and used to evaluate predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.schemas import NAME_COLUMN


def is_held_out() -> Column:
    """Flag about 20% of products by name length, so the split is reproducible in any tool."""
    return F.length(NAME_COLUMN) % 5 == 0
