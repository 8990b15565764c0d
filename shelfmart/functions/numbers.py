"""Numeric parsing for listing text, and exact arithmetic on counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions.text import null_if_empty


def stripped_number(text: Column) -> Column:
    """Strip everything except ASCII digits and dots and cast to double; null if invalid.

    This is the mart's default parser, used for all historical data. It handles currency symbols
    and thousands separators, but parses ``4.6 out of 5`` as 4.65.
    """
    return null_if_empty(F.regexp_replace(text, "[^0-9.]+", "")).try_cast("double")


def first_number(text: Column) -> Column:
    """Extract the first unsigned decimal number, ignoring commas: ``4.6 out of 5`` gives 4.6."""
    without_commas = F.replace(text, F.lit(","))
    number = F.regexp_extract(without_commas, r"[0-9]+(?:\.[0-9]+)?|\.[0-9]+", 0)
    return null_if_empty(number).cast("double")


NUMBER_PARSERS = {"strip": stripped_number, "first_number": first_number}


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even for counts beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total``, rounding the exact quotient half up to two decimal places."""
    basis_points = integer_divide(20_000 * count + total, 2 * total)
    return basis_points / 100


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to a weighted mean, where each value represents ``weight`` rows."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def sum_if(condition: Column, count: Column | str) -> Column:
    """Sum ``count`` over the rows that match the condition, returning 0 if none match."""
    return F.sum(
        F.when(condition, F.col(count) if isinstance(count, str) else count).otherwise(
            0
        )
    )
