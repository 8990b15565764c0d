"""Helpers for column names, tokenization and string normalization."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are Unicode letters and decimal digits.
_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.expr(quoted(name))


def normalize_name(header: str) -> str:
    """Trim and lowercase a header, replacing each space and slash with an underscore."""
    return re.sub("[ /]", "_", header.strip().lower())


def normalized_name(header: Column) -> Column:
    """Apply the :func:`normalize_name` rules to a column of headers."""
    return F.translate(
        F.lower(F.regexp_replace(header, r"(?U)^\s+|\s+\z", "")), " /", "__"
    )


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(F.trim(text))


def contains_phrase(text: Column, phrase: str) -> Column:
    """Check whether the text contains an ASCII phrase, ignoring case."""
    return text.rlike(f"(?i){re.escape(phrase)}")


def words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in order of first appearance."""
    pattern = F.lit(f"[{_WORD_CHARACTERS}]+")
    return F.array_distinct(F.regexp_extract_all(F.lower(text), pattern, 0))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and remove all non-alphanumeric characters."""
    return F.regexp_replace(F.lower(text), f"[^{_WORD_CHARACTERS}]+", "")


def too_wide(byte_limits: Mapping[str, int]) -> Column:
    """Check whether any of the given columns exceeds its length limit in UTF-8 bytes."""
    conditions = (F.octet_length(name) > limit for name, limit in byte_limits.items())
    return reduce(or_, conditions, F.lit(False))


def normalize_url(url: Column | str) -> Column:
    """Trim a URL and drop its query string and fragment, returning null if the result is empty."""
    return null_if_empty(
        F.substring_index(F.substring_index(F.trim(url), "?", 1), "#", 1)
    )
