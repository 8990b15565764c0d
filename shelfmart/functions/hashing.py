"""Deterministic hashes for pseudo-random numbers and IDs that are stable across task retries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Unlike Spark's, it is sensitive to null positions."""
    hash_inputs = [expr for name in columns for expr in (F.col(name), F.isnull(name))]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52


def fingerprint(*columns: Column | str) -> Column:
    """Return a collision-resistant ID: the first 128 bits of the columns' SHA-256 hash."""
    serialized = F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)
    return F.substring(F.unhex(F.sha2(serialized, 256)), 1, 16)
