"""Union DataFrames and join per-group aggregates back to their rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys with null-safe equality, keeping the key columns from ``rows``.

    Also use this join when ``rows`` may be skewed. Adaptive query execution splits a skewed
    partition only if both sides come directly from a shuffle. A plain join on the keys that
    ``groups`` was just aggregated by reuses that partitioning and cannot be split, whereas
    null-safe keys always trigger their own shuffle.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
