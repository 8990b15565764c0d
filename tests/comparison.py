"""Assertions that compare a DataFrame with expected rows or a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmart.sources.tables import SCHEMAS, SUFFIX

TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the archive directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, name + SUFFIX)
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_values = [
        float(f"{value:.7g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return exact_values, rounded_values


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return found == expected


def assert_rows_equal(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = found.collect() if isinstance(found, DataFrame) else found
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual_rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (c.name, str(c.type).removeprefix("large_").partition(",")[0])
        for c in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort in Arrow using the approach of :func:`_sort_key`, for tables too large to sort in Python."""
    exact_columns = [c for c in table.columns if not pa.types.is_floating(c.type)]
    rounded_columns = [
        c.cast(pa.float32()) for c in table.columns if pa.types.is_floating(c.type)
    ]
    sort_keys = pa.table(
        {str(index): key for index, key in enumerate(exact_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_matches_sql(found: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``found`` has the same column names, types and rows as the DuckDB query result."""
    actual = _sort_table(found.toArrow())
    expected = _sort_table(pa.table(connect(data_dir).sql(sql)))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                actual_column, expected_column, TOLERANCE, TOLERANCE, err_msg=name
            )
        else:
            assert actual_column.equals(expected_column), f"{name} differs"
