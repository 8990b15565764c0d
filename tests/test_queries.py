"""Tests that queries match their reference SQL on realistic, edge-case, all-null and empty data."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfmart.cli import Query, find_queries
from shelfmart.session import map_concurrently
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = find_queries()

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_reference_sql(query: Query) -> str | None:
    module_name = query.__module__.replace(".queries", ".sql")
    constants = vars(import_module(module_name)) if find_spec(module_name) else {}
    return constants.get(query.__name__.upper())


@pytest.fixture
def odd_archives(awkward_archive, null_archive, empty_archive) -> list[str]:
    return [awkward_archive, null_archive, empty_archive]


@pytest.fixture(autouse=True)
def far_from_utc(configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, name, shop_archive, odd_archives):
    def check_query(archive: str) -> None:
        result_df = QUERIES[name](spark, archive)
        assert not [
            op for op in FORBIDDEN_OPERATORS if op in get_physical_plan(result_df)
        ]
        assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), archive)

    map_concurrently(spark, check_query, [*odd_archives, shop_archive])


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
def test_query_without_reference_sql_handles_edge_cases(spark, name, odd_archives):
    edge_case_df, null_df, empty_df = map_concurrently(
        spark, partial(QUERIES[name], spark), odd_archives
    )
    assert not [
        op for op in FORBIDDEN_OPERATORS if op in get_physical_plan(edge_case_df)
    ]
    assert edge_case_df.dtypes == null_df.dtypes == empty_df.dtypes
    assert (
        len(empty_df.collect()) <= len(null_df.collect()) < len(edge_case_df.collect())
    )
