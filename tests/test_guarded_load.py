"""Tests for key and length constraints on loads into the catalog and an embedded JDBC database."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from py4j.protocol import Py4JJavaError

from shelfmart.errors import SchemaError, SettingError
from shelfmart.operators.star import Star
from shelfmart.schemas import DIM_DATE, DIM_PRODUCT
from shelfmart.sources.jdbc import (
    URL_SETTING,
    ExternalWarehouse,
    named_or_rehearsal_warehouse,
)
from tests.builders import make_fact_sales_df, make_df, make_listing
from tests.comparison import assert_rows_equal

FITS, TOO_WIDE = "x" * 255, "é" * 128
VALID_FACTS = [make_listing("a", at="2025-08-01")] * 2 + [
    make_listing(None),
    make_listing(FITS),
]


def make_star(spark, products, months, facts) -> Star:
    dimensions = make_df(spark, products, DIM_PRODUCT.schema), make_df(
        spark, months, DIM_DATE.schema
    )
    return Star(*dimensions, make_fact_sales_df(spark, facts))


@pytest.fixture
def sound(spark) -> Star:
    return make_star(spark, [("a", "Home"), (FITS, None)], [(2025, 8)], VALID_FACTS)


@pytest.fixture
def faulty(spark) -> Star:
    products = [("a", None), ("a", "Tech"), ("a", "Home"), ("a", "Home"), (FITS, None)]
    products += [(None, TOO_WIDE), ("b", TOO_WIDE)]
    invalid_facts = [
        make_listing(TOO_WIDE),
        make_listing("b", at="2030-01-01"),
        make_listing("a", at="2030-01-01"),
    ]
    return make_star(
        spark, products, [(2025, 8), (2025, None)], VALID_FACTS + invalid_facts
    )


@pytest.fixture
def external(spark) -> Iterator[ExternalWarehouse]:
    with named_or_rehearsal_warehouse(spark) as warehouse:
        yield warehouse


def assert_star_loaded(warehouse: ExternalWarehouse, star: Star) -> None:
    for name, expected_df in star._asdict().items():
        assert_rows_equal(
            warehouse.query(f"SELECT * FROM {name}"), expected_df.collect()
        )
    tables_df = warehouse.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_rows_equal(tables_df, [(name.upper(),) for name in star._fields])


def test_foreign_key_violation_rolls_back_entire_load(spark, external, sound):
    external.load(sound)
    with pytest.raises(Py4JJavaError, match="foreign key"):
        external.load(make_star(spark, [("new", None)], [], [make_listing("unknown")]))
    assert_star_loaded(external, sound)


def test_rejects_oversized_strings_instead_of_truncating(spark, external):
    with pytest.raises(SchemaError, match="dim_product"):
        external.load(make_star(spark, [(FITS + "x", None)], [], []))
    assert_star_loaded(external, make_star(spark, [], [], []))


def test_load_deduplicates_rows_staged_by_task_retries(external, sound, monkeypatch):
    original_stage = ExternalWarehouse._stage

    def stage_twice(self, table, df, staging_table):
        result = original_stage(self, table, df, staging_table)
        with self._transaction() as transaction:
            transaction.execute(
                f"INSERT INTO {staging_table} SELECT * FROM {staging_table}"
            )
        return result

    monkeypatch.setattr(ExternalWarehouse, "_stage", stage_twice)
    external.load(sound)
    assert_star_loaded(external, sound)


def test_from_settings_requires_jdbc_url(spark):
    with pytest.raises(SettingError, match=URL_SETTING):
        ExternalWarehouse.from_settings(spark)
