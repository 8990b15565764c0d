"""Star schema with a product dimension, a date dimension and a fact table of observations."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.joins import union_all
from shelfmart.schemas import (
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    NAME_COLUMN,
    STAR_COLUMNS,
    STAR_TABLES,
    StarTable,
    require_columns,
)


class Star(NamedTuple):
    """DataFrames for the three star schema tables."""

    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    @classmethod
    def build(cls, get_table_df: Callable[[StarTable], DataFrame]) -> Star:
        return cls(**{table.name: get_table_df(table) for table in STAR_TABLES})

    def rows(self, table: StarTable) -> DataFrame:
        return getattr(self, table.name)

    def stacked(self) -> DataFrame:
        """Union all three tables, with ``table_name`` identifying each row's source."""
        labelled_dfs = (
            self.rows(t).withColumn("table_name", F.lit(t.name)) for t in STAR_TABLES
        )
        return union_all(labelled_dfs).select("table_name", *STAR_COLUMNS)


def split_star(zone_df: DataFrame) -> Star:
    """Split cleaned listings into the star schema, keeping null keys and duplicate observations.

    The product dimension holds distinct (name, category) pairs, so a product in two categories
    has two rows.
    """
    require_columns(zone_df.columns, STAR_COLUMNS, "the cleaned zone")
    return Star(
        dim_product=zone_df.select(*DIM_PRODUCT.columns).distinct(),
        dim_date=zone_df.select(*DIM_DATE.columns).distinct(),
        fact_sales=zone_df.select(*FACT_SALES.columns),
    )


def join_product(fact_df: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return each fact row once per product category, dropping null and unmatched names.

    There is no join hint because the dimension grows with the data. Spark broadcasts it while it
    is small, and otherwise splits skewed partitions at runtime.
    """
    return fact_df.join(dim_product, NAME_COLUMN).select(*fact_df.columns, "category")
