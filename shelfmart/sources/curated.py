"""The curated layer, which stores the star schema as three Parquet directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators.star import Star
from shelfmart.schemas import (
    DIMENSIONS,
    FACT_SALES,
    MONTH_COLUMNS,
    STAR_TABLES,
    StarTable,
)
from shelfmart.session import map_concurrently
from shelfmart.sources.catalog import Database
from shelfmart.sources.files import Layout, layout
from shelfmart.sources.months import materialize_by_month, mark_current
from shelfmart.sources.parquet import (
    overwrite_partitions,
    overwrite_unpartitioned,
    read_or_empty,
)

CATALOG_PREFIX = "curated_"


@dataclass(frozen=True)
class CuratedStar:
    """Star schema tables stored at ``<root>/<table name><suffix>``."""

    spark: SparkSession
    root: str
    suffix: str = ""

    def folder(self, table: StarTable) -> str:
        return f"{self.root}/{table.name}{self.suffix}"

    def read(self) -> Star:
        """Read the tables using their declared schemas."""
        return Star.build(
            lambda table: read_or_empty(self.spark, self.folder(table), table.schema)
        )

    def read_as_found(self) -> Star:
        """Read the tables using schemas inferred from their files."""
        paths = [self.folder(table) for table in STAR_TABLES]
        return Star(
            *map_concurrently(
                self.spark, lambda path: self.spark.read.parquet(path), paths
            )
        )

    def write(self, star: Star, follows: str | None = None) -> None:
        """Overwrite all three tables, writing the referenced dimensions before the fact table.

        If ``follows`` gives the source zone's path, the fact table is partitioned by month to
        match that zone, so :meth:`refresh_fact` can update it incrementally.
        """
        self.write_dimensions(star)
        fact_path = self.folder(FACT_SALES)
        if follows:
            overwrite_partitions(
                star.fact_sales,
                fact_path,
                MONTH_COLUMNS,
                keep_others=False,
                rebalance=False,
            )
            mark_current(self.spark, follows, fact_path)
        else:
            overwrite_unpartitioned(star.fact_sales, fact_path)

    def write_dimensions(self, star: Star) -> None:
        map_concurrently(
            self.spark,
            lambda t: overwrite_unpartitioned(star.rows(t), self.folder(t)),
            DIMENSIONS,
        )

    def refresh_fact(self, fact: DataFrame, zone_path: str) -> None:
        """Refresh the stored fact table from ``fact``, which must cover the entire zone.

        Rewrites only stale month partitions, or the whole table if the zone is unpartitioned.
        """
        if layout(self.spark, zone_path) is Layout.PARTITIONED:
            materialize_by_month(
                fact, zone_path, self.folder(FACT_SALES), rebalance=False
            )
        else:
            overwrite_unpartitioned(fact, self.folder(FACT_SALES))

    def register(self, database: Database, prefix: str = CATALOG_PREFIX) -> list[str]:
        """Register or re-register the directories as external tables and return the table names."""
        database.create()
        paths = {prefix + table.name: self.folder(table) for table in STAR_TABLES}
        map_concurrently(
            self.spark, lambda name: database.register(name, paths[name]), paths
        )
        return list(paths)

    def register_as_declared(self, database: Database) -> None:
        """Register newly written tables using their declared schemas.

        Unlike :meth:`register`, this does not open any data files.
        """

        def register_table(table: StarTable) -> None:
            name = CATALOG_PREFIX + table.name
            path = self.folder(table)
            partition_by = (
                MONTH_COLUMNS if layout(self.spark, path) is Layout.PARTITIONED else ()
            )
            database.unregister(name)
            database.create_table(name, path, table.schema, partition_by)

        database.create()
        map_concurrently(self.spark, register_table, STAR_TABLES)
