"""Storage locations for each layer of a mart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmart.sources.catalog import Database
from shelfmart.sources.curated import CuratedStar
from shelfmart.sources.warehouse import Warehouse
from shelfmart.sources.zone import write_zone
from shelfmart.workspace import new_scratch_path, generate_unique_name


@dataclass(frozen=True)
class Mart:
    """A mart's storage root and catalog database. See :class:`Warehouse` for ``fact_buckets``."""

    spark: SparkSession
    root: str
    database_name: str = "shelfmart"
    fact_buckets: int = 0

    @classmethod
    def scratch(cls, spark: SparkSession, listings: DataFrame | None = None) -> Mart:
        """Create a mart in the session's shared scratch directory, optionally seeding its zone."""
        mart = cls(spark, new_scratch_path(spark, "mart"), generate_unique_name("mart"))
        if listings is not None:
            write_zone(listings, mart.zone, spread_evenly=True)
        return mart

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def landing(self) -> str:
        return self.folder("raw")

    @property
    def zone(self) -> str:
        return self.folder("transformed")

    @property
    def quarantine(self) -> str:
        return self.folder("quarantine")

    @property
    def curated(self) -> CuratedStar:
        return CuratedStar(self.spark, self.folder("curated"))

    @property
    def database(self) -> Database:
        return Database(self.spark, self.database_name, self.folder("warehouse"))

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.database, self.fact_buckets)
