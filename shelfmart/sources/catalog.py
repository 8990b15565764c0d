"""Manage databases and external tables in the Spark session catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmart.errors import LayoutError
from shelfmart.functions.text import column, quoted
from shelfmart.sources.files import Layout, qualify_path, layout
from shelfmart.workspace import new_scratch_path, generate_unique_name


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored under ``location`` by default."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Return a uniquely named database located in the session's shared scratch directory."""
        return cls(
            spark, generate_unique_name("scratch"), new_scratch_path(spark, "database")
        )

    def create(self) -> None:
        """Create the database if it does not exist."""
        location_clause = self._location_clause(self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} {location_clause}"
        )

    def create_table(
        self,
        table: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        extra_clauses: str = "",
    ) -> None:
        """Create an external Parquet table at ``path``, optionally partitioned."""
        qualified_name = self.qualified(table)
        location_clause = self._location_clause(path)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        storage_clause = (
            f"USING parquet {partition_clause} {extra_clauses} {location_clause}"
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) {storage_clause}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)

    def _location_clause(self, path: str) -> str:
        escaped_path = (
            qualify_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"

    def qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def folder(self, table: str) -> str:
        return qualify_path(self.spark, f"{self.location}/{table}")

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def unregister(self, table: str) -> None:
        """Drop an external table from the catalog if it exists, keeping its data files."""
        qualified_name = self.qualified(table)
        if self.has(table):
            # Dropping a managed table would also delete its data files.
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise LayoutError(
                    f"{qualified_name} exists and is not a registered folder"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")

    def register(self, table: str, path: str) -> None:
        """Register a Parquet directory as an external table, inferring its current schema."""
        catalog = self.spark.catalog
        qualified_name = self.qualified(table)
        self.unregister(table)
        catalog.createTable(
            qualified_name, path=qualify_path(self.spark, path), source="parquet"
        )
        if layout(self.spark, path) is Layout.PARTITIONED:
            catalog.recoverPartitions(qualified_name)

    def describe(self, table: str) -> DataFrame:
        """Return one row per column with its position, type, null count and table row count."""
        df = self.read(table)
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(position).alias("column_position"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(column(name).isNull()).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )
