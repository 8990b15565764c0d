"""Warehouse layer: the star schema as three typed catalog tables that dashboards query by name.

Spark truncates a table before a full overwrite, but a dynamic partition overwrite commits only
after all new rows are written. The fact table is therefore partitioned by month and each dimension
is stored as a single partition, so a failed load leaves the previous data readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.errors import SchemaError
from shelfmart.operators.joins import union_all
from shelfmart.operators.star import Star
from shelfmart.schemas import (
    DIMENSIONS,
    FACT_SALES,
    MONTH_COLUMNS,
    NAME_COLUMN,
    STAR_TABLES,
    StarTable,
)
from shelfmart.session import map_concurrently
from shelfmart.sources import files
from shelfmart.sources.catalog import Database
from shelfmart.sources.months import rewrite_stale_months
from shelfmart.sources.parquet import (
    COMPRESSION,
    create_empty_df,
    overwrite_partitions,
    truncate_path,
)
from shelfmart.workspace import materialize_as_parquet

_OWNERSHIP_MARKER = "Laid out by shelfmart"
_SINGLE_PARTITION = "load=current"
_BUCKETS_MARKER = "_buckets_"

# (source type, target type) pairs that can be cast losslessly.
_ALLOWED_UPCASTS = {
    ("int", "bigint"),
    ("int", "double"),
    ("float", "double"),
    ("void", "int"),
}


def _find_schema_mismatches(source_df: DataFrame, target_df: DataFrame) -> list[str]:
    actual = dict(source_df.dtypes)
    expected = dict(target_df.dtypes)
    return [
        *(f"{name} is missing" for name in expected if name not in actual),
        *(f"{name} is not declared" for name in actual if name not in expected),
        *(
            f"{name} is {actual[name]}, not {expected_type}"
            for name, expected_type in expected.items()
            if actual.get(name, expected_type) != expected_type
            and (actual[name], expected_type) not in _ALLOWED_UPCASTS
        ),
    ]


def _repartition_by_bucket(
    fact_df: DataFrame, buckets: int, *partition_cols: str
) -> DataFrame:
    """Rebalance rows by bucket before writing. Skewed buckets are still split across tasks."""
    bucket_id = F.pmod(F.hash(NAME_COLUMN), F.lit(buckets))
    return (
        fact_df.withColumn("_bucket", bucket_id)
        .hint("rebalance", *partition_cols, "_bucket")
        .drop("_bucket")
    )


@dataclass(frozen=True)
class Warehouse:
    """Catalog tables for the star schema.

    Key and column length constraints are not enforced here; see ``quality.constraints``.

    If ``buckets`` is set, a new fact table is also bucketed by product within each month. An
    existing fact table keeps its layout.
    """

    database: Database
    buckets: int = 0

    def create_tables(self) -> None:
        """Create missing tables, leaving existing definitions unchanged.

        Each table has its own location, so it can be re-registered if its catalog entry is lost.
        """
        self.database.create()
        for table in STAR_TABLES:
            if not self.database.has(table.name):
                self._create(table)

    def read(self) -> Star:
        return Star.build(lambda table: self.database.read(table.name))

    def row_counts(self) -> DataFrame:
        """Return one row per table with ``table_name`` and ``row_count``."""
        return union_all(
            self.database.read(table.name).select(
                F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
            )
            for table in STAR_TABLES
        )

    def prepare(self, star: Star) -> None:
        """Create missing tables and validate ``star`` against their schemas without modifying data."""
        self.create_tables()
        mismatches = [
            f"{table.name}.{mismatch}"
            for table in STAR_TABLES
            for mismatch in _find_schema_mismatches(
                star.rows(table), self.database.read(table.name)
            )
        ]
        if mismatches:
            raise SchemaError(
                f"the star does not fit the warehouse: {'; '.join(mismatches)}"
            )

    def load_dimensions(self, star: Star) -> None:
        map_concurrently(
            self.database.spark, lambda t: self._replace(t, star.rows(t)), DIMENSIONS
        )

    def load_fact(self, star: Star, fact_folder: str | None = None) -> None:
        self._replace(FACT_SALES, star.fact_sales, fact_folder)

    def load(self, star: Star, fact_folder: str | None = None) -> None:
        """Overwrite all tables, dimensions first, blocking until all are loaded.

        If the fact table's source path is given as ``fact_folder``, up-to-date months are skipped.
        """
        self.prepare(star)
        self.load_dimensions(star)
        self.load_fact(star, fact_folder)

    def truncate(self) -> None:
        """Truncate all tables, fact table first, keeping their definitions."""
        for table in reversed(STAR_TABLES):
            schema = self.database.read(table.name).schema
            self._replace(table, create_empty_df(self.database.spark, schema))

    def _create(self, table: StarTable) -> None:
        spark = self.database.spark
        folder = self.database.folder(table.name)
        clauses = f"COMMENT '{_OWNERSHIP_MARKER}'"
        if table in DIMENSIONS:
            folder = f"{folder}/{_SINGLE_PARTITION}"
            partition_cols = ()
        else:
            options = f"partitionOverwriteMode 'dynamic', compression '{COMPRESSION}'"
            partition_cols = MONTH_COLUMNS
            clauses = f"{clauses} OPTIONS ({options})"
            if self.buckets and not files.exists(spark, folder):
                files.touch(spark, f"{folder}/{_BUCKETS_MARKER}{self.buckets}")
            if buckets := self._stored_buckets():
                clauses += f" CLUSTERED BY ({NAME_COLUMN}) INTO {buckets} BUCKETS"
        files.make_folder(spark, folder)
        self.database.create_table(
            table.name, folder, table.schema, partition_cols, clauses
        )

    def _stored_buckets(self) -> int:
        folder = files.escape_glob(self.database.folder(FACT_SALES.name))
        markers = files.matching(self.database.spark, f"{folder}/{_BUCKETS_MARKER}*")
        return int(markers[0].rpartition("_")[2]) if markers else 0

    def _replace(
        self, table: StarTable, df: DataFrame, source: str | None = None
    ) -> None:
        catalog = self.database.spark.catalog
        qualified_name = self.database.qualified(table.name)
        target_schema = self.database.read(table.name).schema
        df = df.select(
            [F.col(c.name).cast(c.dataType).alias(c.name) for c in target_schema]
        )
        if catalog.getTable(qualified_name).description != _OWNERSHIP_MARKER:
            # Not created by shelfmart. Stage the data so that computing it cannot fail after truncation.
            materialize_as_parquet(df, table.name).write.insertInto(
                qualified_name, overwrite=True
            )
        elif table in DIMENSIONS:
            self._replace_dimension(self.database.folder(table.name), df)
        else:
            self._replace_fact(df, source)
        catalog.refreshTable(qualified_name)

    def _replace_dimension(self, folder: str, df: DataFrame) -> None:
        spark = self.database.spark
        partition_path = f"{folder}/{_SINGLE_PARTITION}"
        key, value = _SINGLE_PARTITION.split("=")
        previous_file = next(files.iter_entries(spark, partition_path), None)
        output_df = df.withColumn(key, F.lit(value))
        overwrite_partitions(
            output_df, folder, [key], keep_others=bool(previous_file), rebalance=False
        )
        # An empty DataFrame overwrites no partitions, so truncate explicitly.
        if (
            files.exists(spark, previous_file.path)
            if previous_file
            else not files.exists(spark, partition_path)
        ):
            truncate_path(spark, partition_path)

    def _replace_fact(self, df: DataFrame, source: str | None) -> None:
        def write_months(month_filter: Column) -> None:
            output_df = df.where(month_filter)
            buckets = self._stored_buckets()
            output_df = (
                _repartition_by_bucket(output_df, buckets, *MONTH_COLUMNS)
                if buckets
                else output_df
            )
            output_df.write.insertInto(
                self.database.qualified(FACT_SALES.name), overwrite=True
            )

        folder = self.database.folder(FACT_SALES.name)
        rewrite_stale_months(self.database.spark, source, folder, write_months)


def write_clustered_fact(
    fact_df: DataFrame,
    database: Database,
    table: str = "fact_by_product",
    buckets: int | None = None,
) -> None:
    """Overwrite ``table`` with the fact data, bucketed by product and sorted by month in each file.

    Joins and aggregations on product then avoid a shuffle and run one task per bucket, so the
    bucket count defaults to the session's number of shuffle partitions.
    """
    buckets = buckets or int(database.spark.conf.get("spark.sql.shuffle.partitions"))
    database.create()
    (
        _repartition_by_bucket(fact_df, buckets)
        .write.bucketBy(buckets, NAME_COLUMN)
        .sortBy(*MONTH_COLUMNS)
        .option("path", database.folder(table))
        .saveAsTable(database.qualified(table), format="parquet", mode="overwrite")
    )
