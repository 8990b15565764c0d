"""Load and query an external JDBC warehouse with key constraints and column width limits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.errors import SchemaError, SettingError, ShelfmartError
from shelfmart.functions.text import too_wide
from shelfmart.operators.joins import union_all
from shelfmart.operators.star import Star
from shelfmart.schemas import STAR_TABLES, StarTable
from shelfmart.session import map_concurrently
from shelfmart.workspace import (
    materialize_with_stats,
    is_local_mode,
    generate_unique_name,
)

URL_SETTING = "spark.shelfmart.warehouse.url"

_SQL_TYPES = {"double": "DOUBLE PRECISION", "int": "INTEGER"}
_ROW_ID = "row_id"


def _sql_type(table: StarTable, column_name: str) -> str:
    if column_name in table.widths:
        return f"VARCHAR({table.widths[column_name]})"
    return _SQL_TYPES[table.schema[column_name].dataType.simpleString()]


def build_create_table_sql(table: StarTable) -> str:
    """Build standard SQL DDL for a star schema table, including its keys and column widths."""
    definitions = [
        f"{name} {_sql_type(table, name)}{' NOT NULL' if name in table.primary_key else ''}"
        for name in table.columns
    ]
    if table.primary_key:
        definitions.append(f"PRIMARY KEY ({', '.join(table.primary_key)})")
    for parent in table.parents:
        foreign_key = ", ".join(parent.primary_key)
        definitions.append(
            f"FOREIGN KEY ({foreign_key}) REFERENCES {parent.name} ({foreign_key})"
        )
    return f"CREATE TABLE {table.name} ({', '.join(definitions)})"


class _Transaction:
    def __init__(self, connection) -> None:
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        statement = self._connection.createStatement()
        try:
            return statement.executeLargeUpdate(sql)
        finally:
            statement.close()

    def table_names(self) -> set[str]:
        connection = self._connection
        result_set = connection.getMetaData().getTables(
            connection.getCatalog(), connection.getSchema(), "%", None
        )
        return {
            result_set.getString("TABLE_NAME").lower()
            for _ in iter(result_set.next, False)
        }

    def quote(self, identifier: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote_char}{identifier}{quote_char}"


@dataclass(frozen=True)
class ExternalWarehouse:
    """A warehouse accessed over JDBC.

    ``properties`` are passed to the JDBC driver, which must be on Spark's classpath.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> ExternalWarehouse:
        """Return the warehouse configured in the Spark session."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        raise SettingError(f"set {URL_SETTING} to the JDBC address of the warehouse")

    def create_tables(self) -> None:
        """Create missing tables without altering existing ones."""
        with self._transaction() as transaction:
            existing_tables = transaction.table_names()
            for table in STAR_TABLES:
                if table.name not in existing_tables:
                    transaction.execute(build_create_table_sql(table))

    def load(self, star: Star) -> None:
        """Atomically replace the contents of all three tables.

        Executors write to staging tables in parallel, then a single transaction clears and
        reloads the target tables.
        """
        self.create_tables()
        staging_tables = {
            table.name: generate_unique_name("stage") for table in STAR_TABLES
        }
        try:
            row_counts = map_concurrently(
                self.spark,
                lambda t: self._stage(t, star.rows(t), staging_tables[t.name]),
                STAR_TABLES,
            )
            with self._transaction() as transaction:
                for table in reversed(STAR_TABLES):
                    transaction.execute(f"DELETE FROM {table.name}")
                for table, expected_count in zip(STAR_TABLES, row_counts):
                    self._publish(
                        transaction, table, staging_tables[table.name], expected_count
                    )
        finally:
            with self._transaction() as transaction:
                for name in transaction.table_names() & set(staging_tables.values()):
                    transaction.execute(f"DROP TABLE {name}")

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the warehouse and return its result."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) q", properties=dict(self.properties)
        )

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table."""
        return union_all(
            self._count(table.name).select(
                F.lit(table.name).alias("table_name"), "row_count"
            )
            for table in STAR_TABLES
        )

    def _count(self, table_name: str) -> DataFrame:
        count_df = self.query(f"SELECT COUNT(*) AS n FROM {table_name}")
        return count_df.select(count_df[0].cast("bigint").alias("row_count"))

    def _stage(self, table: StarTable, df: DataFrame, staging_table: str) -> int:
        """Write ``df`` to a staging table and return its row count.

        Row IDs are materialized first so that a retried task writes identical rows.
        """
        df_with_ids, stats = materialize_with_stats(
            df.withColumn(_ROW_ID, F.monotonically_increasing_id())
        )
        if table.widths and not df_with_ids.where(too_wide(table.widths)).isEmpty():
            raise SchemaError(f"{table.name} holds text that its columns would cut")
        writer = df_with_ids.write.options(
            numPartitions=self.connections, batchsize=10_000
        )
        writer.jdbc(self.url, staging_table, properties=dict(self.properties))
        return stats.rows

    def _publish(
        self,
        transaction: _Transaction,
        table: StarTable,
        staging_table: str,
        expected_count: int,
    ) -> None:
        column_list = ", ".join(table.columns)
        cast_columns = ", ".join(
            f"CAST({transaction.quote(name)} AS {_sql_type(table, name)}) AS {name}"
            for name in table.columns
        )
        # Deduplicate if needed: when an executor is lost just after committing, its rows are resent.
        set_quantifier = (
            "DISTINCT"
            if self._count(staging_table).first().row_count > expected_count
            else "ALL"
        )
        staging_sql = f"SELECT {set_quantifier} {transaction.quote(_ROW_ID)}, {cast_columns} FROM {staging_table}"
        inserted_count = transaction.execute(
            f"INSERT INTO {table.name} ({column_list}) SELECT {column_list} FROM ({staging_sql}) staged"
        )
        if inserted_count != expected_count:
            raise ShelfmartError(
                f"{table.name}: {inserted_count} rows arrived of {expected_count} sent"
            )

    @contextmanager
    def _transaction(self) -> Iterator[_Transaction]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield _Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def named_or_rehearsal_warehouse(spark: SparkSession) -> Iterator[ExternalWarehouse]:
    """Yield the configured warehouse, falling back to a temporary Derby database in local mode.

    The Derby database is in-memory, opens no port and is visible only to this process.
    """
    if spark.conf.get(URL_SETTING, None) or not is_local_mode(spark):
        yield ExternalWarehouse.from_settings(spark)
        return
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{generate_unique_name('warehouse')}"
    try:
        yield ExternalWarehouse(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
