"""Idempotent Parquet writes: a retry overwrites the output of any earlier attempt."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmart.errors import LayoutError
from shelfmart.functions.text import quoted
from shelfmart.sources.files import Layout, exists, layout, escape_glob

# The partition column values that identify one partition.
Partition = tuple

# The mart's tables are mostly text, which Zstandard compresses much better than Snappy.
COMPRESSION = "zstd"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast(c.dataType).alias(c.name) for c in schema]
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if ``path`` does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).parquet(escape_glob(path))
    return df.selectExpr(*map(quoted, schema.names))


def overwrite_unpartitioned(df: DataFrame, path: str) -> None:
    """Overwrite everything at ``path`` with unpartitioned Parquet files."""
    df.write.parquet(path, mode="overwrite", compression=COMPRESSION)


def truncate_path(spark: SparkSession, path: str) -> None:
    """Truncate a table or partition, leaving no data files."""
    empty_df = spark.range(0).withColumn("folder", F.lit(0))
    overwrite_partitions(empty_df, path, ["folder"], keep_others=False, rebalance=False)


def overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    overwrite_unpartitioned(df, path)
    return read_or_empty(df.sparkSession, path, df.schema)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    *,
    keep_others: bool = True,
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions present in ``df``, including those with null keys.

    Rebalancing evens out file sizes by coalescing small partitions and splitting skewed ones
    across tasks. It costs a shuffle, which is unnecessary if the data was read from the same
    partition layout or has just been evenly distributed by another shuffle.
    """
    if keep_others and layout(df.sparkSession, path) is Layout.FLAT:
        raise LayoutError(
            f"{path} holds unpartitioned files, which partitions would hide"
        )
    writer = (df.hint("rebalance", *by) if rebalance else df).write.partitionBy(*by)
    writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    writer.parquet(path, mode="overwrite", compression=COMPRESSION)


def collect_partitions(df: DataFrame, by: Sequence[str]) -> list[Partition]:
    """Collect the distinct partition values of ``df``, one small tuple per partition."""
    return [tuple(row) for row in df.select(*by).distinct().collect()]


def partition_filter(
    by: Sequence[Column | str], partitions: Collection[Partition]
) -> Column:
    """Build a filter on integer partition columns that Spark can use for partition pruning."""
    columns = (F.col(col) if isinstance(col, str) else col for col in by)
    partition_key = F.concat_ws(
        "/", *(F.coalesce(col.cast("string"), F.lit("")) for col in columns)
    )
    return partition_key.isin(
        ["/".join("" if v is None else str(v) for v in p) for p in partitions]
    )


def partition_folder(path: str, by: Sequence[str], partition: Partition) -> str:
    segments = (
        f"{name}={_HIVE_DEFAULT_PARTITION if v is None else v}"
        for name, v in zip(by, partition)
    )
    return "/".join([path, *segments])


def parse_partition(folders: Sequence[str]) -> Partition:
    """The partition that folders such as ``crawl_year=2025`` stand for."""
    values = (folder.partition("=")[2] for folder in folders)
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else int(value) for value in values
    )
