"""Live tables over a stream of raw listings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.hashing import fingerprint
from shelfmart.functions.text import trim_to_null
from shelfmart.operators.cleaning import drop_duplicate_rows, trim_all
from shelfmart.plans.mart import Mart
from shelfmart.schemas import (
    FEED_COLUMNS,
    LONG,
    NAME_COLUMN,
    TEXT,
    build_string_schema,
    build_schema,
)
from shelfmart.sources.parquet import (
    partition_filter,
    collect_partitions,
    read_or_empty,
)
from shelfmart.streaming.sinks import (
    SHARD,
    LiveTable,
    SummaryTable,
    append_batch,
    earlier_batches,
)


class ListingArchive(LiveTable):
    """Archive trimmed raw listings, dropping duplicates no matter how late they arrive.

    Duplicates share the same ``collected_at`` string, so the archive is partitioned by the month
    parsed from it. Each batch is deduplicated by SHA-256 digest against only the months it contains.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return trim_all(stream_df.select(*FEED_COLUMNS))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        year_month = F.regexp_substr("collected_at", F.lit(r"^\d{4}-\d\d"))
        month_key = F.replace(year_month, F.lit("-")).cast("int")
        digest = fingerprint(*FEED_COLUMNS)
        deduped_df = drop_duplicate_rows(batch_df).withColumns(
            {"digest": digest, SHARD: month_key}
        )
        if batch_id > 0:
            months = collect_partitions(batch_df.withColumn(SHARD, month_key), [SHARD])
            archived_df = earlier_batches(
                batch_df.sparkSession, self.table, deduped_df.schema, batch_id
            )
            deduped_df = deduped_df.join(
                archived_df.where(partition_filter([SHARD], months)),
                "digest",
                "left_anti",
            )
        append_batch(deduped_df, self.table, batch_id, by=[SHARD])

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.table, build_string_schema(FEED_COLUMNS))


@dataclass(frozen=True)
class UnknownProducts(SummaryTable):
    """Count listings and deliveries for products missing from the product dimension on arrival.

    ``read_products`` reloads the dimension for each batch, since it may be rebuilt between batches.
    """

    read_products: Callable[[], DataFrame]

    schema = build_schema(product_name=TEXT, delivery_id=LONG, sightings=LONG)

    @classmethod
    def in_mart(cls, mart: Mart, name: str) -> UnknownProducts:
        return cls(
            mart.spark, mart.folder(name), lambda: mart.curated.read().dim_product
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.select(
            trim_to_null(NAME_COLUMN).alias(NAME_COLUMN), "delivery_id"
        ).dropna(subset=NAME_COLUMN)
        return valid_df.withColumn("sightings", F.lit(1))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(NAME_COLUMN, "delivery_id").agg(
            F.sum("sightings").alias("sightings")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = self.merge(batch_df).join(
            self.read_products(), NAME_COLUMN, "left_anti"
        )
        self.summaries.upsert(unmatched_df, batch_id)

    def read(self) -> DataFrame:
        listing_count = F.sum("sightings").alias("sightings")
        delivery_count = F.count("delivery_id").alias("delivery_count")
        return (
            self.summaries.read()
            .groupBy(NAME_COLUMN)
            .agg(listing_count, delivery_count)
        )
