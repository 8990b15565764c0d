"""Live tables over a stream of cleaned listings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    has_timestamp,
    has_product_name,
    has_valid_price,
)
from shelfmart.functions.times import time_bucket, utc_date
from shelfmart.reports.standard import monthly_totals
from shelfmart.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    MONTH_COLUMNS,
    NAME_COLUMN,
    PRICE_COLUMN,
    TEXT,
    build_schema,
)
from shelfmart.sources.parquet import overwrite_unpartitioned, read_or_empty
from shelfmart.streaming.sinks import LiveTable, Summaries, SummaryTable, append_batch
from shelfmart.workspace import materialize_with_stats


class MonthlySnapshot(LiveTable):
    """Monthly snapshot report, overwritten after each batch from one state row per month."""

    output_mode = "complete"
    schema = build_schema(
        crawl_year=INT,
        crawl_month=INT,
        total_products=LONG,
        avg_rating=DOUBLE,
        avg_price=DOUBLE,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return monthly_totals(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        overwrite_unpartitioned(batch_df, self.table)

    def read(self) -> DataFrame:
        snapshot_df = read_or_empty(self.spark, self.table, self.schema)
        return snapshot_df.orderBy(*map(F.asc_nulls_last, MONTH_COLUMNS))


class LatestPrices(SummaryTable):
    """Track each product's latest, lowest and highest price, regardless of arrival order.

    Ties on the latest timestamp resolve to the lowest price.
    """

    schema = build_schema(
        product_name=TEXT,
        last_seen=TIMESTAMP,
        latest_price=DOUBLE,
        lowest_price=DOUBLE,
        highest_price=DOUBLE,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(
            has_product_name() & has_timestamp() & has_valid_price()
        )
        return valid_df.select(
            NAME_COLUMN, "collected_at", PRICE_COLUMN, PRICE_COLUMN, PRICE_COLUMN
        ).toDF(*self.schema.names)

    def merge(self, df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("last_seen", (-F.col("latest_price")).alias("negated")))
        return df.groupBy(NAME_COLUMN).agg(
            latest["last_seen"].alias("last_seen"),
            (-latest["negated"]).alias("latest_price"),
            F.min("lowest_price").alias("lowest_price"),
            F.max("highest_price").alias("highest_price"),
        )


class PriceDropAlerts(LiveTable):
    """Emit an alert for each UTC day on which a product reaches a new all-time low price.

    Days must arrive in chronological order and must not be split across batches. Each product's
    current low is stored alongside the alerts, and each batch looks up only the products it contains.
    """

    takes_any_batches = False
    schema = build_schema(
        product_name=TEXT, alert_date=DATE, new_low=DOUBLE, previous_low=DOUBLE
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(
            has_product_name() & has_timestamp() & has_valid_price()
        ).select(
            NAME_COLUMN,
            utc_date("collected_at").alias("alert_date"),
            F.col(PRICE_COLUMN).alias("new_low"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_lows_df, stats = materialize_with_stats(
            self._lowest(batch_df, "alert_date")
        )
        lows_schema = build_schema(product_name=TEXT, new_low=DOUBLE)
        lows_store = Summaries(
            self.spark, f"{self.folder}/lows", lows_schema, self._lowest
        )
        previous_lows_df = lows_store.stored(before=batch_id).join(
            stats.join_side(daily_lows_df), NAME_COLUMN, "left_semi"
        )

        # Lows from previous batches have a null date, so they sort before this batch's rows.
        product_window = Window.partitionBy(NAME_COLUMN).orderBy(
            F.asc_nulls_first("alert_date")
        )
        previous_low = F.min("new_low").over(
            product_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_lows_df = (
            daily_lows_df.unionByName(previous_lows_df, allowMissingColumns=True)
            .withColumn("previous_low", previous_low)
            .where(F.col("alert_date").isNotNull())
            .where(
                F.isnull("previous_low") | (F.col("new_low") < F.col("previous_low"))
            )
        )
        batch_path = append_batch(new_lows_df, self.table, batch_id)
        lows_store.upsert(read_or_empty(self.spark, batch_path, lows_schema), batch_id)

    def read(self) -> DataFrame:
        """Return the alerts, excluding each product's initial low, which has no ``previous_low``."""
        return read_or_empty(self.spark, self.table, self.schema).dropna(
            subset="previous_low"
        )

    @staticmethod
    def _lowest(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(NAME_COLUMN, *keys).agg(F.min("new_low").alias("new_low"))


@dataclass(frozen=True)
class CrawlSessions(SummaryTable):
    """Sessionize listings by category, splitting on gaps longer than ``gap_minutes``.

    A session window would shuffle all of a category's listings to one task. Instead, each listing
    starts as its own session and sessions are merged in two stages: first those starting in the
    same gap-sized time bucket, which needs no sort, then across adjacent buckets. Late rows merge
    stored sessions the same way, so no watermark is needed.
    """

    gap_minutes: int = 30

    schema = build_schema(
        category=TEXT,
        run_start=TIMESTAMP,
        run_end=TIMESTAMP,
        listings=LONG,
        unpriced=LONG,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        session_cols = (
            "collected_at",
            "collected_at",
            F.lit(1).cast("long"),
            F.isnull(PRICE_COLUMN).cast("long"),
        )
        return (
            stream_df.where(has_timestamp())
            .select("category", *session_cols)
            .toDF(*self.schema.names)
        )

    def merge(self, df: DataFrame) -> DataFrame:
        session_aggs = [
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *(F.sum(name).alias(name) for name in ("listings", "unpriced")),
        ]
        category_window = Window.partitionBy("category").orderBy("slot")
        previous_end = F.max("run_end").over(
            category_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("run_start") - F.unix_micros(previous_end)
        return (
            df.groupBy(
                "category",
                time_bucket("run_start", self.gap_minutes * 60).alias("slot"),
            )
            .agg(*session_aggs)
            .withColumn("after_gap", gap_micros > self.gap_minutes * 60_000_000)
            .withColumn(
                "run", F.count(F.when(F.col("after_gap"), 1)).over(category_window)
            )
            .groupBy("category", "run")
            .agg(*session_aggs)
            .drop("run")
        )
