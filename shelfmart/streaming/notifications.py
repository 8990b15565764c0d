"""Group object store notifications into at most one star schema rebuild trigger per ten minutes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.times import iso_instant, time_bucket
from shelfmart.plans.incremental import refresh_star
from shelfmart.plans.mart import Mart
from shelfmart.schemas import TIMESTAMP, LONG, TEXT, build_schema
from shelfmart.streaming.sinks import SummaryTable

# Schemas for the JSON notification payload and the record fields that give the file and event time.
PAYLOAD_SCHEMA = "Records ARRAY<STRING>"
RECORD_SCHEMA = "eventTime STRING, s3 STRUCT<object: STRUCT<key: STRING, size: STRING>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

WINDOW_SECONDS = 600


def _parse_records(payload: Column) -> Column:
    """Parse each record of a valid payload separately, so a malformed one does not affect the rest.

    Spark's JSON parser ignores trailing content. To detect it, the payload is wrapped in an array
    with its own digest, which is the second and last element only if the payload is a single value.
    """
    digest = F.md5(payload)
    wrapped = F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]'))
    is_valid = F.slice(
        F.from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON), 2, 2
    ) == F.array(digest)
    raw_records = F.when(
        is_valid, F.from_json(payload, PAYLOAD_SCHEMA, _STRICT_JSON)["Records"]
    )
    return F.transform(
        raw_records, lambda record: F.from_json(record, RECORD_SCHEMA, _STRICT_JSON)
    )


@dataclass(frozen=True)
class RebuildTriggers(SummaryTable):
    """Track the ten-minute windows in which Parquet files landed in the cleaned zone.

    Attributes:
        rebuild: Callback invoked once after each micro-batch that reports at least one such file.
        zone_prefix: Object key prefix of the cleaned zone.
    """

    rebuild: Callable[[], object] | None = None
    zone_prefix: str = "transformed/"

    schema = build_schema(window_start=TIMESTAMP, key=TEXT, size=LONG)

    @classmethod
    def in_mart(cls, mart: Mart, name: str) -> RebuildTriggers:
        return cls(mart.spark, mart.folder(name), rebuild=lambda: refresh_star(mart))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_index = time_bucket(iso_instant(F.col("eventTime")), WINDOW_SECONDS)
        object_key = F.col("s3.object.key")
        return (
            stream_df.select(F.inline(_parse_records(F.col("payload"))))
            .where(
                object_key.startswith(self.zone_prefix)
                & object_key.endswith(".parquet")
            )
            .select(
                F.timestamp_seconds(window_index * WINDOW_SECONDS).alias(
                    "window_start"
                ),
                object_key,
                F.coalesce(F.col("s3.object.size").try_cast("bigint"), F.lit(0)).alias(
                    "size"
                ),
            )
            .dropna(subset="window_start")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "key").agg(F.max("size").alias("size"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summaries.upsert(batch_df, batch_id)
        if self.rebuild and not batch_df.isEmpty():
            self.rebuild()

    def read(self) -> DataFrame:
        return (
            self.summaries.read()
            .groupBy("window_start")
            .agg(F.count("*").alias("new_files"), F.sum("size").alias("new_bytes"))
        )
