"""The three batch jobs (clean, split and load) and the resumable pipeline that chains them."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import dropwhile, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.text import normalize_name
from shelfmart.operators.arrivals import last_delivery_per_month, last_per_month
from shelfmart.operators.cleaning import (
    clean_listings,
    find_skewed_buckets,
    normalize_column_names,
    trim_all,
)
from shelfmart.operators.joins import union_all
from shelfmart.operators.star import Star, split_star
from shelfmart.plans.mart import Mart
from shelfmart.schemas import NAME_COLUMN, REQUIRED_FEED_COLUMNS, require_columns
from shelfmart.session import map_concurrently
from shelfmart.sources.feeds import (
    FEED_LABEL,
    Feed,
    accept,
    delivery_name,
    find_feeds,
    read_feeds,
)
from shelfmart.sources.files import Journal
from shelfmart.sources.zone import parquet_scan, read_zone, write_zone
from shelfmart.workspace import generate_unique_name

log = logging.getLogger(__name__)


def clean(
    feed: DataFrame,
    zone_path: str,
    number_mode: str = "strip",
    skewed_buckets: Collection[int] | None = None,
) -> None:
    """Clean a feed and overwrite the month partitions it covers.

    Each product's rows for a month are clustered in one file, so the zone and downstream tables
    store and shuffle the product's text once instead of once per task that wrote the month.
    Pass ``skewed_buckets`` from :func:`find_skewed_buckets_by_feed` to read the feed only once.
    """
    cleaned_df = clean_listings(
        feed, number_mode=number_mode, gather_by=NAME_COLUMN, crowded=skewed_buckets
    )
    write_zone(cleaned_df, zone_path, spread_evenly=True)


def find_skewed_buckets_by_feed(
    labelled_df: DataFrame, labels: Sequence[str]
) -> dict[str, list[int]]:
    """Return the hash buckets of skewed product names for each feed, computed in a single pass."""
    # A feed's index is a smaller grouping key than its label.
    feed_index = F.array_position(F.lit(list(labels)), F.col(FEED_LABEL)) - 1
    names_df = labelled_df.select(
        feed_index.alias("feed"), F.trim(NAME_COLUMN).alias(NAME_COLUMN)
    ).where("feed >= 0")
    skewed_buckets = {label: [] for label in labels}
    for index, bucket in find_skewed_buckets(
        names_df, NAME_COLUMN, within=["feed"]
    ).collect():
        skewed_buckets[labels[index]].append(bucket)
    return skewed_buckets


def clean_backlog(
    labelled_df: DataFrame, zone_path: str, number_mode: str = "strip"
) -> None:
    """Clean multiple feeds in a single write, as if they were applied in ``FEED_LABEL`` order."""
    clean(last_per_month(labelled_df, FEED_LABEL), zone_path, number_mode)


def clean_feeds_separately(
    spark: SparkSession, landing_dir: str, output_dir: str, **options
) -> dict[str, str]:
    """Clean each readable feed into its own zone and return the zone paths by feed name."""
    feeds = accept(find_feeds(spark, landing_dir, **options), needed=())
    zone_paths = {feed.name: f"{output_dir}/{feed.name}" for feed in feeds}
    map_concurrently(
        spark, lambda feed: clean(feed.read(), zone_paths[feed.name]), feeds
    )
    return zone_paths


def replace_delivered_months(
    raw_listings: DataFrame, deliveries: DataFrame, zone_path: str
) -> None:
    """Overwrite month partitions as if the deliveries were applied in arrival order.

    Months superseded by a later delivery are skipped, so a backlog needs only one write.
    """
    clean(last_delivery_per_month(raw_listings, deliveries), zone_path)


def split(
    mart: Mart, input_folder: str | None = None, fact_by_month: bool = False
) -> int:
    """Split the mart's zone, or another folder under its root, into the star schema.

    Returns the number of rows read. The schema is inferred from the files, and nothing is written
    if a required column is missing.
    """
    zone_path = mart.folder(input_folder) if input_folder else mart.zone
    mart.curated.write(
        split_star(parquet_scan(mart.spark, zone_path)),
        zone_path if fact_by_month else None,
    )
    row_count = mart.curated.read().fact_sales.count()
    log.info("split %d rows of %s", row_count, zone_path)
    return row_count


def rebuild_star(mart: Mart, fact_by_month: bool = False) -> None:
    """Rebuild the star schema without schema inference. The zone must hold only validated feeds."""
    star = split_star(read_zone(mart.spark, mart.zone))
    mart.curated.write(star, mart.zone if fact_by_month else None)


def load(mart: Mart) -> None:
    """Register the curated tables in the catalog, then reload the warehouse from them."""
    mart.curated.register(mart.database)
    mart.warehouse.load(mart.curated.read_as_found())


def _union_labelled_feeds(feeds: list[DataFrame] | list[Feed]) -> DataFrame:
    """Union all feeds as string columns, with labels that sort in feed order."""
    if isinstance(feeds[0], Feed):
        landing_dir = feeds[0].path.removesuffix(feeds[0].name) or "."
        return read_feeds(feeds, delivery_name(feeds[0].spark, landing_dir))
    trimmed_dfs = (trim_all(normalize_column_names(feed)) for feed in feeds)
    return union_all(
        df.withColumn(FEED_LABEL, F.lit(i)) for i, df in enumerate(trimmed_dfs)
    )


class BatchRun:
    """Resumable run that loads feeds through the zone, star schema and catalog into the warehouse.

    Each stage overwrites its output and is checkpointed on completion. Restarting with the same
    run ID therefore skips completed stages and reruns an interrupted one. All pending feeds are
    written in a single pass, skipping months superseded by a later feed.
    """

    def __init__(
        self,
        mart: Mart,
        feeds: Mapping[str, DataFrame] | Mapping[str, Feed],
        run_id: str | None = None,
        number_mode: str = "strip",
    ) -> None:
        """``feeds`` maps names to raw DataFrames or landing folder feeds, ordered oldest first."""
        self.mart = mart
        self.run_id = run_id or generate_unique_name("run")
        self._journal = Journal(mart.spark, mart.folder(f"runs/{self.run_id}"))
        self._number_mode = number_mode
        self._feeds = {f"zone/{name}": feed for name, feed in feeds.items()}
        for name, feed in feeds.items():
            require_columns(
                map(normalize_name, feed.columns), REQUIRED_FEED_COLUMNS, name
            )
        self._later_stages: dict[str, Callable[[], object]] = {
            "star": partial(rebuild_star, mart),
            "catalog": partial(mart.curated.register_as_declared, mart.database),
            "dimensions": partial(self._load, mart.warehouse.load_dimensions),
            "fact": partial(self._load, mart.warehouse.load_fact),
        }
        self._stages = [*self._feeds, *self._later_stages]

    @property
    def pending(self) -> list[str]:
        """The first incomplete stage and all later stages. Empty once the run has succeeded."""
        return list(
            dropwhile(lambda stage: self._marker(stage) in self._journal, self._stages)
        )

    def steps(self) -> Iterator[str]:
        """Run the pending stages, yielding each stage's name as it completes."""
        pending = self.pending
        self._write_zone(
            [self._feeds[stage] for stage in pending if stage in self._feeds]
        )
        for stage in pending:
            if stage in self._later_stages:
                self._later_stages[stage]()
            self._journal.record(self._marker(stage))
            log.info("%s finished stage %s", self.run_id, stage)
            yield stage

    def finish(self) -> list[str]:
        """Run all pending stages and return their names."""
        return list(self.steps())

    def _marker(self, stage: str) -> str:
        """Return a completion marker that hashes upstream stages, so a new feed invalidates it."""
        upstream_stages = "\n".join(takewhile(lambda name: name != stage, self._stages))
        return f"{stage}.{hashlib.sha256(upstream_stages.encode()).hexdigest()[:16]}"

    def _write_zone(self, feeds: list[DataFrame] | list[Feed]) -> None:
        if len(feeds) == 1:
            clean(
                _union_labelled_feeds(feeds).drop(FEED_LABEL),
                self.mart.zone,
                self._number_mode,
            )
        elif feeds:
            clean_backlog(
                _union_labelled_feeds(feeds), self.mart.zone, self._number_mode
            )

    def _load(self, load_tables: Callable[[Star], None]) -> None:
        star = self.mart.curated.read()
        self.mart.warehouse.prepare(star)
        load_tables(star)


def csv_to_warehouse(
    mart: Mart,
    location: str,
    run_id: str | None = None,
    number_mode: str = "strip",
    one_feed: bool = False,
    **options,
) -> list[Feed]:
    """Run the full batch pipeline on a CSV feed or landing folder and return the rejected feeds.

    Each folder entry is a separate feed, unless ``one_feed`` marks them as parts of a single feed.
    All headers are validated before anything is written, and rejected feeds have no effect.
    """
    feeds = find_feeds(mart.spark, location, one_feed, **options)
    accepted = {feed.name: feed for feed in accept(feeds)}
    BatchRun(mart, accepted, run_id, number_mode).finish()
    return [feed for feed in feeds if feed.name not in accepted]
