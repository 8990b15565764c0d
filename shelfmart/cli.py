"""The command line: one command for each job of the mart."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmart.errors import SchemaError, ShelfmartError
from shelfmart.functions.numbers import NUMBER_PARSERS
from shelfmart.plans import batch, guarded_clean, guarded_load, incremental
from shelfmart.plans.mart import Mart
from shelfmart.quality import constraints, reconciliation
from shelfmart.reports.publishing import REPORTS, publish_reports
from shelfmart.session import build_session
from shelfmart.sources.feeds import Feed
from shelfmart.sources.files import stream_reader
from shelfmart.sources.jdbc import URL_SETTING, ExternalWarehouse
from shelfmart.sources.parquet import overwrite_and_read
from shelfmart.sources.tables import SCHEMAS
from shelfmart.sources.zone import read_zone
from shelfmart.streaming import notifications, raw_listings, sightings
from shelfmart.streaming.deliveries import DeliveryStream
from shelfmart.streaming.follow_ups import UP_TO
from shelfmart.streaming.sinks import EVERY_TEN_MINUTES

log = logging.getLogger(__name__)

# Exit statuses. The last means that the command ran to its end but met faulty data.
SUCCESS, FAILURE, FAULTS_FOUND = 0, 1, 3

QUERY_PACKAGES = (
    "plans",
    "streaming",
    "reports",
    "quality",
    "analytics",
    "matching",
    "models",
    "sources",
    "operators",
)

# Each live table's class and the kind of rows that it consumes.
LIVE_TABLES = {
    "monthly_snapshot": (sightings.MonthlySnapshot, "transformed_listings"),
    "latest_prices": (sightings.LatestPrices, "transformed_listings"),
    "price_drop_alerts": (sightings.PriceDropAlerts, "transformed_listings"),
    "crawl_sessions": (sightings.CrawlSessions, "transformed_listings"),
    "listing_archive": (raw_listings.ListingArchive, "raw_listings"),
    "unknown_products": (raw_listings.UnknownProducts, "raw_listings"),
    "rebuild_triggers": (notifications.RebuildTriggers, "storage_notifications"),
}

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], int | None]


def find_queries() -> dict[str, Query]:
    """The public functions of all ``queries`` modules, by name."""
    modules = [
        importlib.import_module(f"shelfmart.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_mart(spark: SparkSession, args: argparse.Namespace) -> Mart:
    return Mart(spark, args.root, args.database, args.buckets)


def _open_feed(spark: SparkSession, args: argparse.Namespace, *needed: str) -> Feed:
    feed = Feed.open(spark, args.feed, **dict(args.csv_option))
    if problems := feed.problems(needed):
        raise SchemaError(f"{args.feed}: {'; '.join(problems)}")
    return feed


def _clean(spark: SparkSession, args: argparse.Namespace) -> int:
    """Clean a CSV feed into the zone, replacing the months it contains."""
    needed = () if args.allow_undated else ("collected_at",)
    mart = _create_mart(spark, args)
    feed = _open_feed(spark, args, *needed)
    if args.min_share is None:
        batch.clean(feed.read(), mart.zone, args.numbers)
        return SUCCESS
    months = guarded_clean.clean_with_row_count_guard(
        mart, feed.name, feed.read(), args.min_share, args.numbers
    )
    months.show()
    return SUCCESS if months.where("held").isEmpty() else FAULTS_FOUND


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the curated star from the whole zone."""
    batch.split(_create_mart(spark, args), args.input_folder, args.fact_by_month)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the warehouse from the curated star."""
    mart = _create_mart(spark, args)
    if not (args.quarantine or args.external):
        batch.load(mart)
        return
    warehouse = (
        ExternalWarehouse.from_settings(spark) if args.external else mart.warehouse
    )
    star = mart.curated.read_as_found()
    guarded_load.load_with_quarantine(
        star, warehouse, mart.quarantine, args.external
    ).show()


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Carry CSV feeds through zone and star into the warehouse."""
    mart = _create_mart(spark, args)
    options = dict(args.csv_option)
    refused = batch.csv_to_warehouse(
        mart, args.location, args.run_id, args.numbers, args.one_feed, **options
    )
    return FAULTS_FOUND if refused else SUCCESS


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a CSV feed to zone and star, rewriting only the months it contains."""
    feed = _open_feed(spark, args).read()
    changes = incremental.refresh_changed_months(
        _create_mart(spark, args), feed, args.numbers
    )
    changes.groupBy("table_name", "change_type").sum("row_count").show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process deliveries as they land in the root's folder named raw."""
    stream = DeliveryStream(
        _create_mart(spark, args),
        UP_TO[args.up_to],
        options=dict(args.csv_option),
        number_mode=args.numbers,
    )
    stream.start(None if args.once else args.every).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table under the root current from a folder to which Parquet files are added."""
    mart, (kind, source) = _create_mart(spark, args), LIVE_TABLES[args.table]
    rows = stream_reader(spark, SCHEMAS[source], kind.takes_any_batches).parquet(
        args.folder
    )
    table = kind.in_mart(mart, f"live/{args.table}")
    table.start(rows, None if args.once else args.every).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a live table as it is now, or store a copy of it."""
    kind, _ = LIVE_TABLES[args.table]
    _write_or_show(
        kind.in_mart(_create_mart(spark, args), f"live/{args.table}").read(),
        args.output,
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the curated star against its declarations and the zone, and store the findings."""
    mart = _create_mart(spark, args)
    star = mart.curated.read_as_found()
    months = reconciliation.reconcile(read_zone(spark, mart.zone), star.fact_sales)
    audits = {
        "broken_keys": constraints.broken_keys(star),
        "orphaned_facts": constraints.orphaned_facts(star),
        "overwide_text": constraints.overwide_text(star),
        "months_out_of_step": months.where("NOT in_step"),
    }
    folder = mart.folder("audits")
    found = {
        name: overwrite_and_read(rows, f"{folder}/{name}").count()
        for name, rows in audits.items()
    }
    print(*(f"{name}: {count}" for name, count in found.items()), sep="\n")
    return FAULTS_FOUND if any(found.values()) else SUCCESS


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the standard reports of the warehouse for dashboards."""
    mart = _create_mart(spark, args)
    mart.warehouse.create_tables()
    publish_reports(mart.warehouse.read(), mart.folder("reports"), args.name).show(
        truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job, audit or analysis on an archive folder of Parquet tables."""
    _write_or_show(find_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    """The options of all commands that work on a mart, read CSV, or run a stream."""
    mart, csv, timing = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    mart.add_argument("--root", required=True, help="the mart's storage root")
    mart.add_argument(
        "--database", default=Mart.database_name, help="its catalog database"
    )
    mart.add_argument(
        "--buckets", type=int, default=0, help="cluster a new warehouse fact by product"
    )
    csv.add_argument(
        "--numbers", choices=NUMBER_PARSERS, default="strip", help="how to read them"
    )
    csv.add_argument(
        "--csv-option",
        type=_key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option for Spark's CSV reader; may be repeated",
    )
    timing.add_argument(
        "--every", default=EVERY_TEN_MINUTES, help="how often to look for input"
    )
    timing.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    return [mart, csv, timing]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfmart", description="A data mart for shop listings."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    mart, csv, timing = _build_parent_parsers()

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_")
        summary = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    clean = add(_clean, mart, csv)
    clean.add_argument("feed", help="a CSV file, or a folder of parts")
    clean.add_argument(
        "--allow-undated",
        action="store_true",
        help="let a feed without collection times replace the whole zone",
    )
    clean.add_argument(
        "--min-share",
        type=float,
        help="hold back months that would shrink below this share",
    )

    split = add(_split, mart)
    split.add_argument(
        "--input-folder", help="a folder under the root to read instead of the zone"
    )
    split.add_argument(
        "--fact-by-month", action="store_true", help="partition the fact by month"
    )

    load = add(_load, mart)
    load.add_argument(
        "--quarantine", action="store_true", help="enforce keys and text widths"
    )
    load.add_argument(
        "--external", action="store_true", help=f"load the database at {URL_SETTING}"
    )

    run = add(_run, mart, csv)
    run.add_argument(
        "location", help="one feed, or a folder of feeds named in order of arrival"
    )
    run.add_argument(
        "--one-feed", action="store_true", help="the folder holds parts of one feed"
    )
    run.add_argument("--run-id", help="give a stopped run's id again to resume it")

    add(_refresh, mart, csv).add_argument(
        "feed", help="a CSV file, or a folder of parts"
    )

    stream = add(_stream, mart, csv, timing)
    stream.add_argument(
        "--up-to", choices=UP_TO, default="warehouse", help="the last layer"
    )

    watch = add(_watch, mart, timing)
    watch.add_argument("table", choices=LIVE_TABLES)
    watch.add_argument(
        "folder", help="the input; files may be added to it but not rewritten"
    )

    export = add(_export, mart)
    export.add_argument("table", choices=LIVE_TABLES)
    export.add_argument(
        "--output", help="a new folder for the copy; default: print some rows"
    )

    add(_audit, mart)

    report = add(_report, mart)
    report.add_argument(
        "--name", choices=REPORTS, action="append", default=[], help="default: all"
    )

    queries, query = find_queries(), add(_query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query.add_argument("data_dir", help="the archive folder")
    query.add_argument(
        "--output", help="a new folder for the result; default: print some rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmart").setLevel(logging.INFO)
    try:
        return args.command(build_session(), args) or SUCCESS
    except (ShelfmartError, FileNotFoundError) as error:
        log.error("%s", error)
        return FAILURE
