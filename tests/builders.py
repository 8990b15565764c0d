"""Builders for small test inputs. All products, URLs and notifications are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmart.schemas import FACT_SALES, FEED_COLUMNS, ZONE_SCHEMA, build_string_schema
from shelfmart.sources.tables import SCHEMAS, SUFFIX

HEADERS = (
    " Product Name ",
    "Category",
    "Current/Discounted Price",
    "Listed Price",
    "Rating",
    "Number of Reviews",
    "Collected At",
    "About Product",
    "Product URL",
    "Image URL",
)

LAMP = "Lamp Best Seller"
CABLE = "SPONSORED Cable"

# A feed small enough to compute expected results by hand. The second row duplicates the first.
SHOP_CSV = """\
Lamp Best Seller,Home,$80.00,$100.00,4.5,"1,200",2025-08-21 10:00:00,bright,u1,i
  Lamp Best Seller ,Home,$80.00,$100.00,4.5,"1,200",2025-08-21 10:00:00,bright,u1,i
Lamp Best Seller,Home,$80.00,$100.00,4.5,"1,200",2025-08-21 10:00:00,bright,u2,i
Lamp Best Seller,Office,$100.00,$100.00,3.5,300,2025-09-01 00:00:00,bright,u3,i
SPONSORED Cable,Tech,$12.00,$10.00,2.5,50,2025-09-02 08:00:00,usb,u4,i
Desk,Office,"$1,500.00","$2,000.00",4.4 out of 5 stars,10,2025-08-31 23:59:59,  ,u5,i
Mug,Home,$5.00,no list price,n/a,,not a date,café,u6,i
  ,Home,see options,$0.00,2.4,7,2025-09-03 12:00:00,x,u7,i
"""
SHOP_ROWS = [
    tuple(value or None for value in row) for row in csv.reader(io.StringIO(SHOP_CSV))
]
CABLE_ROW, DESK_ROW, MUG_ROW = SHOP_ROWS[4:7]

Rows = Iterable[Sequence | Mapping]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def feed(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, rows, build_string_schema(FEED_COLUMNS))


def make_listing(
    name: str | None, price: float | None = 1.0, at: str | None = None, **overrides
) -> dict:
    """Build a cleaned listing row, deriving its crawl year and month from the timestamp ``at``."""
    row = {"product_name": name, "current_discounted_price": price}
    if at:
        row |= {
            "collected_at": parse_utc(at),
            "crawl_year": parse_utc(at).year,
            "crawl_month": parse_utc(at).month,
        }
    return row | {"discount_flag": 0, "rating_bucket": "Poor"} | overrides


def listings(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, rows, ZONE_SCHEMA)


def make_fact_sales_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, rows, FACT_SALES.schema)


def to_csv_line(values: Sequence[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def write_csv(
    path: Path, rows: Iterable[Sequence], header: Sequence[str] = HEADERS
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(to_csv_line(row) + "\n" for row in (header, *rows)), encoding="utf-8"
    )
    return str(path)


def write_parquet(path: Path, rows: Rows, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_archive(folder: Path, **tables: Rows) -> str:
    """Write an archive directory and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / (name + SUFFIX), tables.get(name, ()), schema)
    return str(folder)


def list_parquet_files(folder: str | Path) -> set[str]:
    """Return relative paths of the Parquet files under ``folder``. Each write uses new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}
