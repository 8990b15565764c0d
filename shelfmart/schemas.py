"""Schemas, keys and string column widths for each layer of the data mart."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfmart.errors import SchemaError

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def build_string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, TEXT) for name in column_names])


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(**column_types)])


def require_columns(
    available: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a single ``SchemaError`` listing all missing required columns, if there are any."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise SchemaError(f"{dataset_name} lacks columns: {', '.join(missing)}")


NAME_COLUMN = "product_name"
PRICE_COLUMN = "current_discounted_price"
MONTH_COLUMNS = ("crawl_year", "crawl_month")

# Normalized column names of a complete feed.
NUMBER_COLUMNS = (PRICE_COLUMN, "listed_price", "rating", "number_of_reviews")
URL_COLUMNS = ("product_url", "image_url")
FEED_COLUMNS = (
    NAME_COLUMN,
    "category",
    *NUMBER_COLUMNS,
    "collected_at",
    "about_product",
    *URL_COLUMNS,
)

# Feed columns required to build the star schema.
REQUIRED_FEED_COLUMNS = tuple(
    sorted((NAME_COLUMN, "category", *NUMBER_COLUMNS, "collected_at"))
)

ZONE_SCHEMA = build_schema(
    product_name=TEXT,
    category=TEXT,
    current_discounted_price=DOUBLE,
    listed_price=DOUBLE,
    rating=DOUBLE,
    number_of_reviews=DOUBLE,
    collected_at=TIMESTAMP,
    about_product=TEXT,
    discount_amount=DOUBLE,
    discount_flag=INT,
    rating_bucket=TEXT,
    about_product_length=INT,
    crawl_year=INT,
    crawl_month=INT,
)

DERIVED_COLUMNS = tuple(name for name in ZONE_SCHEMA.names if name not in FEED_COLUMNS)


@dataclass(frozen=True)
class StarTable:
    """Definition of a star schema table. Column widths are in UTF-8 bytes."""

    name: str
    columns: tuple[str, ...]
    primary_key: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    parents: tuple[StarTable, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType([ZONE_SCHEMA[name] for name in self.columns])


DIM_PRODUCT = StarTable(
    "dim_product",
    columns=(NAME_COLUMN, "category"),
    primary_key=(NAME_COLUMN,),
    widths={NAME_COLUMN: 255, "category": 255},
)
DIM_DATE = StarTable("dim_date", columns=MONTH_COLUMNS, primary_key=MONTH_COLUMNS)
FACT_SALES = StarTable(
    "fact_sales",
    columns=(
        NAME_COLUMN,
        *NUMBER_COLUMNS,
        "discount_amount",
        "discount_flag",
        "rating_bucket",
        *MONTH_COLUMNS,
    ),
    widths={NAME_COLUMN: 255, "rating_bucket": 50},
    parents=(DIM_PRODUCT, DIM_DATE),
)

DIMENSIONS = (DIM_PRODUCT, DIM_DATE)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
STAR_COLUMNS = tuple(dict.fromkeys(DIM_PRODUCT.columns + FACT_SALES.columns))
