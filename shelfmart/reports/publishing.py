"""Publish the standard reports for dashboards, one directory per report."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.joins import union_all
from shelfmart.operators.star import Star
from shelfmart.reports import standard
from shelfmart.session import map_concurrently
from shelfmart.sources.parquet import overwrite_and_read

Report = Callable[[Star], DataFrame]


def _wrap_fact_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda star: report(star.fact_sales)


def _wrap_fact_product_report(
    report: Callable[[DataFrame, DataFrame], DataFrame],
) -> Report:
    return lambda star: report(star.fact_sales, star.dim_product)


REPORTS: dict[str, Report] = {
    "most_reviewed": _wrap_fact_report(standard.most_reviewed),
    "best_sellers_by_category": _wrap_fact_product_report(
        standard.best_sellers_by_category
    ),
    "rating_distribution": _wrap_fact_report(standard.rating_distribution),
    "price_by_rating": _wrap_fact_report(standard.price_by_rating),
    "discount_effectiveness": _wrap_fact_report(standard.discount_effectiveness),
    "sponsored_vs_organic": _wrap_fact_product_report(standard.sponsored_vs_organic),
    "price_extremes": _wrap_fact_report(standard.price_extremes),
    "duplicate_listings": _wrap_fact_report(standard.duplicate_listings),
    "average_discount_pct": _wrap_fact_report(standard.average_discount_pct),
    "monthly_snapshot": _wrap_fact_report(standard.monthly_snapshot),
}


def publish_reports(
    star: Star, output_dir: str, names: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the named reports (all by default) and return the ``row_count`` written for each.

    All reports share the file listing captured when ``star`` was read, so they see a consistent
    snapshot. If the tables are reloaded concurrently, they fail rather than mix two versions.
    """
    if unknown := sorted(set(names) - set(REPORTS)):
        raise ValueError(f"unknown reports: {', '.join(unknown)}")

    def publish(name: str) -> DataFrame:
        report_df = overwrite_and_read(REPORTS[name](star), f"{output_dir}/{name}")
        return report_df.select(
            F.lit(name).alias("report_name"), F.count("*").alias("row_count")
        )

    spark = star.fact_sales.sparkSession
    return union_all(map_concurrently(spark, publish, dict.fromkeys(names or REPORTS)))
