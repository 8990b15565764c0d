"""Entry points that run the matching jobs on an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.matching import identity, names
from shelfmart.sources.tables import read_fact, read_table


def respelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case, spacing or punctuation."""
    return names.respelled_listings(read_fact(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names that differ by at most a badge, a colour or a few words."""
    return names.find_similar_product_names(read_table(spark, data_dir, "dim_product"))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names into families by shared product and image URLs."""
    return identity.cluster_product_families(
        read_table(spark, data_dir, "raw_listings")
    )


def resolve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name to its product's master record."""
    return identity.resolve_products(read_table(spark, data_dir, "raw_listings"))
