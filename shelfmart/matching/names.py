"""Fuzzy name matching for near-duplicate listings that the exact-match report misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.evaluation import evaluate_once
from shelfmart.functions.listings import has_product_name
from shelfmart.functions.text import normalize_alphanumeric, words
from shelfmart.operators.set_similarity import find_similar_pairs
from shelfmart.schemas import NAME_COLUMN


def respelled_listings(fact: DataFrame) -> DataFrame:
    """Group names differing only in case, spacing or punctuation and pick the most frequent one."""
    most_frequent_name = F.min(F.struct(-F.col("count"), NAME_COLUMN))[NAME_COLUMN]
    return (
        fact.where(has_product_name())
        .groupBy(NAME_COLUMN)
        .count()
        .withColumn("name_key", evaluate_once(normalize_alphanumeric(NAME_COLUMN)))
        .where(F.col("name_key") != "")
        .groupBy("name_key")
        .agg(
            most_frequent_name.alias("usual_name"),
            F.count("*").alias("spellings"),
            F.sum("count").alias("listings"),
        )
        .where(F.col("spellings") > 1)
    )


def find_similar_product_names(
    products: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return all name pairs whose word sets have a Jaccard similarity of at least ``threshold``."""
    names = products.select(NAME_COLUMN).where(has_product_name()).distinct()
    return find_similar_pairs(names, NAME_COLUMN, words(NAME_COLUMN), threshold)
