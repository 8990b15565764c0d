"""Naive Bayes category prediction from product names.

The model is a table of word counts that is joined to the names, so neither the vocabulary nor the
set of categories has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import has_product_name
from shelfmart.functions.text import words
from shelfmart.models.holdout import is_held_out
from shelfmart.operators.joins import join_groups
from shelfmart.schemas import NAME_COLUMN
from shelfmart.workspace import materialize_as_parquet

# Added to every name to count examples for the class prior. Empty so no real word collides with it.
_PRIOR_TOKEN = ""


def _tokenize_names(names: DataFrame) -> DataFrame:
    return names.withColumn(
        "word", F.explode(F.array_append(words(NAME_COLUMN), _PRIOR_TOKEN))
    )


def _train_naive_bayes(train_df: DataFrame, smoothing: float) -> DataFrame:
    """Return one row per word, with its ``evidence`` for each category it occurs in.

    A known word's log-likelihood is split into a normalization term (``cost``) that depends only
    on the category, and a ``gain`` that applies if the word occurs in that category.
    """
    counts = materialize_as_parquet(
        _tokenize_names(train_df).groupBy("word", "category").count(), "word_counts"
    )
    count = F.col("count")
    vocab_size = counts.select("word").distinct().count()
    log_normalizer = F.log(F.sum(count) / smoothing + vocab_size)
    normalizers = counts.groupBy("category").agg(log_normalizer.alias("cost"))
    gain = F.when(F.col("word") == _PRIOR_TOKEN, F.log(count)).otherwise(
        F.log1p(count / smoothing)
    )
    # Decimal sums are exact, so ties and predictions do not depend on row order.
    evidence = F.struct("category", "cost", gain.cast("decimal(8,5)").alias("gain"))
    weights = join_groups(counts, normalizers, ["category"])
    return weights.groupBy("word").agg(F.collect_list(evidence).alias("evidence"))


def _classify_names(names: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the most likely category for each name, ignoring out-of-vocabulary words."""
    n_known_words = F.count("*").over(Window.partitionBy(NAME_COLUMN)) - 1
    neg_log_likelihood = F.col("known_words") * F.col("cost") - F.sum("gain")
    return (
        join_groups(_tokenize_names(names), model, ["word"])
        .withColumn("known_words", n_known_words)
        .select(NAME_COLUMN, "known_words", F.inline("evidence"))
        .groupBy(NAME_COLUMN, "known_words", "category", "cost")
        .agg(neg_log_likelihood.alias("surprise"))
        .groupBy(NAME_COLUMN)
        .agg(
            F.min(F.struct("surprise", "category"))["category"].alias(
                "predicted_category"
            )
        )
    )


def predict_category(dim_product: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Predict a category for each unlabelled (``missing``) name and each ``held_out`` name."""
    products = dim_product.where(has_product_name())
    train_df = products.where(F.col("category").isNotNull() & ~is_held_out()).distinct()
    role = F.when(F.count("category") == 0, "missing").when(is_held_out(), "held_out")
    inference_df = products.groupBy(NAME_COLUMN).agg(role.alias("row_role")).dropna()
    return inference_df.join(
        _classify_names(inference_df, _train_naive_bayes(train_df, smoothing)),
        NAME_COLUMN,
        "left",
    )
