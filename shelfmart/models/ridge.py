"""Ridge regression on sparse binary features, with the weights stored in a DataFrame.

The most frequent features co-occur the most, which would slow convergence and skew the joins. There
are few of them, so they are solved directly against the residuals of the other features. The
remaining rare features are solved by conjugate gradient, at a few joins and aggregations per
iteration.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.schemas import INT, build_schema
from shelfmart.session import create_small_df
from shelfmart.workspace import cached, materialize

log = logging.getLogger(__name__)

# Added to every row. The intercept is the first common feature and is not regularised.
_INTERCEPT_FEATURE = -1

_FEATURES_PER_TASK = 2_000_000
_MIN_FEATURES_PER_TASK = 500_000


@dataclass(frozen=True)
class _DesignMatrix:
    """A sparse design matrix split into ``common`` and ``rare`` features.

    ``rows`` holds each row's features, and ``links`` maps rare features back to row ids. Each has
    ``tasks`` partitions, by id and by feature respectively, so no iteration has to reshuffle them.
    """

    rows: DataFrame
    links: DataFrame
    tasks: int

    def where(self, condition: Column) -> _DesignMatrix:
        return _DesignMatrix(
            self.rows.where(condition), self.links.where(condition), self.tasks
        )

    def with_rare_sum(self, features_df: DataFrame, value_col: str) -> DataFrame:
        """Return the rows with ``rare_sum``, the sum of ``value_col`` over their rare features."""
        sums = (
            self.links.join(
                features_df.select("feature", value_col).hint("merge"), "feature"
            )
            .repartition(self.tasks, "id")
            .groupBy("id")
            .agg(F.sum(value_col).alias("rare_sum"))
        )
        return self.rows.join(sums.hint("merge"), "id", "left").fillna(
            {"rare_sum": 0.0}
        )


def _split_features(
    df: DataFrame, common_ids: list[int], num_partitions: int
) -> DataFrame:
    """Split each row's features into ``common`` (as indices into ``common_ids``) and ``rare``."""
    index_df = create_small_df(
        df.sparkSession, enumerate(common_ids), build_schema(place=INT, feature=INT)
    )
    return (
        df.repartition(num_partitions, "id")
        .select(
            "id",
            "label",
            F.explode(F.array_append("features", _INTERCEPT_FEATURE)).alias("feature"),
        )
        .join(F.broadcast(index_df), "feature", "left")
        .groupBy("id", "label")
        .agg(
            F.sort_array(F.collect_list("place")).alias("common"),
            F.collect_list(F.when(F.isnull("place"), F.col("feature"))).alias("rare"),
        )
        .sortWithinPartitions("id")
    )


def _invert_common_gram_matrix(df: DataFrame, size: int, penalty: float) -> np.ndarray:
    """Invert the common features' regularised Gram matrix, built from co-occurrence counts."""
    pairs = (
        df.select("common", F.posexplode("common").alias("place", "a"))
        .select("a", F.explode(F.slice("common", 1, F.col("place") + 1)).alias("b"))
        .groupBy("a", "b")
        .count()
    )
    a, b, counts = (column.to_numpy() for column in pairs.toArrow().columns)
    gram = np.zeros((size, size))
    gram[a, b] = gram[b, a] = counts
    return np.linalg.inv(gram + np.diag([0.0] + [penalty] * (size - 1)))


def _predict_from_common_features(
    df: DataFrame, target: Column, gram_inverse: np.ndarray
) -> Column:
    """Regress ``target`` on the common features only and return the prediction expression."""
    entries = df.select(F.explode("common").alias("place"), target.alias("target"))
    sums = dict(entries.groupBy("place").sum("target").collect())
    coefficients = gram_inverse @ [sums[i] for i in range(len(gram_inverse))]
    # Pass the weights to Spark as a single string literal instead of one literal per value.
    weights = F.split(F.lit(",".join(map(repr, coefficients.tolist()))), ",").cast(
        "array<double>"
    )
    return F.aggregate("common", F.lit(0.0), lambda acc, i: acc + weights[i])


def _sum_residuals_by_rare_feature(
    df: DataFrame, target: Column, gram_inverse: np.ndarray
) -> DataFrame:
    """Count ``rows`` and sum the common-feature fit's residuals (``left``) per rare feature."""
    return (
        df.withColumn(
            "left", target - _predict_from_common_features(df, target, gram_inverse)
        )
        .select(F.explode("rare").alias("feature"), "left")
        .groupBy("feature")
        .agg(F.count("*").alias("rows"), F.sum("left").alias("left"))
    )


def _sum_column(df: DataFrame, value: Column) -> float:
    return df.agg(F.sum(value)).first()[0] or 0.0


def _solve_rare_weights(
    design: _DesignMatrix,
    gram_inverse: np.ndarray,
    penalty: float,
    max_error: float,
    max_steps: int,
) -> DataFrame:
    """Solve for the ``weight`` of each rare ``feature`` by preconditioned conjugate gradient."""
    weight, residual, direction = map(F.col, ("weight", "residual", "direction"))
    preconditioned = residual / (F.col("rows") + penalty)
    matvec = F.col("left") + penalty * direction
    state = (
        materialize(
            _sum_residuals_by_rare_feature(design.rows, F.col("label"), gram_inverse)
        )
        .withColumnRenamed("left", "residual")
        .withColumns({"weight": F.lit(0.0), "direction": preconditioned})
    )
    error = _sum_column(state, residual * preconditioned)
    for _ in range(max_steps):
        if error <= max_error:
            break
        matvec_df = _sum_residuals_by_rare_feature(
            design.with_rare_sum(state, "direction"), F.col("rare_sum"), gram_inverse
        )
        state = materialize(state.join(matvec_df.drop("rows").hint("merge"), "feature"))
        step_size = error / _sum_column(state, direction * matvec)
        updates = {
            "weight": weight + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("left")
        prev_error = error
        error = _sum_column(state, residual * preconditioned)
        state = state.withColumn(
            "direction", preconditioned + error / prev_error * direction
        )
    if error > max_error:
        log.warning("the regression had not settled after %d steps", max_steps)
    return state


def predict_unlabelled(
    df: DataFrame,
    penalty: float,
    common_features: int = 1024,
    tolerance: float = 1e-5,
    max_steps: int = 100,
) -> DataFrame:
    """Train on the labelled rows and return the rows with a null ``label`` plus a ``prediction``.

    Args:
        df: Materialized rows, some of them labelled, each with a unique ``id`` and a ``features``
            array of distinct non-negative integers.
        penalty: L2 penalty on the sum of squared weights, relative to the sum of squared errors.
        common_features: Number of most frequent features to solve directly. Affects the iteration
            count, not the solution.
        tolerance: Convergence threshold on the improvement in fit, as a fraction of the labels'
            total sum of squares.
    """
    label = F.col("label")
    rare_sum = F.col("rare_sum")
    stats = df.agg(F.var_pop(label) * F.count(label), F.sum(F.size("features") + 1))
    total_sum_squares, num_entries = stats.first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(cores, math.ceil(num_entries / _MIN_FEATURES_PER_TASK))
    num_partitions = max(min_partitions, math.ceil(num_entries / _FEATURES_PER_TASK))
    train_features = df.where(label.isNotNull()).select(
        F.explode("features").alias("feature")
    )
    feature_counts = (
        train_features.groupBy("feature").count().orderBy(F.desc("count"), "feature")
    )
    common_ids = [
        _INTERCEPT_FEATURE,
        *(row.feature for row in feature_counts.take(common_features)),
    ]

    with cached(_split_features(df, common_ids, num_partitions)) as rows_by_id:
        pairs = rows_by_id.select("id", label, F.explode("rare").alias("feature"))
        with cached(
            pairs.repartition(num_partitions, "feature").sortWithinPartitions("feature")
        ) as links:
            design = _DesignMatrix(rows_by_id, links, num_partitions)
            labelled = design.where(label.isNotNull())
            unlabelled = design.where(label.isNull())
            gram_inverse = _invert_common_gram_matrix(
                labelled.rows, len(common_ids), penalty
            )
            weights = _solve_rare_weights(
                labelled,
                gram_inverse,
                penalty,
                tolerance * total_sum_squares,
                max_steps,
            )
            common_sum = _predict_from_common_features(
                labelled.with_rare_sum(weights, "weight"),
                label - rare_sum,
                gram_inverse,
            )
            prediction = (rare_sum + common_sum).alias("prediction")
            predictions_df = materialize(
                unlabelled.with_rare_sum(weights, "weight").select("id", prediction)
            )
    return df.where(label.isNull()).join(predictions_df.hint("merge"), "id")
