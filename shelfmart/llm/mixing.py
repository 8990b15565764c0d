"""Resample sources to target weights using entropy balancing.

Among all per-document sampling rates that meet each source's target word count, choose those with
the lowest relative entropy to sampling every document once. The solution is an exponential tilt,
``min(max_copies, exp(tilt * size))``, where each source's tilt is its Lagrange multiplier in the
convex dual problem. The dual's gradient is the sampled word count minus the target, and its Hessian
is diagonal, so one aggregation computes a Newton step for all sources. See Hainmueller, "Entropy
balancing for causal effects" (2012).

Rates change most for long documents: they are the first to be dropped when a source is downsampled
and the first to be repeated when it is upsampled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.hashing import row_hash, hash_to_unit_interval
from shelfmart.llm.rows import (
    ROW_KEY,
    document_id,
    explode_copies,
    replicate_rows,
    row_key,
    text_or_empty,
    with_prefix_sums,
    word_count,
)
from shelfmart.operators.joins import join_groups
from shelfmart.workspace import (
    SizeStats,
    materialize_with_stats,
    materialize_as_parquet,
)

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
_SOURCES_PER_TASK = 500_000

# Sampling keys follow a logistic distribution, so a block holds at most 0.1% of a source.
_BLOCKS_PER_LOGIT = 256


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name. The key None matches rows with a null source."""
    cases = (F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items())
    return F.coalesce(*cases, F.lit(default))


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weight`` is an expression over ``source`` and ``source_size``, and must be non-negative. The
    mix has ``share`` times the corpus word count, with at most ``max_copies`` of each document.
    """

    weight: Column
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity.

    This is water-filling: sources saturate in order of capacity per unit weight. For each source,
    assuming that all earlier ones are saturated gives a lower bound on the words per unit weight.
    The bound is exact for one of the sources, so the maximum is used.
    """
    capacity = F.col("source_size") * float(config.max_copies)
    weight = F.col("weight")
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    allocated = (
        F.sum(capacity).over(fill_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(fill_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    remaining_budget = (
        config.share * F.sum("source_size").over(global_window) - allocated
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return (
        sources.withColumn("weight", config.weight.cast("double"))
        .fillna({"weight": 0.0})
        .withColumn(
            "level",
            F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight)),
        )
        .select(
            "source", "source_size", F.least(capacity, weight * level).alias("target")
        )
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _newton_step(
    size_counts: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's expected word count, and update its tilt unless it has converged.

    The step uses the log of the word count, which is nearly linear in the tilt. Capped rates can
    make it overshoot, in which case it falls back to bisection between ``low`` and ``high``.
    Converged sources are flagged in ``settled``.
    """
    rate = _sampling_rate(max_copies)
    num_words = F.col("size") * F.col("documents")
    is_uncapped = F.col("tilt") * F.col("size") <= math.log(max_copies)
    source_stats = (
        join_groups(size_counts, sources, ["source"])
        .groupBy("source", "source_size", "target", "tilt", "low", "high")
        .agg(
            F.sum(num_words * rate).alias("expected"),
            F.sum(F.when(is_uncapped, num_words * rate * F.col("size"))).alias(
                "curvature"
            ),
            F.sum(num_words * F.floor(rate)).alias("certain"),
        )
    )
    tilt, low, high, expected, target = map(
        F.col, ("tilt", "low", "high", "expected", "target")
    )
    converged = (F.abs(tilt) == math.inf) | (
        F.abs(expected - target) <= _TOLERANCE * target
    )
    newton = tilt + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, "curvature"
    )
    next_tilt = F.when((low < newton) & (newton < high), newton).otherwise(
        (low + high) / 2
    )
    return source_stats.withColumns(
        {
            "settled": converged,
            "low": F.when(expected < target, tilt).otherwise(low),
            "high": F.when(expected > target, tilt).otherwise(high),
        }
    ).withColumn("tilt", F.when(F.col("settled"), tilt).otherwise(next_tilt))


def _solve_source_tilts(
    size_counts: DataFrame, config: MixConfig
) -> tuple[DataFrame, SizeStats]:
    """Solve for each source's target and tilt. ``certain`` is its word count at floored rates."""
    totals = size_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    initial_tilt = (
        F.when(F.col("target") <= 0, -math.inf)
        .when(F.col("target") >= config.max_copies * F.col("source_size"), math.inf)
        .otherwise(0.0)
    )
    initial_state = {
        "tilt": initial_tilt,
        "low": F.lit(-math.inf),
        "high": F.lit(math.inf),
    }
    sources, stats = materialize_with_stats(
        _allocate_targets(totals, config).withColumns(initial_state)
    )
    for _ in range(_MAX_ITERATIONS):
        updated = _newton_step(size_counts, stats.join_side(sources), config.max_copies)
        updated = updated.coalesce(1 + stats.rows // _SOURCES_PER_TASK)
        sources, unconverged = materialize_with_stats(updated, ~F.col("settled"))
        if not unconverged.rows:
            return sources, stats
    raise ArithmeticError(
        f"{unconverged.rows} sources have not settled after {_MAX_ITERATIONS} steps"
    )


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _round_by_pareto_sampling(rates: DataFrame, seed: int) -> DataFrame:
    """Use Pareto sampling to choose how many of each row's ``repeats`` are ``rounded_up``.

    Each document gets a pseudorandom sampling key that favours rates with a large fractional part.
    Rates are rounded up in key order for as long as that brings the source closer to its target.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = hash_to_unit_interval(row_hash(["doc_id", "text_hash"], seed))
    sample_key = _logit(uniform) - F.zeroifnull(_logit(fraction))
    ranked = with_prefix_sums(
        rates.withColumns(
            {"ticket": sample_key, "block": F.floor(sample_key * _BLOCKS_PER_LOGIT)}
        ),
        ["source", "block"],
        ["ticket", *rates.columns],
        {"ahead": F.when(fraction > 0, F.col("size") * F.col("repeats"))},
    )
    shortfall = F.col("target") - F.col("certain") - F.col("ahead")
    extra_copies = F.when(fraction > 0, F.floor(shortfall / F.col("size") + 0.5))
    return ranked.withColumn(
        "rounded_up", F.least(F.greatest(extra_copies, F.lit(0)), "repeats")
    )


def _plan_distinct_documents(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> tuple[DataFrame, int]:
    """Return one plan row per distinct document, and the maximum duplicate count (``repeats``)."""
    doc_sizes = docs.select(
        document_id(),
        F.col("source").cast("string").alias("source"),
        word_count(text_or_empty()).alias("size"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *extra_cols,
    )
    doc_sizes = doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    doc_sizes = materialize_as_parquet(doc_sizes, "document_sizes")
    aggs = F.sum("repeats").alias("documents"), F.max("repeats").alias("most_repeats")
    size_counts = materialize_as_parquet(
        doc_sizes.groupBy("source", "size").agg(*aggs), "size_counts"
    )
    sources, stats = _solve_source_tilts(size_counts, config)
    sources = sources.select("source", "source_size", "target", "tilt", "certain")
    joined = join_groups(doc_sizes, stats.join_side(sources), ["source"])
    plan = _round_by_pareto_sampling(
        joined.withColumn("rate", _sampling_rate(config.max_copies)), config.seed
    )
    return plan, size_counts.agg(F.max("most_repeats")).first()[0] or 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row's sampling ``rate``, ``copies`` and sampled word count (``taken``).

    ``size`` is the document's word count; ``source_size`` and ``target`` refer to its ``source``.
    ``copies`` is the rate rounded up or down, and each source ends up within about half a document
    of its target. Results are deterministic regardless of partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0 and get no
    copies. Duplicate rows count as separate documents, and other columns are ignored. Texts are
    read once and never shuffled; the solver iterates over one row per source and distinct size.
    """
    plan, max_repeats = _plan_distinct_documents(docs, config)
    copies = F.floor("rate") + (F.col("copy") < F.col("rounded_up")).cast("long")
    return explode_copies(plan, "repeats", max_repeats).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        "rate",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample ``docs`` according to :func:`plan_mix`, preserving all columns."""
    plan, max_repeats = _plan_distinct_documents(docs, config, row_key())
    copies = (F.floor("rate") * F.col("repeats") + F.col("rounded_up")).alias("copies")
    return replicate_rows(
        docs, plan.select(ROW_KEY, copies), max_repeats * config.max_copies
    )
