"""Tests comparing the distributed operators with pure-Python reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfmart import workspace
from shelfmart.operators.components import connected_components
from shelfmart.operators.frequent import find_frequent_values
from shelfmart.operators.order_statistics import (
    median_by,
    median_from_ranks,
    find_record_lows,
    rank_values,
)
from shelfmart.operators.sampling import stratified_sample
from shelfmart.operators.set_similarity import find_similar_pairs
from tests.builders import make_df
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def groups() -> dict[int | None, list[float]]:
    """Generate groups of varying size with ties, mixed signs, extremes and same-bucket values."""
    rng = random.Random(2)
    samplers = [
        lambda: rng.choice([-1e300, -2.5, -1e-9, 0.0, 1e-300, 2.5, 1e300]),
        lambda: 100 + rng.randrange(9) / 1000,
        lambda: rng.gauss(0, 0.01),
        lambda: float(rng.randrange(4)),
    ]
    values_by_key = {
        key: [samplers[key % 4]() for _ in range(1 + key // 4)] for key in range(60)
    }
    return values_by_key | {None: [rng.choice(samplers)() for _ in range(500)]}


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [(key, value) for key, group in groups.items() for value in (*group, None)]
    return make_df(spark, [*rows, (99, None)], "key INT, value DOUBLE")


def test_ranks(values, groups):
    expected = [
        (
            key,
            value,
            group.count(value),
            sum(other < value for other in group),
            len(group),
        )
        for key, group in groups.items()
        for value in set(group)
    ]
    assert_rows_equal(rank_values(values, ["key"], "value"), expected)


def test_medians_from_ranks(values, groups):
    medians_df = (
        rank_values(values, ["key"], "value")
        .groupBy("key")
        .agg(median_from_ranks("value"))
    )
    assert dict(medians_df.collect()) == {
        k: statistics.median(g) for k, g in groups.items()
    }


@pytest.mark.parametrize("broadcast_limit", ["0", "1m"])
def test_medians_in_two_passes(values, groups, configure, broadcast_limit):
    configure({workspace.BROADCAST_LIMIT_SETTING: broadcast_limit})
    expected = {
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    }
    assert Counter(
        map(tuple, median_by(values, ["key"], "value").collect())
    ) == Counter(expected)


def test_record_lows(spark, groups):
    rng = random.Random(3)
    rows = [
        (key, ts, rng.randrange(50))
        for key, group in groups.items()
        for ts in set(group)
    ]
    expected = [
        (key, ts, value)
        for key, ts, value in rows
        if all(
            other_value > value
            for k, other_ts, other_value in rows
            if k == key and other_ts < ts
        )
    ]
    series_df = make_df(spark, rows, "key INT, at DOUBLE, value INT")
    assert_rows_equal(find_record_lows(series_df, ["key"], "at", "value"), expected)


def test_frequent_values_are_exact_at_the_threshold(spark):
    names = ["hot"] * 330 + ["edge"] * 20 + ["near"] * 19 + [str(n) for n in range(631)]
    df = make_df(spark, [(name,) for name in (*names, *[None] * 500)], "name STRING")
    assert_rows_equal(
        find_frequent_values(df, "name", 0.02), [("hot", 330), ("edge", 20)]
    )


@pytest.mark.parametrize("rows_per_batch", ["1", "10000"])
def test_connected_components_with_long_chain_hub_and_isolated_nodes(
    spark, configure, rows_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    chain = [f"chain{n}" for n in random.Random(4).sample(range(1500), 1500)]
    hub = ["", "hub\x00a", "hub\x00b", *(f"hub{n}" for n in range(700))]
    node_links = [(name, link) for n, name in enumerate(chain) for link in (n, n + 1)]
    node_links += [(name, -1) for name in hub] + [
        ("x", None),
        ("y", None),
        ("z", -2),
        ("z", -2),
    ]

    nodes_by_component = defaultdict(list)
    links_df = make_df(spark, node_links, "name STRING, link INT")
    for name, component in connected_components(links_df, "name", ["link"]).collect():
        nodes_by_component[component].append(name)
    expected = [chain, hub, ["x"], ["y"], ["z"]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(120)]
    token_sets = {"empty": [], "also empty": []}
    for size in [*range(1, 34), 45, 49, 50, 60, 80]:
        base_tokens = rng.sample(vocabulary[: size + 25], size)
        for variant in range(7):
            sampled_tokens = rng.sample(
                base_tokens, size - rng.randrange(size // 4 + 1)
            )
            extra_tokens = rng.choices(
                [*vocabulary[:4], f"only{size}_{variant}"], k=rng.randrange(3)
            )
            token_sets[f"{size}_{variant}"] = list(
                dict.fromkeys(sampled_tokens + extra_tokens)
            )

    expected = []
    for a, b in combinations(sorted(token_sets), 2):
        intersection_size = len({*token_sets[a]} & {*token_sets[b]})
        union_size = len({*token_sets[a], *token_sets[b]})
        if intersection_size and Fraction(intersection_size, union_size) >= Fraction(
            threshold
        ):
            expected.append((a, b, intersection_size / union_size))
    df = make_df(spark, token_sets.items(), "name STRING, tokens ARRAY<STRING>")
    assert_rows_equal(
        find_similar_pairs(df, "name", F.col("tokens"), float(threshold)), expected
    )


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    row_counts = {
        ("hot", 0): 12,
        ("pair", 0): 2,
        ("single", 0): 1,
        ("triple", 1): 3,
        (None, 1): 2,
    }
    num_strata, sample_size = 2000, 3
    rows = [
        (s, *row)
        for s in range(num_strata)
        for row, n in row_counts.items()
        for _ in range(n)
    ]
    population_df = make_df(spark, rows, "stratum INT, name STRING, flag INT")
    sample = stratified_sample(
        population_df, ["stratum"], "flag", sample_size, seed=1
    ).collect()

    assert Counter(row.stratum for row in sample) == dict.fromkeys(
        range(num_strata), sample_size
    )
    sampled_counts = Counter((row.name, row.flag) for row in sample)
    for row, n in row_counts.items():
        expected = num_strata * sample_size * n / sum(row_counts.values())
        assert abs(sampled_counts[row] - expected) < 4 * expected**0.5
