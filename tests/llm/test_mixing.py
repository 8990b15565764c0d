"""Tests for source mixing by entropy balancing: targets, sampling rates and rounding."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfmart.llm import queries, sql
from shelfmart.llm.mixing import MixConfig, fixed_weights, mix_sources, plan_mix
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)


def reference_redistribute_targets(sizes: list[int], weights: list[int]) -> list[float]:
    capped: set[int] = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [
            3 * s if i in capped else remaining_budget * weights[i] / uncapped_weight
            for i, s in enumerate(sizes)
        ]
        over_cap = {i for i, target in enumerate(targets) if target > 3 * sizes[i]}
        if not over_cap:
            return targets
        capped |= over_cap


def assert_standard_mix(plan_pdf: pd.DataFrame) -> None:
    source_groups = [group for _, group in plan_pdf.groupby("source", dropna=False)]
    sizes = [group["size"].sum() for group in source_groups]
    for group, target in zip(
        source_groups,
        reference_redistribute_targets(sizes, [1 + i % 3 for i in range(len(sizes))]),
    ):
        np.testing.assert_allclose(group.target, target)
        assert (group.rate * group["size"]).sum() == pytest.approx(target, rel=1e-3)
        assert (
            abs(group.taken.sum() - target) <= group["size"].max() / 2 + 1e-3 * target
        )
        unclipped = group[group.rate.between(1e-9, 3, inclusive="neither")]
        tilts = (np.log(unclipped.rate) / unclipped["size"]).values
        np.testing.assert_allclose(tilts, tilts[:1].repeat(len(tilts)), rtol=1e-6)
    assert (
        (plan_pdf.copies - plan_pdf.rate).abs() < 1
    ).all() and plan_pdf.copies.between(0, 3).all()


def test_corpus_mix_meets_source_targets(spark, shop_archive):
    plan_df = queries.source_mix(spark, shop_archive)
    assert_standard_mix(plan_df.toPandas())
    assert_matches_sql(plan_df, sql.SOURCE_SIZES, shop_archive)
    assert "Python" not in get_physical_plan(plan_df)


def test_plan_handles_capped_empty_and_null_sources_regardless_of_partitioning(spark):
    rows = [
        *make_edge_case_rows(),
        (30, None, "empty"),
        *((i, generate_text(40 * i, i), "é") for i in range(31, 50)),
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, queries.standard_recipe())
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows)
    assert_standard_mix(pd.DataFrame(plan_rows, columns=plan_df.columns))
    assert_rows_equal(
        plan_mix(docs_df.repartition(5), queries.standard_recipe()), plan_rows
    )


def test_mix_upsamples_and_drops_whole_rows(spark):
    rows = [
        *[(1, "a b", "up")] * 2,
        (None, "c d", None),
        (3, "e " * 12, "out"),
        (4, None, "up"),
    ]
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(docs_df, MixConfig(fixed_weights({"up": 1, None: 1})))
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source"), [rows[0]] * 6 + [rows[2]] * 3
    )


def test_duplicate_rows_are_rounded_individually_across_partitions(spark):
    docs_df = documents(
        spark, [*[(None, "a b", "hot")] * 5000, *[(1, "c", "other")] * 2000]
    )
    mixed_df = mix_sources(docs_df, MixConfig(fixed_weights({"hot": 3, "other": 1})))
    actual_pdf = mixed_df.select(
        "source", F.spark_partition_id().alias("task")
    ).toPandas()
    assert actual_pdf.source.value_counts().to_dict() == {"hot": 4500, "other": 3000}
    assert actual_pdf[actual_pdf.source == "hot"].task.nunique() > 1


def test_downsamples_without_replacement(spark):
    docs_df = documents(
        spark, [(i, "word " * (10 + i % 7), "ab"[i % 2]) for i in range(200)]
    )
    plan_pdf = plan_mix(
        docs_df, MixConfig(F.col("source_size"), share=0.5, max_copies=1)
    ).toPandas()
    assert set(plan_pdf.copies) == {0, 1}
    for _, group in plan_pdf.groupby("source"):
        assert (
            abs(group.taken.sum() - group["size"].sum() / 2) <= group["size"].max() / 2
        )
