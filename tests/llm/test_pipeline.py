"""Tests for each stage of the corpus pipeline. The credential used here is fake."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfmart.session import map_concurrently
from shelfmart.workspace import materialize_as_parquet
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, generate_text, make_tiktoken_encoder


def test_each_stage_produces_expected_output(spark, ranks):
    base_text = generate_text(3000, 1)
    secret_prefix = generate_text(99, 2)
    rare_text = generate_text(100, 3)
    rows = [
        (1, base_text, "a"),
        (2, base_text + " again", "a"),
        (3, "too short", "a"),
        (4, None, None),
    ]
    rows += [
        (5, f"{secret_prefix} password=made-up", "b"),
        *[(None, rare_text, None)] * 2,
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", F.length("text"))
    results = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_parquet(stage(spark, docs_df, ""), name)
        results.append(docs_df.collect())

    ids_by_stage = [sorted(row.doc_id or 0 for row in result) for result in results]
    mixed_ids = [0, 0, 0, 1, 5, 5, 5]
    assert ids_by_stage == [[0, 0, 1, 2, 5], [0, 1, 5], [0, 1, 5], mixed_ids, mixed_ids]
    assert all(row.n_chars == len(row.text) for row in results[3])
    texts = {0: rare_text, 1: base_text, 5: f"{secret_prefix} [REDACTED]"}
    encode = make_tiktoken_encoder(ranks)
    assert_rows_equal(
        docs_df.select("doc_id", "ids"),
        [(doc_id or None, encode(texts[doc_id])) for doc_id in mixed_ids],
    )


@pytest.mark.parametrize(("n_rows", "counts"), [(0, [0] * 5), (3, [0, 1, 3, 0, 3])])
def test_each_stage_handles_empty_and_all_null_input(spark, n_rows, counts):
    docs_df = documents(spark, [(None, None, None)] * n_rows)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    results = map_concurrently(
        spark, lambda stage: stage(spark, docs_df, "").collect(), stages
    )
    assert list(map(len, results)) == counts


def test_pipeline_deduplicates_corpus_before_upsampling(
    spark, shop_archive, corpus_texts
):
    copy_counts = dict(
        corpus_pipeline.run(spark, shop_archive).groupBy("doc_id").count().collect()
    )
    assert (
        len({corpus_texts[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(corpus_texts) / 2
    )
    assert set(copy_counts.values()) == {1, 2, 3}
