"""Tests for the document quality rules. The repetitive and noisy texts are synthetic."""

from __future__ import annotations

import base64
import random
import string
import textwrap

from shelfmart.llm import queries, sql
from shelfmart.llm.compression_bands import (
    COUNT_COLUMNS,
    CompressionBand,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)


def noise(n_bytes: int) -> str:
    encoded = base64.b85encode(random.Random(0).randbytes(n_bytes))
    return " ".join(textwrap.wrap(encoded.decode(), 30))


def make_repetitive_text(n_words: int) -> str:
    return " ".join(
        f"the-very-same-long-catalogue-entry-number-{n}" for n in range(n_words)
    )


def make_random_text(n_words: int) -> str:
    rng = random.Random(0)
    lengths = rng.choices(range(2, 10), k=n_words)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


def add_symbol_noise(text: str) -> str:
    rng = random.Random(0)
    return " ".join(word + 3 * rng.choice("#*$%&") for word in text.split())


def test_counts_match_reference_sql_and_good_documents_are_kept(spark, shop_archive):
    quality_df = queries.quality_verdicts(spark, shop_archive)
    assert_matches_sql(quality_df, sql.QUALITY_COUNTS, shop_archive)
    good_labels_df = spark.read.parquet(f"{shop_archive}/labels.parquet").where(
        "quality = 1"
    )
    assert (
        quality_df.join(good_labels_df, "doc_id").where("kept = base_failed").isEmpty()
    )


def test_counts_match_expected_values(spark):
    rows = [(1, "a b c\n \na b c\n \né#|\u00a0x\na b c\r"), (2, "x x x x"), (3, None)]
    expected_counts = [(1, 10, 14, 2, 1, 9), (2, 4, 4, 0, 0, 4), (3, 0, 0, 0, 0, 0)]
    assert_rows_equal(
        evaluate_quality(documents(spark, rows)).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
        ),
        [(*row, True, False) for row in expected_counts],
    )


def test_repeated_word_count_matches_brute_force_trigram_search(spark):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(300):
        words = rng.choices(["a", "A", "é", "\x1c", "b\u2003c"], k=rng.randrange(20))
        separators = rng.choices([*" \t\n\v\f\r", " \n "], k=len(words) + 1)
        trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
        repeated_starts = [
            start
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    separator + word
                    for separator, word in zip(separators, [*words, ""])
                ),
            )
        )
        covered_positions = {
            start + offset for start in repeated_starts for offset in range(3)
        }
        expected.append((doc_id, len(words), len(covered_positions)))
    counts_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", "n_words", "n_repeat_words"
    )
    assert_rows_equal(counts_df, expected)


def test_counts_long_text_without_truncation(spark):
    words = [f"{n:x}" for n in range(2_200_000)]
    rows = [(1, "\t".join([*words, *words[:5]])), (2, " ".join(["x" * 200_000] * 4))]
    counts_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", "n_words", "n_repeat_words"
    )
    assert_rows_equal(counts_df, [(1, 2_200_005, 10), (2, 4, 4)])


def test_each_rule_reports_expected_rejection_reason(spark):
    repeated_words = [f"w{n}" for n in range(15)]
    cases = [
        (generate_text(49), "too_short"),
        (generate_text(50), None),
        (" ".join([*repeated_words, generate_text(30), *repeated_words]), None),
        (
            " ".join([*repeated_words, generate_text(29), *repeated_words]),
            "repeated_words",
        ),
        (make_repetitive_text(100), "repetitive"),
        (noise(3000), "incompressible"),
        (f"{make_repetitive_text(200)} {noise(7000)}", "stray_chunks"),
        (f"{generate_text(6000)} {noise(2000)}", None),
    ]
    quality_df = evaluate_quality(
        documents(spark, enumerate(text for text, _ in cases))
    )
    expected = [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_rows_equal(quality_df.select("doc_id", "rejection", "kept"), expected)


def test_fitted_thresholds_reject_symbol_noise_and_random_letters_but_keep_prose(spark):
    good_texts = [
        *(generate_text(300 + 6 * seed, seed) for seed in range(200)),
        generate_text(70_000),
    ]
    # Synthetic low-quality texts; the last three exceed the lengths that thresholds can be fitted for.
    bad_cases = [
        (add_symbol_noise(generate_text(600)), "repetitive"),
        (make_random_text(600), "incompressible"),
        (add_symbol_noise(generate_text(9000)), "stray_chunks"),
        (make_random_text(9000), "stray_chunks"),
        (f"{generate_text(5000)} {make_random_text(4000)}", "stray_chunks"),
    ]
    cases = [*((text, None) for text in good_texts), *bad_cases]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    quality_df = evaluate_quality(docs_df).select("doc_id", "rejection")
    assert_rows_equal(quality_df, enumerate(reason for _, reason in cases))
    assert_rows_equal(
        filter_by_quality(docs_df).select("doc_id"), zip(range(len(good_texts)))
    )


def test_rejects_long_documents_labeled_bad_and_keeps_good_documents(
    spark, large_shop_archive
):
    docs_df = spark.read.parquet(f"{large_shop_archive}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_shop_archive}/labels.parquet")
    quality_df = (
        evaluate_quality(docs_df).where("NOT base_failed").join(labels_df, "doc_id")
    )
    rows = quality_df.join(
        docs_df.selectExpr("doc_id", "octet_length(text) AS n"), "doc_id"
    ).collect()
    assert {row.kept for row in rows if row.quality == 1} == {True}
    assert {row.kept for row in rows if row.quality == 0 and row.n >= 2900} == {False}


def test_duplicates_do_not_skew_fitted_thresholds(spark):
    good_texts = [generate_text(100 + 2 * seed, seed) for seed in range(400)]
    # Exact and near duplicates of synthetic low-quality text.
    bad_texts = [
        *[make_random_text(600)] * 500,
        *(f"{make_random_text(220)} {n}" for n in range(500)),
    ]
    filtered_df = filter_by_quality(
        documents(spark, enumerate([*good_texts, *bad_texts]))
    )
    assert_rows_equal(filtered_df.select("doc_id"), zip(range(len(good_texts))))


def test_thresholds_depend_on_document_length(spark):
    rules = QualityRules(
        bands=(CompressionBand(100, 0.0, 2.0), CompressionBand(10**6, 1.0, 2.0)),
        chunk_bytes=10**7,
    )
    docs_df = documents(spark, [(1, generate_text(100)), (2, generate_text(20_000))])
    assert_rows_equal(
        evaluate_quality(docs_df, rules).select("doc_id", "kept"),
        [(1, True), (2, False)],
    )


def test_filter_returns_rows_unchanged_and_evaluates_udf_once(spark):
    docs_df = documents(spark, make_edge_case_rows())
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, docs_df.where("length(text) > 200").collect())
    assert get_physical_plan(filtered_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert evaluate_quality(documents(spark, [])).isEmpty()
