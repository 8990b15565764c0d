"""Tests that check I-Match fingerprints against exact term sets computed in Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmart.llm.imatch import IDF_BAND, IMatch, build_lexicon
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TEXTS = [generate_text(300, seed) for seed in range(100, 160)]


def extract_terms(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def in_band() -> set[str]:
    doc_frequencies, (min_idf, max_idf) = (
        Counter(term for text in TEXTS for term in extract_terms(text)),
        IDF_BAND,
    )
    return {
        term
        for term, n in doc_frequencies.items()
        if n > 1 and min_idf <= math.log(len(TEXTS) / n) <= max_idf
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(TEXTS)))


def test_first_signature_hashes_sorted_terms_in_idf_band(spark, lexicon, in_band):
    assert_rows_equal(lexicon, zip(in_band))
    docs_df = documents(spark, enumerate(TEXTS))
    fingerprints_df = IMatch().fingerprints(docs_df, lexicon)
    hash_inputs = [" ".join(sorted(extract_terms(text) & in_band)) for text in TEXTS]
    expected = enumerate(
        hashlib.sha1(terms.encode()).hexdigest()[:16] for terms in hash_inputs
    )
    assert_rows_equal(
        fingerprints_df.select("doc_id", F.substring_index("fingerprint", ":", 1)),
        expected,
    )

    shuffle_join_df = IMatch().fingerprints(
        docs_df, build_lexicon(docs_df, max_broadcast_bytes=0)
    )
    assert_rows_equal(shuffle_join_df, fingerprints_df.collect())
    assert "Broadcast" not in get_physical_plan(
        shuffle_join_df
    ) and "Python" not in get_physical_plan(fingerprints_df)


@pytest.mark.parametrize("chains", [IMatch.chains, 64])
def test_similarity_is_within_standard_error_of_exact_jaccard(
    spark, lexicon, in_band, chains
):
    pairs = [
        (text, " ".join(text.upper().split()[::-1]) + " unheard") for text in TEXTS[:5]
    ]
    pairs += [
        (a, a[: 33 * n] + b[33 * n :]) for n, (a, b) in enumerate(zip(TEXTS, TEXTS[1:]))
    ]
    texts = [text for pair in pairs for text in pair]
    rows = (
        IMatch(chains)
        .fingerprints(documents(spark, enumerate(texts)), lexicon)
        .collect()
    )
    fingerprints = [row.fingerprint for row in sorted(rows)]
    pairs_df = make_df(
        spark, zip(fingerprints[::2], fingerprints[1::2]), "a string, b string"
    )
    estimates = np.array(
        pairs_df.select(IMatch(chains).likeness(pairs_df.a, pairs_df.b)).collect()
    ).ravel()

    term_set_pairs = [
        (extract_terms(a) & in_band, extract_terms(b) & in_band) for a, b in pairs
    ]
    exact_jaccard = np.array([len(a & b) / len(a | b) for a, b in term_set_pairs])
    assert (estimates[:5] == 1).all() and ((0 <= estimates) & (estimates <= 1)).all()
    assert np.abs(estimates - exact_jaccard).mean() < 0.55 / math.sqrt(chains)


def test_similarity_is_accurate_for_multi_megabyte_texts(spark):
    def make_text_column(first: int, last: int):
        term_ids = F.sequence(F.lit(first), F.lit(last))
        return F.array_join(
            F.transform(term_ids, lambda n: F.concat(F.lit("term"), n)), " "
        )

    # Jaccard similarity to the first text is 0.82 for the second and near zero for the short third.
    texts = F.array(
        make_text_column(1, 500_000),
        make_text_column(50_001, 550_000),
        make_text_column(1, 20),
    )
    docs_df = spark.range(1).select(F.posexplode(texts).alias("doc_id", "text"))
    lexicon_df = spark.range(550_001).select(
        F.concat(F.lit("term"), "id").alias("term")
    )
    fingerprints = [
        row.fingerprint
        for row in sorted(IMatch().fingerprints(docs_df, lexicon_df).collect())
    ]
    pairs_df = make_df(
        spark,
        [(fingerprints[0], other) for other in fingerprints[1:]],
        "a string, b string",
    )
    (edited_similarity,), (short_similarity,) = pairs_df.select(
        IMatch().likeness(pairs_df.a, pairs_df.b)
    ).collect()
    assert abs(edited_similarity - 450 / 550) < 0.55 / math.sqrt(IMatch.chains)
    assert short_similarity == 0


def test_handles_edge_case_rows_and_empty_lexicon(spark, lexicon):
    distinct_docs = {(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()}
    for lexicon_df in (lexicon, build_lexicon(documents(spark, []))):
        rows = (
            IMatch()
            .fingerprints(documents(spark, make_edge_case_rows()), lexicon_df)
            .collect()
        )
        assert_rows_equal(
            [(row.doc_id,) for row in rows], [(doc_id,) for doc_id, _ in distinct_docs]
        )
        assert len({row.fingerprint for row in rows}) == len(
            {text for _, text in distinct_docs}
        )
    assert IMatch().fingerprints(documents(spark, []), lexicon).isEmpty()
