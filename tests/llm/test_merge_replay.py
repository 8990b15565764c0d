"""Tests for BPE merge replay encoding and decoding, with tiktoken as the reference."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm import queries
from shelfmart.llm.merge_replay import (
    MergeTable,
    decoded,
    encode_documents,
    encode_texts,
    find_merges,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, make_tiktoken_encoder


def assert_encodes_like_tiktoken(texts: list[str], ranks) -> None:
    actual = encode_texts(
        pa.array(["skipped", *texts])[1:], MergeTable(ranks, find_merges(ranks))
    )
    assert actual.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_corpus_round_trips_without_shuffle(spark, shop_archive, corpus_texts, ranks):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = zip(
        corpus_texts.items(), map(make_tiktoken_encoder(ranks), corpus_texts.values())
    )
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in encoded
    ]
    actual_df = queries.bpe_round_trip(spark, shop_archive)
    assert_rows_equal(actual_df, expected)
    assert "Exchange" not in get_physical_plan(actual_df)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), min_size=1, max_size=25, unique=True
    ),
    st.lists(st.text("aab ", max_size=40), min_size=1, max_size=6),
)
def test_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    assert_encodes_like_tiktoken(
        texts, {token: rank for rank, token in enumerate(vocabulary)}
    )


def test_matches_tiktoken_for_unicode_and_long_words(ranks):
    characters = [
        chr(code) for code in [*range(0x500), *range(0x2000, 0x2070), 0x3000, 0x1F600]
    ]
    texts = [f"a{c} {c}{c}  1{c}'s{c}\n" for c in characters]
    texts += [fragment * 9001 for fragment in ("a", "ha", " ", ".", "中")]
    assert_encodes_like_tiktoken(texts, ranks)


def test_edge_case_rows_round_trip(spark, ranks):
    encode = make_tiktoken_encoder(ranks)
    rows = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    encoded_df = encode_documents(documents(spark, make_edge_case_rows()), ranks)
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", decoded(spark, "ids", ranks)),
        [(doc_id, encode(text), text.encode()) for doc_id, text in rows],
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [None, [], [ranks[b"\xff"]], [-1], [10**6], [1, None]]
    ids_df = make_df(spark, enumerate(id_lists), "n int, ids array<int>")
    expected = enumerate([None, b"", b"\xff", None, None, None])
    assert_rows_equal(ids_df.select("n", decoded(spark, "ids", ranks)), expected)
