"""Tests for incremental token counts against fully re-encoding the edited text."""

from __future__ import annotations

import random

from shelfmart.llm.token_counts import LEAF_CHARS, CountTree, apply_edits, count_tokens
from shelfmart.workspace import materialize_as_parquet
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_tiktoken_encoder,
)

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, end: long, replacement: string>>"
)


def test_token_count_stays_exact_after_random_edits(ranks, monkeypatch):
    monkeypatch.setattr("shelfmart.llm.token_counts.LEAF_CHARS", 4)
    encode = make_tiktoken_encoder(ranks)
    rng = random.Random(0)
    fragments = [
        "the",
        "re",
        "'",
        "ll",
        "s",
        " ",
        "  ",
        "\n",
        "12",
        "!",
        "é",
        "中",
        "😀",
        "\u00a0",
    ]
    for _ in range(150):
        text = "".join(rng.choices(fragments, k=rng.randrange(60)))
        tree = CountTree.of(text, lambda chunk: len(encode(chunk)))
        for _ in range(20):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 1, 3, 40])
            replacement = "".join(rng.choices(fragments, k=rng.randrange(8)))
            tree.replace(start, end, replacement)
            text = text[:start] + replacement + text[end:]
            assert ("".join(tree.leaves), tree.tokens[1]) == (text, len(encode(text)))


def test_token_counts_match_tiktoken_for_edge_case_rows(spark, ranks):
    encode = make_tiktoken_encoder(ranks)
    counts_df = count_tokens(documents(spark, make_edge_case_rows()), ranks).select(
        "doc_id", "n_tokens"
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len(encode(text or "")))
            for doc_id, text, _ in make_edge_case_rows()
        ],
    )
    assert count_tokens(documents(spark, []), ranks).isEmpty()


def test_edits_to_stored_trees_reencode_only_affected_regions(spark, ranks):
    long_text = generate_text(50_000)
    encode = make_tiktoken_encoder(ranks)
    cases = [
        (
            long_text,
            [(9000, 9003, "x y"), (0, 0, "Title\n")],
            f"Title\n{long_text[:9000]}x y{long_text[9003:]}",
        ),
        (None, [(5, None, "new")], "new"),
        ("gone", [(-3, 99, None)], ""),
        ("same", [None, (None, 2, "x")], "same"),
        ("unedited", None, "unedited"),
    ]
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    edits_df = make_df(
        spark, [(doc_id, case[1]) for doc_id, case in enumerate(cases)], EDITS_SCHEMA
    )
    trees_df = materialize_as_parquet(count_tokens(docs_df, ranks), "trees")
    edited_rows = sorted(
        apply_edits(trees_df.join(edits_df, "doc_id"), "edits", ranks).collect()
    )
    for row, (old_text, _, new_text) in zip(edited_rows, cases, strict=True):
        assert (row.text, row.n_tokens) == (new_text, len(encode(new_text)))
        assert row.added_tokens == row.n_tokens - len(encode(old_text or ""))
        assert row.encoded_chars <= 4 * LEAF_CHARS
