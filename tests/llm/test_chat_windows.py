"""Tests for splitting chats into windows within a token budget. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfmart.llm.chat_windows import (
    TokenBudget,
    format_windows,
    extract_targets,
    parse_turns,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(spark, rows, budget: TokenBudget) -> list:
    """Collect windows in order with their parsed turns and targets, counting one token per character."""
    turns_df = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    windows_df = format_windows(turns_df, budget, F.length("text"))
    parsed_columns = {
        "turns": parse_turns(windows_df.text, windows_df.n_repeated),
        "all_turns": parse_turns(windows_df.text, F.lit(0)),
        "targets": extract_targets(windows_df.text, windows_df.loss_spans),
    }
    return sorted(
        windows_df.withColumns(parsed_columns).collect(),
        key=lambda window: window.first_turn,
    )


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 0, "user", "a < b"), (1, 1, "assistant", "😀</turn>")]
    windows_df = format_windows(make_df(spark, rows, TURNS_SCHEMA))
    ((text, spans),) = windows_df.select("text", "loss_spans").collect()
    assert text == "<turn user>\na < b</turn>\n<turn assistant>\n😀<\\/turn></turn>\n"
    assert [text[start:end] for start, end in spans] == ["😀<\\/turn>"]
    assert "Python" not in get_physical_plan(windows_df)
    assert format_windows(make_df(spark, [], TURNS_SCHEMA)).isEmpty()


def test_splits_conversation_into_expected_windows(spark):
    texts = ["SS", "aaa", "BBB", "cc", "DDDD", "e", "F" * 9, "g"]
    roles = ["system", *["user", "assistant"] * 4]
    rows = [(1, n, role, text) for n, (role, text) in enumerate(zip(roles, texts))]
    windows = collect_windows(
        spark, rows, TokenBudget(tokens=10, history_tokens=5, marker_tokens=0)
    )
    assert [
        ([t.text for t in w.all_turns], w.targets, w.over_budget) for w in windows
    ] == [
        (["SS", "aaa", "BBB", "cc"], ["BBB"], False),
        (["SS", "cc", "DDDD", "e"], ["DDDD"], False),
        (["SS", "F" * 9], ["F" * 9], True),
        (["SS", "g"], [], False),
    ]


@pytest.mark.parametrize("section_turns", [5, 256])
def test_long_conversation_windows_fit_budget_and_cover_each_turn_and_target_once(
    spark, section_turns
):
    fragments = ["<", "\\", "turn", "/", ">\n", "</turn>\n", "<turn user>\n", "é"]
    rng = random.Random(0)
    turns = [("system", "rules")]
    for _ in range(599):
        text = "".join(rng.choices(fragments, k=rng.randrange(6)))
        turns.append((rng.choice(["user", "assistant"]), text))
    rows = [(1, 100 * n - 5000, *turn) for n, turn in enumerate(turns)]
    budget = TokenBudget(
        120, 40, history_turns=3, marker_tokens=2, section_turns=section_turns
    )
    windows = collect_windows(spark, rng.sample(rows, len(rows)), budget)

    assert [tuple(turn) for window in windows for turn in window.turns] == turns
    expected_targets = [text for role, text in turns if role == "assistant"]
    assert [text for window in windows for text in window.targets] == expected_targets
    assert any(window.n_repeated == 4 for window in windows)
    for window in windows[1:]:
        system_turn, *history = map(tuple, window.all_turns[: window.n_repeated])
        assert system_turn == turns[0]
        assert history == turns[window.first_turn - len(history) : window.first_turn]
        assert len(history) <= 3 and sum(len(text) + 2 for _, text in history) <= 40
        assert (
            window.n_tokens
            == sum(len(turn.text) + 2 for turn in window.all_turns)
            <= 120
        )


def test_handles_nulls_ties_duplicates_and_very_long_turns(spark):
    tied_turns = [
        (0, None, None),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (1, "user", "a"),
    ]
    conversations = {
        None: [*tied_turns, (None, "a >\n+%é", "last")],
        1: [(0, "system", "alone")],
        2: [
            (n, "assistant", text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(70_000)])
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    windows = collect_windows(spark, rows, TokenBudget())
    assert_rows_equal(
        [
            (
                conv_id,
                [tuple(t) for w in windows if w.conv_id == conv_id for t in w.turns],
            )
            for conv_id in conversations
        ],
        [
            (conv_id, [(role or "", text or "") for _, role, text in turns])
            for conv_id, turns in conversations.items()
        ],
    )
