"""Format conversations as training examples that fit a token budget, with loss masks.

A turn is rendered as ``<turn ROLE>``, a newline, its text, ``</turn>`` and a newline. Roles are
URL-encoded. In the text, a ``<`` followed by zero or more backslashes and ``turn`` or ``/turn`` is
escaped with one extra backslash. This prevents marker injection and leaves other text unchanged.

Prefix sums of token counts split a conversation into windows at turn boundaries. Each window
repeats the initial system turn and some recent history. These are context only, so every assistant
message contributes to the loss exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.rows import text_or_empty, with_prefix_sums

SYSTEM, ASSISTANT = "system", "assistant"

_OPEN = "<turn "
_BODY = ">\n"
_CLOSE = "</turn>\n"
_TURN_NUMBERS_PER_BLOCK = 4096


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the total ``tokens`` and the repeated history in a window.

    ``marker_tokens`` is the template overhead per turn. A window also ends after every
    ``section_turns`` turns, so the sections of a long conversation can be split in parallel.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    marker_tokens: int = 8
    section_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be from 0 to below section_turns")


def escape_turn_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+/?turn)", r"<\\")


def unescape_turn_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+/?turn)", "<")


def estimate_token_count(text: Column) -> Column:
    """Estimate the token count without a vocabulary.

    A token is up to four Latin letters, up to three digits, or one other non-space character.
    """
    return F.regexp_count(text, F.lit(r"\p{IsLatin}{1,4}|[0-9]{1,3}|[^ ]"))


def _build_sections(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per section, with any ``system`` turn and a ``body`` of history and new turns."""
    # Finer-grained blocks reduce skew even when a conversation has few distinct turn numbers.
    block_keys = {
        "stretch": F.floor(F.col("turn") / _TURN_NUMBERS_PER_BLOCK),
        "beginning": F.struct(
            F.isnull("turn"), "turn", "role", F.left("text", F.lit(3))
        ),
    }
    indexed_df = with_prefix_sums(
        turns_df.withColumns(block_keys),
        ["conv_id", *block_keys],
        ["text", "tokens"],
        {"position": F.lit(1), "before": F.col("tokens")},
    )
    position = F.col("position")
    section_size = budget.section_turns
    overlap_end = position + budget.history_turns
    section_ids = F.sequence(
        F.floor(position / section_size), F.floor(overlap_end / section_size)
    )

    system_text = F.when(F.col("role") == SYSTEM, F.col("text")).alias("text")
    first_turn = F.min(
        F.struct(F.isnull("turn"), "turn", "role", system_text, "tokens")
    )
    later_section_ids = F.sequence(
        F.lit(1), F.floor((F.col("n_turns") - 1) / section_size)
    )
    repeated_system_df = (
        turns_df.groupBy("conv_id")
        .agg(first_turn.alias("opening"), F.count("*").alias("n_turns"))
        .where((F.col("opening.role") == SYSTEM) & (F.col("n_turns") > section_size))
        .select("conv_id", "opening.*", F.explode(later_section_ids).alias("section"))
        .withColumns({"position": F.lit(0), "before": F.lit(0)})
    )

    def is_system(turn: Column) -> Column:
        return (turn.position == 0) & (turn.role == SYSTEM)

    turn_struct = F.struct(
        "position",
        "before",
        "tokens",
        "role",
        escape_turn_markers(F.col("text")).alias("text"),
    )
    return (
        indexed_df.withColumn("section", F.explode(section_ids))
        .unionByName(repeated_system_df, allowMissingColumns=True)
        .groupBy("conv_id", (F.col("section") * section_size).alias("first_position"))
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.max(position).alias("last"),
        )
        .where(F.col("last") >= F.col("first_position"))
        .select(
            "conv_id",
            "first_position",
            F.filter("turns", is_system).alias("system"),
            F.filter("turns", lambda turn: ~is_system(turn)).alias("body"),
        )
    )


def _window_boundaries(budget: TokenBudget) -> Column:
    """Return the body indices where each window's ``history`` and new (``fresh``) turns start."""
    body = F.col("body")
    available_tokens = budget.tokens - F.coalesce(
        F.get("system", 0)["tokens"], F.lit(0)
    )

    def fits_budget(first: Column, last: Column) -> Column:
        return (
            body[last].before + body[last].tokens - body[first].before
            <= available_tokens
        )

    def build_boundary(index: Column) -> Column:
        def is_valid_start(start: Column) -> Column:
            history_tokens = body[index].before - body[start].before
            return (start == index) | (
                (history_tokens <= budget.history_tokens) & fits_budget(start, index)
            )

        candidates = F.sequence(
            F.greatest(index - budget.history_turns, F.lit(0)), index
        )
        return F.struct(
            F.filter(candidates, is_valid_start)[0].alias("history"),
            index.alias("fresh"),
        )

    def add_turn(acc: Column, index: Column) -> Column:
        is_context = body[index].position < F.col("first_position")
        fits = fits_budget(F.try_element_at(acc, F.lit(-1)).history, index)
        return F.when(is_context | fits, acc).otherwise(
            F.array_append(acc, build_boundary(index))
        )

    empty_boundaries = F.array().cast("array<struct<history:int,fresh:int>>")
    system_only = F.array(F.struct(F.lit(0).alias("history"), F.lit(0).alias("fresh")))
    boundaries = F.aggregate(
        F.sequence(F.lit(0), F.size(body) - 1), empty_boundaries, add_turn
    )
    return F.when(F.size(body) > 0, boundaries).otherwise(system_only)


def _build_window(cut: Column, number: Column) -> Column:
    end = F.coalesce(F.get("cuts", number + 1)["fresh"], F.size("body"))
    turns = F.concat("system", F.slice("body", cut.history + 1, end - cut.history))
    is_first = (F.col("first_position") == 0) & (number == 0)
    n_repeated = F.when(is_first, 0).otherwise(
        F.size("system") + cut.fresh - cut.history
    )
    return F.struct(turns.alias("turns"), n_repeated.alias("n_repeated"))


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(_OPEN), F.url_encode(turn.role), F.lit(_BODY), turn.text, F.lit(_CLOSE)
    )


def _loss_spans(first_turn: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc.length + F.length(_render_turn(turn))
        end = length - len(_CLOSE)
        span = F.struct((end - F.length(turn.text)).alias("start"), end.alias("end"))
        is_target = (turn.role == ASSISTANT) & (turn.position >= first_turn)
        spans = F.when(is_target, F.array_append(acc.spans, span)).otherwise(acc.spans)
        return F.struct(length.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate("turns", initial_state, add_turn, lambda acc: acc.spans)


def format_windows(
    conversations_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per conversation window, given rows of conv_id, turn, role and text.

    ``text`` is the rendered window and ``loss_spans`` is its loss mask, as end-exclusive code point
    offsets. The first ``n_repeated`` turns are context. ``first_turn`` is the position of the first
    new turn in the conversation and orders the windows. ``token_count`` gives each input row's
    token count and defaults to :func:`estimate_token_count`.

    Turns are never truncated or dropped: one that cannot fit gets a window flagged ``over_budget``.
    Null texts and roles become empty strings, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept as separate turns. Other columns are ignored.
    """
    token_count = (
        estimate_token_count(text_or_empty())
        if token_count is None
        else F.coalesce(token_count, F.lit(0))
    )
    turns_df = conversations_df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        text_or_empty("role"),
        text_or_empty(),
        (token_count.cast("long") + budget.marker_tokens).alias("tokens"),
    )
    sections_df = _build_sections(turns_df, budget).withColumn(
        "cuts", _window_boundaries(budget)
    )
    first_turn = F.col("turns")[F.col("n_repeated")].position
    n_tokens = F.aggregate(
        "turns", F.lit(0).cast("long"), lambda total, turn: total + turn.tokens
    )
    return sections_df.select(
        "conv_id", F.inline(F.transform("cuts", _build_window))
    ).select(
        "conv_id",
        first_turn.alias("first_turn"),
        "n_repeated",
        F.array_join(F.transform("turns", _render_turn), "").alias("text"),
        _loss_spans(first_turn).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )


def parse_turns(text: Column, n_repeated: Column) -> Column:
    """Parse a window into ``role`` and ``text`` structs, skipping the repeated context turns."""

    def parse_turn(turn: Column) -> Column:
        header, body = (F.split(turn, _BODY, 2)[i] for i in (0, 1))
        role = F.url_decode(F.substr(header, F.lit(len(_OPEN) + 1)))
        return F.struct(role.alias("role"), unescape_turn_markers(body).alias("text"))

    new_turns = F.filter(
        F.split(text, _CLOSE), lambda turn, i: (i >= n_repeated) & (turn != "")
    )
    return F.transform(new_turns, parse_turn)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a window."""
    return F.transform(
        loss_spans,
        lambda s: unescape_turn_markers(text.substr(s.start + 1, s.end - s.start)),
    )
