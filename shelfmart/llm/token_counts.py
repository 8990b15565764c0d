"""Incremental token counts that are updated on edit without re-encoding the whole document.

Text is split into leaves at context-independent pre-token boundaries, so its token count is the
sum of the leaf counts. A segment tree stores the character and token sums. An edit uses the
character sums to locate the affected leaves, extending its range by one character on each side
because it may invalidate a boundary. Only those leaves are re-encoded and their ancestors updated.

Trees are ordinary columns, so they can be persisted with the text and edited in a later job. No
shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmart.llm.batches import rebatch_by_bytes
from shelfmart.llm.rows import document_id, text_or_empty
from shelfmart.llm.vocabulary import SPLIT_PATTERN, SAFE_SPLIT_PATTERN, Ranks

LEAF_CHARS = 256

_BATCH_BYTES = 2 << 20
_SAFE_SPLIT_REGEX = regex.compile(SAFE_SPLIT_PATTERN)
_TOKEN_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "added_tokens": pa.int64(),
        "encoded_chars": pa.int64(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
    }
)

TokenCounter = Callable[[str], int]


def _split_into_leaves(text: str) -> list[str]:
    """Split text into leaves of at least ``LEAF_CHARS`` characters. Shorter text is one leaf."""
    offsets, max_offset = [0], len(text) - LEAF_CHARS
    while offsets[-1] + LEAF_CHARS <= max_offset and (
        match := _SAFE_SPLIT_REGEX.search(
            text, offsets[-1] + LEAF_CHARS, max_offset + 1
        )
    ):
        offsets.append(match.start())
    return [text[start:end] for start, end in pairwise([*offsets, None])]


class CountTree:
    """Segment tree of counts in heap order: the root is 1 and node n has children 2n and 2n + 1."""

    def __init__(
        self, text: str, chars: list[int], tokens: list[int], counter: TokenCounter
    ):
        offsets = accumulate(chars[len(chars) // 2 :], initial=0)
        self.leaves = [text[start:end] for start, end in pairwise(offsets)]
        self.chars = chars
        self.tokens = tokens
        self.counter = counter
        self.tokens_at_first = tokens[1]
        self.encoded_chars = 0

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> CountTree:
        tree = cls("", [0, 0], [0, 0], counter)
        tree.replace(0, 0, text)
        return tree

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace the code points in ``[start, end)``, clamping both offsets to the text."""
        length = self.chars[1]
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, offset = self._locate(max(start - 1, 0))
        last, _ = self._locate(max(min(end, length - 1), 0))
        region = "".join(self.leaves[first : last + 1])
        region = region[: start - offset] + replacement + region[end - offset :]
        self.encoded_chars += len(region)

        leaves, n_slots = _split_into_leaves(region), last + 1 - first
        leaves += [""] * (n_slots - len(leaves))
        counts = [self.counter(leaf) for leaf in leaves]
        if len(leaves) == n_slots:
            for slot, (leaf, n_tokens) in enumerate(zip(leaves, counts), start=first):
                self._set(slot, leaf, n_tokens)
        else:
            self._widen(slice(first, last + 1), leaves, counts)

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``."""
        node, offset = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - len(self.leaves), offset

    def _set(self, slot: int, leaf: str, n_tokens: int) -> None:
        node = len(self.leaves) + slot
        char_delta = len(leaf) - self.chars[node]
        token_delta = n_tokens - self.tokens[node]
        self.leaves[slot] = leaf
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _widen(self, slots: slice, leaves: list[str], counts: list[int]) -> None:
        """Rebuild the tree to fit more leaves, reusing existing counts and dropping empty leaves."""
        entries = list(zip(self.leaves, self.tokens[len(self.leaves) :]))
        entries[slots] = zip(leaves, counts)
        entries = [entry for entry in entries if entry[0]]
        width = 1 << (len(entries) - 1).bit_length()
        entries += [("", 0)] * (width - len(entries))
        self.leaves = [leaf for leaf, _ in entries]
        self.chars = [0] * width + [len(leaf) for leaf in self.leaves]
        self.tokens = [0] * width + [n_tokens for _, n_tokens in entries]
        for sums in (self.chars, self.tokens):
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]


def _map_trees(
    df: DataFrame, ranks: Ranks, build_tree: Callable[[dict, TokenCounter], CountTree]
) -> DataFrame:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(ranks)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding(
            "counts",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        ).encode_ordinary

        def process_row(row: dict) -> tuple:
            tree = build_tree(row, lambda text: len(encode(text)))
            text = "".join(tree.leaves)
            n_tokens = tree.tokens[1]
            metrics = n_tokens - tree.tokens_at_first, tree.encoded_chars
            return row["doc_id"], text, n_tokens, *metrics, tree.chars, tree.tokens

        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            yield pa.record_batch(
                list(zip(*map(process_row, batch.to_pylist()))), _TOKEN_COUNTS_SCHEMA
            )

    return df.mapInArrow(process_batches, from_arrow_schema(_TOKEN_COUNTS_SCHEMA))


def count_tokens(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id``, ``text``, the exact ``n_tokens`` and a segment tree for each input row.

    The tree is stored in ``char_sums`` and ``token_sums``. ``added_tokens`` and ``encoded_chars``
    report what this step added and encoded, which here is the whole document. Null text is treated
    as empty. Rows are counted independently regardless of id, and other columns are ignored.
    """
    texts = docs.select(document_id(), text_or_empty())
    return _map_trees(
        texts, ranks, lambda row, counter: CountTree.of(row["text"], counter)
    )


def _build_edited_tree(row: dict, counter: TokenCounter) -> CountTree:
    tree = CountTree(row["text"], row["char_sums"], row["token_sums"], counter)
    for edit in row["edits"] or ():
        if edit and edit["start"] is not None:
            tree.replace(edit["start"], edit["end"] or 0, edit["replacement"] or "")
    return tree


def apply_edits(
    token_counts: DataFrame, edits: Column | str, ranks: Ranks
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens`. The result can be edited again.

    ``edits`` is an array of (``start``, ``end``, ``replacement``) structs, applied in order.
    Offsets are code points in the text produced by the previous edit and are clamped to its bounds.
    A null ``end``, or one before ``start``, inserts; a null ``replacement`` deletes; a null array,
    edit or ``start`` is a no-op. ``encoded_chars`` is the number of characters re-encoded.
    """
    edits = F.col(edits) if isinstance(edits, str) else edits
    with_edits = token_counts.select(
        "doc_id", "text", "char_sums", "token_sums", edits.alias("edits")
    )
    return _map_trees(with_edits, ranks, _build_edited_tree)
