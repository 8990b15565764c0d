"""Byte-level BPE that replays the merges over many documents at once.

Instead of repeatedly scanning each word for its best pair, each task stores the distinct words in
its partition as linked lists of tokens, and maintains an inverted index from each mergeable pair to
its positions. Merges are replayed in rank order, each applied to all its positions in one
vectorized operation, and only the two pairs adjacent to a merged position are reindexed. Nothing is
shuffled; only the vocabulary is broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.batches import (
    lengths_to_offsets,
    iter_slices,
    gather_token_ids,
    rebatch_by_bytes,
)
from shelfmart.llm.rows import document_id, text_or_empty
from shelfmart.llm.vocabulary import SPLIT_PATTERN, Ranks

# Bytes of text per replay. A replay needs about fifteen times this much memory.
REPLAY_BATCH_BYTES = 9 << 20

_DECODE_BATCH_BYTES = 4 << 20
_PHRASES_PER_BATCH = 20_000
_POSITIONS_PER_BATCH = 250_000
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_WORD_LIST_TYPE = pa.list_(pa.binary())
_NO_TOKEN = -1


def find_merges(ranks: Ranks) -> np.ndarray:
    """Return a (left, right, merged) row for each token pair whose concatenation is also a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array(merges, np.int64).reshape(-1, 3)


class MergeTable:
    """Vectorized lookup from token pairs to their merged tokens."""

    def __init__(self, ranks: Ranks, merges: np.ndarray):
        left, right, merged = merges.T
        self.ranks = ranks
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(left << 32 | right)
        self._merged = np.append(merged, _NO_TOKEN).astype(np.int32)
        # Tokens that are inputs to a merge with a lower rank than the merge that produces them.
        self.hasty = {*left[merged < left].tolist(), *right[merged < right].tolist()}

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


class _MergeReplay:
    """Merge state for concatenated words: one position per byte, with sentinels around each word."""

    def __init__(self, words: Sequence[bytes], table: MergeTable):
        self.table = table
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.fences = lengths_to_offsets(sizes)
        self.tokens = table.byte_tokens[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self.tokens[self.fences] = _NO_TOKEN

        # A word in the vocabulary maps to a single token, even if no merge sequence produces it.
        word_tokens = np.fromiter(
            (table.ranks.get(word, _NO_TOKEN) for word in words), np.int32, len(words)
        )
        in_vocabulary = word_tokens != _NO_TOKEN
        self.tokens[1:][np.repeat(in_vocabulary, sizes)] = _NO_TOKEN
        self.tokens[self.fences[:-1][in_vocabulary] + 1] = word_tokens[in_vocabulary]

        size = len(self.tokens)
        self.before = np.arange(-1, size - 1, dtype=np.int32)
        self.after = np.arange(1, size + 1, dtype=np.int32)
        self.pair_at = np.full(size, _NO_TOKEN, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, size, _POSITIONS_PER_BATCH):
            occupied = np.flatnonzero(
                self.tokens[start : start + _POSITIONS_PER_BATCH] != _NO_TOKEN
            )
            self._post((start + occupied).astype(np.int32))

    def run(self) -> pa.ListArray:
        """Apply all merges, and return the tokens of each word."""
        while self.due:
            rank = heapq.heappop(self.due)
            postings = np.concatenate(self.index.pop(rank))
            valid_positions = postings[self.pair_at[postings] == rank]
            if len(valid_positions):
                self._merge(rank, np.sort(valid_positions))
        has_token = self.tokens != _NO_TOKEN
        offsets = np.cumsum(has_token, dtype=np.int32)[self.fences]
        return pa.ListArray.from_arrays(offsets, self.tokens[has_token])

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at these positions. Stale postings are not removed."""
        ranks = self.table.merged(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pair_at[positions] = ranks
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NO_TOKEN))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start:end])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left = self._without_overlaps(positions)
        if rank in self.table.hasty:
            left = self._until_overtaken(rank, left)
        right = self.after[left]
        self.tokens[left], self.tokens[right] = rank, _NO_TOKEN
        self.pair_at[left] = self.pair_at[right] = _NO_TOKEN
        self.after[left] = self.after[right]
        self.before[self.after[left]] = left

        neighbours = self.before[left]
        neighbours = neighbours[np.append(True, neighbours[1:] != left[:-1])]
        self.pair_at[neighbours] = _NO_TOKEN
        deferred = positions[self.pair_at[positions] == rank]
        self._post(np.concatenate([neighbours, left, deferred]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _until_overtaken(self, rank: int, left: np.ndarray) -> np.ndarray:
        """Keep each word's merges up to and including the first that creates a lower-rank pair."""
        new_tokens = np.full(len(left), rank)
        next_positions = self.after[self.after[left]]
        follows_merge = np.append(False, next_positions[:-1] == left[1:])
        prev_tokens = np.where(follows_merge, rank, self.tokens[self.before[left]])
        pair_ranks = self.table.merged(prev_tokens, new_tokens), self.table.merged(
            new_tokens, self.tokens[next_positions]
        )
        has_lower_rank = np.logical_or(
            *((ranks != _NO_TOKEN) & (ranks < rank) for ranks in pair_ranks)
        )
        prior_counts = np.cumsum(has_lower_rank) - has_lower_rank
        word_indices = np.searchsorted(self.fences, left)
        return left[
            prior_counts == prior_counts[np.searchsorted(word_indices, word_indices)]
        ]


def _split_into_phrases(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space or newline that follows a visible ASCII character.

    The split pattern always splits there too, so it only needs to run once per distinct phrase.
    Also returns the index of each text's first phrase.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32) & (data[:-1] < 127)
    )
    is_boundary[bounds - bounds[0]] = True
    phrase_offsets = np.flatnonzero(is_boundary) + bounds[0]
    phrases = pa.LargeStringArray.from_buffers(
        len(phrase_offsets) - 1, pa.py_buffer(phrase_offsets), data_buffer
    )
    return phrases.dictionary_encode(), np.searchsorted(phrase_offsets, bounds)


def _words(phrases: pa.Array) -> tuple[pa.DictionaryArray, pa.Array]:
    """Return all split pattern matches and the index of each phrase's first match."""
    chunks = (
        chunk.to_numpy(zero_copy_only=False)
        for chunk in iter_slices(phrases, _PHRASES_PER_BATCH)
    )
    word_lists = [
        pa.array(map(_SPLIT_REGEX.findall, chunk), _WORD_LIST_TYPE) for chunk in chunks
    ]
    matches = pa.chunked_array(word_lists, _WORD_LIST_TYPE).combine_chunks()
    return matches.values.dictionary_encode(), matches.offsets


def encode_texts(texts: pa.Array, table: MergeTable) -> pa.ListArray:
    """Encode one or more texts as token ids with a single replay over their distinct words."""
    phrases, phrase_offsets = _split_into_phrases(texts)
    words, word_offsets = _words(phrases.dictionary)
    pa.default_memory_pool().release_unused()
    token_ids = _MergeReplay(
        words.dictionary.to_numpy(zero_copy_only=False), table
    ).run()
    token_ids = gather_token_ids(token_ids, words.indices, word_offsets)
    return gather_token_ids(token_ids, phrases.indices, phrase_offsets)


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    """Return token bytes indexed by id, with nulls for unused ids and one trailing null."""
    by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(by_id.get, range(max(by_id) + 2)), pa.binary())


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    def decode_chunk(chunk: pa.ListArray) -> pa.Array:
        ids = chunk.flatten().fill_null(_NO_TOKEN).to_numpy().view(np.uint32)
        token_bytes = tokens.take(np.minimum(ids, len(tokens) - 1))
        offsets = lengths_to_offsets(chunk.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=chunk.is_null()), b""
        )

    batches = rebatch_by_bytes(
        [pa.record_batch({"ids": id_lists})], _DECODE_BATCH_BYTES
    )
    return pa.concat_arrays([decode_chunk(batch["ids"]) for batch in batches])


def encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    replay_bytes: int = REPLAY_BATCH_BYTES,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row of ``docs``, returning ``doc_id``, ``n_tokens`` and ``ids``.

    The ids match tiktoken's, without special tokens: each match of the split pattern is encoded
    separately, and ties between equal pairs go to the leftmost. ``replay_bytes`` trades memory for
    speed and does not affect the ids. With ``round_trip``, the same task also decodes the ids into
    the binary column ``decoded``.

    Null and empty texts produce no tokens. Duplicate rows are each encoded, null document ids pass
    through, and other columns are ignored.
    """
    vocabulary_data = ranks, find_merges(ranks), _tokens_by_id(ranks)
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_data)

    def replay_merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *table_args, tokens = vocabulary.value
        table = MergeTable(*table_args)
        for batch in rebatch_by_bytes(batches, replay_bytes):
            ids = encode_texts(batch["text"], table)
            n_tokens = ids.value_lengths().cast(pa.int64())
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
            )
            yield (
                encoded.append_column("decoded", _decode(ids, tokens))
                if round_trip
                else encoded
            )

    schema = (
        "doc_id long, n_tokens long, ids array<int>" + ", decoded binary" * round_trip
    )
    return docs.select(document_id(), text_or_empty()).mapInArrow(replay_merges, schema)


def decoded(spark: SparkSession, ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes, returning null if it is null or has an unknown id."""
    tokens = spark.sparkContext.broadcast(_tokens_by_id(ranks))

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, tokens.value)

    return decode_ids((F.col(ids) if isinstance(ids, str) else ids).cast("array<int>"))
