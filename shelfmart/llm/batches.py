"""Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in order, in batches of at most ``max_bytes``. A larger row is yielded alone.

    Arrow's memory pool retains freed memory, making it unavailable to NumPy and later stages, so
    unused memory is released after each batch.
    """
    for batch in batches:
        if batch.nbytes > max_bytes and len(batch) > 1:
            midpoint = len(batch) // 2
            yield from rebatch_by_bytes([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif len(batch):
            yield batch
            pa.default_memory_pool().release_unused()


def iter_slices(values: pa.Array, length: int) -> Iterator[pa.Array]:
    return (values[start : start + length] for start in range(0, len(values), length))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_token_ids(
    word_token_ids: pa.ListArray, word_indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather each text's token IDs from the token IDs of the distinct words.

    Text ``i`` consists of ``word_indices[offsets[i]:offsets[i + 1]]``, which index into
    ``word_token_ids``.
    """
    token_ids = word_token_ids.take(word_indices)
    return pa.ListArray.from_arrays(token_ids.offsets.take(offsets), token_ids.values)
