"""Simple-8b encoding of 32-bit ids, with escapes and blocks.

The top four bits of a 64-bit word select how many ids are packed into the other 60, lowest slot
first. See Anh and Moffat, "Index compression using 64-bit words" (2010). There are two extensions:

- An all-ones slot is an *escape*: its id is the next entry in a separate list. This keeps a rare
  large id from widening the slots of its small neighbours.
- Words never cross the boundary of a *block* of ``IDS_PER_BLOCK`` ids, and each block's word and
  escape offsets are recorded. Blocks can therefore be packed in parallel and decoded independently.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfmart.llm.batches import lengths_to_offsets

IDS_PER_BLOCK = 1024

# Ids per word and bits per id, indexed by selector. Zero-width slots encode zeros.
SLOT_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)
_MAX_SLOTS_BY_BITS = SLOT_COUNTS[np.searchsorted(SLOT_BITS, np.arange(34))].astype(
    np.uint8
)
_NEIGHBOURS = 3


class PackedIds(NamedTuple):
    """Encoded ids. ``offsets`` has a (first word, first escape) row per block, then the totals."""

    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _should_escape(max_slots: np.ndarray) -> np.ndarray:
    """Flag ids that would more than halve a word's slot count, as an escape costs half a word."""
    padded = np.pad(max_slots, _NEIGHBOURS, constant_values=SLOT_COUNTS[0])
    shifts = (shift for shift in range(2 * _NEIGHBOURS + 1) if shift != _NEIGHBOURS)
    neighbour_min = np.minimum.reduce(
        [padded[shift : shift + len(max_slots)] for shift in shifts]
    )
    return (np.minimum(neighbour_min, 60) - 1) // 2 >= max_slots


def _choose_selectors(max_slots: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids into a word starting at each position."""
    size = len(max_slots)
    block_remaining = np.resize(
        np.arange(IDS_PER_BLOCK, 0, -1).clip(max=255).astype(np.uint8), size
    )
    selectors = np.full(size, len(SLOT_COUNTS) - 1, np.uint8)
    window_min = np.pad(max_slots, (0, SLOT_COUNTS[0]))
    for prev_count, count in pairwise(SLOT_COUNTS[::-1].tolist()):
        window_min = np.minimum(
            window_min[: prev_count - count], window_min[count - prev_count :]
        )
        selectors -= np.minimum(window_min[:size], block_remaining) >= count
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find each word's start position, advancing through all blocks in parallel word by word."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOT_COUNTS[selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _get_slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Return slot indices and bit shifts as column vectors, and the bit mask for one slot."""
    slots = np.arange(SLOT_COUNTS[selector])[:, None]
    bits = int(SLOT_BITS[selector])
    return slots, (slots * bits).astype(np.uint64), np.uint64((1 << bits) - 1)


def pack(ids: np.ndarray) -> PackedIds:
    """Pack unsigned 32-bit ids."""
    # Add one because the all-ones pattern of every width is reserved for the escape.
    max_slots = _MAX_SLOTS_BY_BITS[np.frexp(ids + 1.0)[1] * (ids > 0)]
    escaped = np.flatnonzero(_should_escape(max_slots))
    values = ids.astype(np.uint64)
    values[escaped], max_slots[escaped] = np.iinfo(np.uint64).max, _MAX_SLOTS_BY_BITS[1]

    selectors = _choose_selectors(max_slots)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slots, shifts, mask = _get_slot_layout(selector)
        words[word_idx] |= np.bitwise_or.reduce(
            (values[starts[word_idx] + slots] & mask) << shifts
        )

    bounds = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    offsets = np.column_stack(
        [np.searchsorted(starts, bounds), np.searchsorted(escaped, bounds)]
    )
    return PackedIds(offsets, words, ids[escaped])


def unpack(packed: PackedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
    start_block, offset = divmod(start, IDS_PER_BLOCK)
    stop_block = -1 if stop is None else -(-stop // IDS_PER_BLOCK)
    (word_start, escape_start), (word_stop, escape_stop) = packed.offsets[
        [start_block, stop_block]
    ]
    words = packed.words[word_start:word_stop]

    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(SLOT_COUNTS[selectors])
    ids = np.zeros(starts[-1], np.uint32)
    escaped = np.zeros(starts[-1], bool)
    for selector in np.flatnonzero(np.bincount(selectors)):
        slots, shifts, mask = _get_slot_layout(selector)
        if mask:
            word_idx = np.flatnonzero(selectors == selector)
            positions = starts[word_idx] + slots
            values = words[word_idx] >> shifts & mask
            ids[positions] = values
            escaped[positions[values == mask]] = True
    ids[escaped] = packed.escapes[escape_start:escape_stop]
    return ids[offset : None if stop is None else offset + stop - start]
