"""Byte-level BPE vocabularies in tiktoken's rank-file format."""

from __future__ import annotations

import base64
from pathlib import Path

from shelfmart.errors import SchemaError

# Pre-tokenization pattern. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries where SPLIT_PATTERN always splits, determined by just one character on each side.
SAFE_SPLIT_PATTERN = r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)"

# Maps token bytes to rank, which is also the token id.
Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read one base64 token and its rank per line. All 256 single-byte tokens must be present."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise SchemaError(f"{path} lacks a token for some bytes")
    return ranks
