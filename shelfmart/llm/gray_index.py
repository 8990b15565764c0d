"""A hierarchical index that links all 64-bit fingerprints within a Hamming distance.

Neighbours in Gray order share many bits, so fingerprints are sorted by Gray rank and grouped into
a tree. Each node stores the bit pattern common to its descendants: the bits that are always one
and those that are always zero. Patterns only gain bits with depth, so the differences between two
nodes accumulate, and the pair of subtrees is pruned once they exceed the distance. See Tang et al.,
"Efficient processing of Hamming-distance-based similarity-search queries over MapReduce" (2015).

Fingerprints within distance ``d`` match on all but ``d`` blocks of their bits, so there is one
tree, a *bucket*, per value of each combination of that many blocks. More blocks mean more
combinations but smaller buckets, so the block count grows with the corpus; it never affects the
resulting groups. Each bucket is split into *runs* of bounded length. Levels above the runs are
DataFrames traversed with joins, and levels within a run are arrays local to a task, so the search
of a bucket of any size is distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.batches import lengths_to_offsets, rebatch_by_bytes
from shelfmart.workspace import materialize_as_parquet

RUN_LENGTH = 4096

_FAN_OUT_BITS = 4
_SEARCH_BATCH_BYTES = 4 << 20
_PAIRS_PER_BATCH = 1 << 16

# Bucketing shuffles three values per entry: the fingerprint, its bucket and its rank.
_SHUFFLE_VALUES_PER_ENTRY = 3


def choose_block_count(
    n_fingerprints: int, max_distance: int, run_length: int = RUN_LENGTH
) -> int:
    """Return the block count that minimizes shuffle size if all runs in a bucket are compared.

    For distance 3 this is four blocks up to about a billion fingerprints, then five.
    """

    def estimate_shuffle_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (64 * (n_blocks - max_distance) / n_blocks)
        return math.comb(n_blocks, max_distance) * (
            _SHUFFLE_VALUES_PER_ENTRY + bucket_size / run_length
        )

    return min(range(max_distance + 1, 65), key=estimate_shuffle_cost)


def _build_block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``n_blocks - max_distance`` blocks."""
    boundaries = [1 << (64 * block // n_blocks) for block in range(n_blocks + 1)]
    block_combinations = combinations(
        [high - low for low, high in pairwise(boundaries)], n_blocks - max_distance
    )
    return (
        np.array(list(map(sum, block_combinations)), np.uint64).view(np.int64).tolist()
    )


def _bucket_with_gray_rank(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Return one row per fingerprint and bucket, with the fingerprint's Gray rank."""
    buckets = F.array_distinct(
        F.array(*(F.col("fingerprint").bitwiseAND(m) for m in masks))
    )
    ranked = fingerprints.select("fingerprint", F.col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        ranked = ranked.withColumn("rank", prefix_xor)
    bucketed = ranked.withColumn("bucket", F.explode(buckets))
    return bucketed.repartitionByRange("bucket", "rank").sortWithinPartitions(
        "bucket", "rank"
    )


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted fingerprints into runs, each keyed by its first rank and with its bit pattern.

    A run between two other buckets covers its entire bucket and is flagged ``whole``. Such a run is
    dropped if it has only one member.
    """
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        members = batch["fingerprint"].to_numpy()
        index_in_bucket = np.arange(len(batch)) - np.searchsorted(buckets, buckets)
        starts = np.flatnonzero(index_in_bucket % length == 0)
        offsets = np.append(starts, len(batch))
        is_bucket_start = index_in_bucket[starts[1:]] == 0
        is_whole_bucket = np.append(False, is_bucket_start) & np.append(
            is_bucket_start, False
        )
        yield pa.record_batch(
            {
                "bucket": buckets[starts],
                "run": batch["rank"].take(starts),
                "whole": is_whole_bucket,
                "ones": np.bitwise_and.reduceat(members, starts),
                "zeros": np.bitwise_and.reduceat(~members, starts),
                "members": pa.ListArray.from_arrays(offsets, members),
            }
        ).filter(~is_whole_bucket | (np.diff(offsets) > 1))


def _find_candidate_run_pairs(runs: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the upper levels to find pairs of distinct runs not pruned by their bit patterns."""
    node_index = F.row_number().over(Window.partitionBy("bucket").orderBy("run")) - 1
    has_multiple_runs = F.count("*").over(Window.partitionBy("bucket")) > 1
    patterns = runs.where(~F.col("whole")).drop("whole", "members")
    numbered = patterns.withColumns({"node": node_index, "shared": has_multiple_runs})
    levels = [
        materialize_as_parquet(numbered.where("shared").drop("shared"), "run_patterns")
    ]
    last_node = levels[0].agg(F.max("node")).first()[0] or 0
    parent = F.shiftright("node", _FAN_OUT_BITS)
    while last_node := last_node >> _FAN_OUT_BITS:
        common_bits = (F.bit_and(bits).alias(bits) for bits in ("ones", "zeros"))
        levels.append(
            levels[-1].groupBy("bucket", parent.alias("node")).agg(*common_bits)
        )

    def count_conflicting_bits(left: str, right: str) -> Column:
        return F.bit_count(F.col(f"{left}.ones").bitwiseAND(F.col(f"{right}.zeros")))

    roots = levels[0].where(F.col("node") == 0)
    pairs = roots.select("bucket", *(F.struct("node").alias(side) for side in "ab"))
    for level in reversed(levels):
        for side in "ab":
            children = level.select(
                "bucket", parent.alias("parent"), F.struct("*").alias(side)
            )
            pairs = pairs.withColumn("parent", F.col(f"{side}.node")).drop(side)
            pairs = pairs.join(children, ["bucket", "parent"])
        min_distance = count_conflicting_bits("a", "b") + count_conflicting_bits(
            "b", "a"
        )
        pairs = pairs.where(
            (F.col("a.node") <= F.col("b.node")) & (min_distance <= max_distance)
        )
    return pairs.where(F.col("a.node") < F.col("b.node")).select(
        "bucket", "a.run", F.col("b.run").alias("other_run")
    )


class _TreeLevel(NamedTuple):
    """One level of a forest of binary trees. The children of node i start at ``first[i]``."""

    ones: np.ndarray
    zeros: np.ndarray
    first: np.ndarray | None = None


def _build_trees(members: np.ndarray, sizes: np.ndarray) -> list[_TreeLevel]:
    """Build one tree per run, bottom-up. The last level holds the roots in run order."""
    levels = [_TreeLevel(members, ~members)]
    while sizes.max() > 1:
        ones, zeros, _ = levels[-1]
        index_in_run = np.arange(len(ones)) - np.repeat(
            lengths_to_offsets(sizes)[:-1], sizes
        )
        first_child = np.flatnonzero(index_in_run % 2 == 0)
        common_bits = (
            np.bitwise_and.reduceat(bits, first_child) for bits in (ones, zeros)
        )
        levels.append(_TreeLevel(*common_bits, np.append(first_child, len(ones))))
        sizes = (sizes + 1) // 2
    return levels


def _find_close_leaf_pairs(
    levels: list[_TreeLevel], a: np.ndarray, b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf pairs within ``max_distance``, searching root pairs depth-first in bounded batches."""
    stack = [(len(levels) - 1, a, b)]
    while stack:
        height, a, b = stack.pop()
        ones, zeros, first_child = levels[height]
        is_close = (
            np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b]) <= max_distance
        )
        a, b = a[is_close], b[is_close]
        if height == 0:
            yield a, b
            continue
        children_a = first_child[a] + [[0], [0], [1], [1]]
        children_b = first_child[b] + [[0], [1], [0], [1]]
        is_valid = (
            (children_a < first_child[a + 1])
            & (children_b < first_child[b + 1])
            & (children_a <= children_b)
        )
        a, b = children_a[is_valid], children_b[is_valid]
        chunks = (
            slice(start, start + _PAIRS_PER_BATCH)
            for start in range(0, len(a), _PAIRS_PER_BATCH)
        )
        stack += [(height - 1, a[chunk], b[chunk]) for chunk in chunks]


def _union_components(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each leaf pair in place, using union-find with path compression."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != (grandparents := parents[parents])).any():
            parents[:] = grandparents


def _search_runs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search each run against its ``others``, or against itself if ``others`` is null."""
    for batch in rebatch_by_bytes(batches, _SEARCH_BATCH_BYTES):
        runs = pa.concat_arrays([batch["members"], batch["others"].drop_null()])
        members = runs.flatten().to_numpy()
        levels = _build_trees(members.view(np.uint64), runs.value_lengths().to_numpy())
        left_roots = np.arange(len(batch))
        is_paired = batch["others"].is_valid().to_numpy(zero_copy_only=False)
        right_roots = np.where(
            is_paired, len(batch) + np.cumsum(is_paired) - 1, left_roots
        )

        parents = np.arange(len(members))
        for a, b in _find_close_leaf_pairs(
            levels, left_roots, right_roots, max_distance
        ):
            _union_components(parents, a, b)
        is_linked = np.bincount(parents)[parents] > 1
        yield pa.record_batch(
            {"fingerprint": members[is_linked], "hub": members[parents[is_linked]]}
        )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    run_length: int = RUN_LENGTH,
    n_blocks: int | None = None,
) -> DataFrame:
    """Return (``fingerprint``, ``hub``) edges that link fingerprints within ``max_distance``.

    The edges form exactly the same connected components as the full set of matching pairs.

    ``fingerprints`` must be distinct, and is read several times. Unmatched fingerprints are
    omitted. Each task reduces its pairs to one representative (``hub``) per component, so output
    for a dense cluster scales with its members rather than its pairs. ``n_blocks`` defaults to
    :func:`choose_block_count`.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    if n_blocks is None:
        n_blocks = choose_block_count(fingerprints.count(), max_distance, run_length)
    if not max_distance < n_blocks <= 64:
        raise ValueError("blocks must be above max_distance and at most 64")
    split_runs = _bucket_with_gray_rank(
        fingerprints, _build_block_masks(n_blocks, max_distance)
    ).mapInArrow(
        partial(_split_into_runs, length=run_length),
        "bucket long, run long, whole boolean, ones long, zeros long, members array<long>",
    )
    runs = materialize_as_parquet(split_runs, "gray_runs")
    members = runs.select("bucket", "run", "members")
    cross_run = (
        _find_candidate_run_pairs(runs, max_distance)
        .join(members, ["bucket", "run"])
        .join(members.toDF("bucket", "other_run", "others"), ["bucket", "other_run"])
    )
    within_run = members.where(F.size("members") > 1)
    candidates = cross_run.unionByName(within_run, allowMissingColumns=True).select(
        "members", "others"
    )
    links = candidates.mapInArrow(
        partial(_search_runs, max_distance=max_distance), "fingerprint long, hub long"
    )
    return materialize_as_parquet(links, "fingerprint_links")
