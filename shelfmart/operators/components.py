"""Connected components by graph contraction.

In each iteration, every task computes the local components of its partition's edges, every node is
merged into the lowest-ranked node that any task connected it to, and only edges between the
remaining nodes are kept. Nodes are ranked by hash, so the graph shrinks by a constant factor per
iteration regardless of topology, even if no two edges in a partition share a node. See Bögeholz,
Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.joins import join_groups
from shelfmart.schemas import build_schema
from shelfmart.workspace import materialize_as_parquet

# Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
_MAX_CONCURRENT_BATCHES = 100


def _min_by_hash(col_name: str) -> Column:
    return F.min(F.struct(F.xxhash64(col_name), col_name))[col_name]


def _replace_with_parents(
    df: DataFrame, col_name: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in ``col_name`` with its parent, if it has one."""
    lookup = parents.select(
        F.col("node").alias(col_name), F.col("parent").alias("_parent")
    )
    remapped_df = df.join(lookup, col_name, "left").withColumn(
        col_name, F.coalesce("_parent", col_name)
    )
    return remapped_df.select(*df.columns)


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_as_parquet(
        ordered.where(F.col("a") != F.col("b")).distinct(), "edges"
    )


def _choose_parents(edges: DataFrame) -> DataFrame:
    """Assign a lower-ranked ``parent`` in the same component to each node with such a neighbour."""

    # Nested so that executors do not need to import this package.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_CONCURRENT_BATCHES)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [table["rank_a"], table["rank_b"]]
            )
            rank_order = np.argsort(ranks)
            nodes = endpoints.dictionary.take(rank_order)
            pairs = np.argsort(rank_order)[endpoints.indices]

            roots = np.arange(len(nodes))
            pairs = pairs.reshape(2, -1)
            while (pairs[0] != pairs[1]).any():
                np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                pairs = roots[pairs]
            yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})

    node_type = edges.schema["a"].dataType
    return materialize_as_parquet(
        edges.withColumns({"rank_a": F.xxhash64("a"), "rank_b": F.xxhash64("b")})
        .mapInArrow(find_local_roots, build_schema(node=node_type, root=node_type))
        .where(F.col("node") != F.col("root"))
        .groupBy("node")
        .agg(_min_by_hash("root").alias("parent")),
        "parents",
    )


def connected_components(
    df: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Return one row per distinct node, with its component's representative in ``component``.

    Nodes are connected if they share a ``link_cols`` key, directly or transitively. Keys that
    contain a null connect nothing. A key shared by ``n`` nodes produces ``n - 1`` edges to one hub
    node rather than all pairs. ``df`` is scanned several times.
    """
    linked_df = df.dropna(subset=list(link_cols))
    hubs = (
        linked_df.groupBy(*link_cols)
        .agg(_min_by_hash(node_col).alias("b"), F.count("*").alias("_members"))
        .where(F.col("_members") > 1)
    )
    edges = _distinct_edges(
        join_groups(linked_df, hubs, link_cols).withColumnRenamed(node_col, "a")
    )

    parent_maps = []
    while not edges.isEmpty():
        parent_maps.append(_choose_parents(edges))
        edges = _distinct_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "a", parent_maps[-1]), "b", parent_maps[-1]
            )
        )

    components = df.select(node_col).distinct().withColumn("component", F.col(node_col))
    for parents in parent_maps:
        components = _replace_with_parents(components, "component", parents)
    return components
