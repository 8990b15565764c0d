"""Main-text extraction from web pages using a site style tree built per host.

A site's template has the same structure and text on every page, while its articles vary. The DOM
trees are merged node by node, each node's importance is computed from its style and content
entropy, and low-importance subtrees are pruned from every page. See Yi, Liu and Li,
"Eliminating noisy information in web pages for data mining" (2003).

Entropy alone cannot distinguish articles from rotating ads or reader comments, which vary just as
much. Content is therefore also penalized by its fraction of link text and boilerplate markup.

Pages are parsed once. The tree is a table built by aggregating hashes, so a host need not fit in
one task. Noise nodes are computed once per distinct layout and joined back to the pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmart.llm.batches import rebatch_by_bytes
from shelfmart.llm.page_outline import Node, parse_page_outline, stable_id
from shelfmart.llm.rows import deduplicate_by_key, text_or_empty
from shelfmart.operators.joins import join_groups
from shelfmart.workspace import materialize_as_parquet

IMPORTANCE_THRESHOLD = 0.3
MIN_PAGES = 3

_BATCH_BYTES = 4 << 20
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_NODE_TYPE = pa.struct(
    {
        "path": pa.list_(pa.int64()),
        "style": pa.int64(),
        "contents": pa.list_(pa.int64()),
        "chars": pa.int64(),
        "own_chars": pa.int64(),
        "has_title": pa.bool_(),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.int64(),
        "layout": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "blocks": pa.list_(pa.struct({"node": pa.int64(), "text": pa.string()})),
    }
)


def _serialize_node(node: Node) -> tuple:
    style = stable_id(",".join(node.layout))
    return (
        node.path,
        style,
        sorted(node.contents),
        node.chars,
        node.own_chars,
        node.has_title,
    )


def _build_outline_row(page: dict) -> tuple:
    parsed_nodes, blocks = parse_page_outline(
        page["html"], stable_id(page["host"].lower() or page["html"])
    )
    nodes = list(map(_serialize_node, parsed_nodes))
    layout = stable_id(
        repr([(node.path[-1], node.has_title) for node in parsed_nodes if node.chars])
    )
    return page["page_id"], page["url"], stable_id(repr(nodes)), layout, nodes, blocks


def _parse_outline_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        yield pa.record_batch(
            list(zip(*map(_build_outline_row, batch.to_pylist()))), _OUTLINE_SCHEMA
        )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into an outline and materialize the result.

    Duplicates within a site share a ``digest``. Pages with text in the same nodes share a ``layout``.
    """
    parsed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1).alias("host"),
        text_or_empty("html"),
    ).mapInArrow(_parse_outline_batches, from_arrow_schema(_OUTLINE_SCHEMA))
    return materialize_as_parquet(parsed, "page_outlines", compression="zstd")


def _explode_nodes_per_key(outlines: DataFrame, key: str) -> DataFrame:
    """Deduplicate pages by ``key`` and explode them to one row per node."""
    deduplicated = deduplicate_by_key(outlines.select(key, "nodes"), key)
    return deduplicated.select(key, F.inline("nodes")).withColumn(
        "node", F.element_at("path", -1)
    )


def _aggregate_node_entropy(page_nodes: DataFrame, min_pages: int) -> DataFrame:
    """Compute each node's style entropy and one minus the mean entropy of its blocks across pages.

    Both entropies are normalized by that of a uniform distribution over the node's pages.
    """
    count, pages = F.col("count"), F.col("pages")
    char_sums = [F.sum(name).alias(name) for name in ("chars", "own_chars")]
    style_stats = (
        page_nodes.groupBy("node", "path", "style")
        .agg(F.count("*").alias("count"), *char_sums)
        .groupBy("node", "path")
        .agg(
            F.sum(count).alias("pages"),
            F.sum(count * F.log(count)).alias("sameness"),
            *char_sums,
        )
    )
    block_stats = (
        page_nodes.select("node", F.explode("contents").alias("block"))
        .groupBy("node", "block")
        .count()
        .groupBy("node")
        .agg(F.avg(F.log(count)).alias("spread"))
    )

    def score_diversity(mean_log_count: Column, default: float) -> Column:
        normalized = F.round(1 - mean_log_count / F.log(pages), 9)
        return F.when(pages >= max(min_pages, 2), normalized).otherwise(default)

    own_chars_ratio = F.try_divide("own_chars", "chars")
    return style_stats.join(block_stats, "node", "left").select(
        "node",
        "path",
        "pages",
        "chars",
        "own_chars",
        score_diversity(F.col("sameness") / pages, 0.0).alias("presentation"),
        (score_diversity(F.col("spread"), 1.0) * own_chars_ratio).alias("content"),
    )


def build_style_tree(outlines: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return one row per site node whose subtree contains text, with scores from 0 to 1.

    ``presentation`` and ``content`` score the node itself, and ``importance`` scores its subtree:
    ``1 - importance`` is ``1 - presentation`` times the mean of ``1 - content`` and each child's
    ``1 - importance``, weighted by ``own_chars``. Nodes on fewer than ``min_pages`` pages are
    treated as diverse. Pages are deduplicated so a repeated article is not mistaken for template.
    """
    nodes = materialize_as_parquet(
        _aggregate_node_entropy(_explode_nodes_per_key(outlines, "digest"), min_pages),
        "style_nodes",
    )
    path = F.posexplode("path").alias("depth", "node")
    leaf = F.col("node").alias("leaf")
    text_ancestors = nodes.where(F.col("chars") > 0).select(
        leaf, "own_chars", "content", path
    )
    leaf_to_root_window = Window.partitionBy("leaf").orderBy(F.desc("depth"))
    noise_score = (1 - F.col("content")) * F.product(1 - F.col("presentation")).over(
        leaf_to_root_window
    )
    mean_noise_score = F.try_divide(
        F.sum(F.col("lack") * F.col("own_chars")), F.sum("own_chars")
    )
    importance = F.zeroifnull(F.round(1 - mean_noise_score, 9))
    subtree_scores = (
        text_ancestors.join(nodes.select("node", "presentation"), "node")
        .withColumn("lack", noise_score)
        .groupBy("node")
        .agg(importance.alias("importance"), F.max("content").alias("best_content"))
    )
    return materialize_as_parquet(nodes.join(subtree_scores, "node"), "style_tree")


def _classify_nodes(tree: DataFrame, threshold: float) -> DataFrame:
    """Return each text node's ``weight``, noise flag (``dull``) and enclosing noisy ``branches``."""
    site = F.col("path")[0].alias("site")
    roots = tree.where(F.size("path") == 1)
    cutoffs = roots.select(site, (threshold * F.col("best_content")).alias("cutoff"))
    with_cutoff = join_groups(tree.select("*", site), cutoffs, ["site"])
    noisy_branches = with_cutoff.where(F.col("importance") < F.col("cutoff")).select(
        F.col("node").alias("branch")
    )
    weight = F.col("content") * F.col("chars") / F.col("pages")
    is_noise = (F.col("content") < F.col("cutoff")) | (F.col("own_chars") == 0)
    return (
        with_cutoff.where(F.col("chars") > 0)
        .withColumn("ancestor", F.explode("path"))
        .join(noisy_branches, F.col("ancestor") == F.col("branch"), "left")
        .groupBy("node", weight.alias("weight"), is_noise.alias("dull"))
        .agg(F.collect_list("branch").alias("branches"))
    )


def _find_noise_nodes(outlines: DataFrame, classified_nodes: DataFrame) -> DataFrame:
    """Return the text nodes to remove per layout, omitting layouts that have none.

    A low-importance subtree is pruned entirely unless it contains the page's title or its
    highest-weight text. This protects the wrapper of a short article in a large template.
    """
    weight = F.when(~F.col("dull"), F.struct("weight", "node"))
    title_paths = F.flatten(
        F.collect_list(F.when(F.col("has_title") & ~F.col("dull"), F.col("path")))
    )
    protected_nodes = F.concat(
        F.coalesce(F.max_by("path", weight), F.array()), title_paths
    )

    def should_remove(text_node: Column) -> Column:
        return text_node.dull | (
            F.size(F.array_except(text_node.branches, "spared")) > 0
        )

    text_nodes = _explode_nodes_per_key(outlines, "layout").where(F.col("chars") > 0)
    return (
        join_groups(text_nodes, classified_nodes, ["node"])
        .groupBy("layout")
        .agg(
            protected_nodes.alias("spared"),
            F.collect_list(F.struct("node", "dull", "branches")).alias("texts"),
        )
        .select("layout", F.filter("texts", should_remove)["node"].alias("noise"))
        .where(F.size("noise") > 0)
    )


def extract_main_text(
    pages: DataFrame,
    threshold: float = IMPORTANCE_THRESHOLD,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Text is removed if its importance is below ``threshold`` times
    the site's highest content score, so a site of near-duplicates keeps its articles.

    Null HTML yields empty text, and malformed HTML is parsed on a best-effort basis. A page without
    a host is treated as its own site. Rows with null or duplicate ids and duplicate rows each
    produce an output row. Other columns are ignored.
    """
    outlines = parse_page_outlines(pages)
    classified_nodes = _classify_nodes(build_style_tree(outlines, min_pages), threshold)
    noise = materialize_as_parquet(
        _find_noise_nodes(outlines, classified_nodes), "page_noise"
    )
    noise_node_ids = F.coalesce("noise", F.array())
    main_blocks = F.filter(
        "blocks", lambda block: ~F.array_contains(noise_node_ids, block.node)
    )
    return (
        outlines.join(noise, "layout", "left")
        .select("page_id", "url", F.array_join(main_blocks["text"], "\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
