"""Jaccard similarity self-join on token sets, using prefix filtering to avoid a cross join.

Tokens are sorted by ascending frequency. Similar sets differ in few tokens, so their first few
shared tokens must appear near the start of both. Each set gets a signature for every token
sequence that could be that shared prefix, and only sets with a matching signature are compared.
There are no false negatives, and since a signature combines several rare tokens, few candidates
are false positives. See Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.hashing import fingerprint
from shelfmart.functions.numbers import integer_divide
from shelfmart.operators.joins import join_groups
from shelfmart.workspace import materialize_as_parquet

# Maximum unmatched tokens per set for each signature length; each yields under 64 signatures.
_SLACK_BY_SIGNATURE_LENGTH = {4: 3, 3: 5, 2: 9}


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ``fraction * size``, rounded up."""
    return integer_divide(
        size * fraction.numerator + fraction.denominator - 1, fraction.denominator
    )


def _min_overlap(size_a: Column, size_b: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(size_a + size_b, threshold / (1 + threshold))


def _signature_length(size: Column, threshold: Fraction) -> Column:
    """Return the signature length used to match a set against sets of equal or larger size."""
    slack = size - _ceil_fraction(size, threshold)
    lengths = (
        F.when(slack <= max_slack, length)
        for length, max_slack in _SLACK_BY_SIGNATURE_LENGTH.items()
    )
    return F.least(F.coalesce(*lengths, F.lit(1)), _min_overlap(size, size, threshold))


def _encode_sets(token_sets: DataFrame) -> DataFrame:
    """Encode each distinct set as its ``size`` and the hashes of tokens shared with other rows.

    Each shared token also sets one bit in the 64-bit ``bits`` bitmap. The Hamming distance between
    two bitmaps is a lower bound on the number of differing tokens, which prunes most pairs without
    comparing their tokens.
    """
    tokens = token_sets.withColumn("size", F.size("words")).withColumn(
        "word", F.explode("words")
    )
    tokens = tokens.withColumn("word", F.xxhash64("word"))
    shared_tokens = tokens.groupBy("word").count().where(F.col("count") > 1)
    return (
        join_groups(tokens, shared_tokens, ["word"])
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_set(F.struct("count", "word")))["word"].alias(
                "shared"
            ),
            F.bit_or(F.expr("shiftleft(1L, int(word & 63))")).alias("bits"),
        )
    )


def _generate_signatures(
    encoded_sets: DataFrame, length: Column, min_overlap: Column
) -> DataFrame:
    """Generate every ``length``-token signature that still allows ``min_overlap`` shared tokens.

    ``reach`` is the maximum possible overlap if the signature holds the first shared tokens.
    """
    signatures = (
        encoded_sets.withColumn("length", length)
        .withColumn("spare", (F.size("shared") - min_overlap).cast("int"))
        .where(F.col("spare") >= 0)
        .withColumns({"skipped": F.lit(0), "run": F.lit(0).cast("bigint")})
    )
    for position in range(max(_SLACK_BY_SIGNATURE_LENGTH)):
        is_incomplete = F.col("length") > position
        max_skipped = F.when(is_incomplete, F.col("spare")).otherwise(F.col("skipped"))
        token = F.when(is_incomplete, F.get("shared", F.col("skipped") + position))
        signatures = signatures.withColumn(
            "skipped", F.explode(F.sequence("skipped", max_skipped))
        )
        signatures = signatures.withColumn("run", F.xxhash64("run", token))
    max_overlap = F.size("shared") - F.col("skipped")
    return signatures.select(
        "run", "set_id", "size", "bits", max_overlap.alias("reach")
    )


def _find_candidate_pairs(encoded_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of distinct sets, where ``set_b`` is at least as large as ``set_a``."""
    size = F.col("size")
    min_match_size = _ceil_fraction(size, threshold)
    lengths = F.transform(
        F.sequence(min_match_size, size), lambda n: _signature_length(n, threshold)
    )
    signatures_a = _generate_signatures(
        encoded_sets,
        _signature_length(size, threshold),
        _min_overlap(size, size, threshold),
    )
    signatures_b = _generate_signatures(
        encoded_sets, F.explode(F.array_distinct(lengths)), min_match_size
    )

    size_a, size_b = F.col("size_a"), F.col("size_b")
    min_overlap = _min_overlap(size_a, size_b, threshold)
    hamming_distance = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    # Spark estimates the signatures at their pre-explode size and might broadcast without the hint.
    return (
        signatures_a.toDF("run", "set_a", "size_a", "bits_a", "reach_a")
        .join(
            signatures_b.toDF("run", "set_b", "size_b", "bits_b", "reach_b").hint(
                "merge"
            ),
            "run",
        )
        .where(
            (size_a < size_b) | ((size_a == size_b) & (F.col("set_a") < F.col("set_b")))
        )
        .where(F.least("reach_a", "reach_b") >= min_overlap)
        .where(hamming_distance <= size_a + size_b - 2 * min_overlap)
        .select("set_a", "set_b")
        .distinct()
    )


def find_similar_pairs(
    df: DataFrame, name_col: str, tokens: Column, threshold: float
) -> DataFrame:
    """Return all pairs ``name_a`` < ``name_b`` whose Jaccard ``similarity`` meets the threshold.

    ``name_col`` must be unique, and ``tokens`` must be an array of distinct tokens. Rows without
    tokens are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    set_id = fingerprint(F.sort_array("words"))
    token_sets = materialize_as_parquet(
        df.select(name_col, tokens.alias("words")).withColumn("set_id", set_id),
        "word_sets",
    ).where(F.size("words") > 0)

    duplicate_sets = token_sets.groupBy("set_id").count().where(F.col("count") > 1)
    candidates = _find_candidate_pairs(
        materialize_as_parquet(_encode_sets(token_sets), "ordered_sets"),
        exact_threshold,
    ).union(duplicate_sets.select("set_id", "set_id"))
    overlap = F.size(F.array_intersect("words_a", "words_b"))
    size_a = F.size("words_a")
    size_b = F.size("words_b")
    return (
        candidates.join(token_sets.toDF("name_a", "words_a", "set_a"), "set_a")
        .join(token_sets.toDF("name_b", "words_b", "set_b"), "set_b")
        .where((F.col("set_a") != F.col("set_b")) | (F.col("name_a") < F.col("name_b")))
        .where(overlap >= _min_overlap(size_a, size_b, exact_threshold))
        .select(
            F.least("name_a", "name_b").alias("name_a"),
            F.greatest("name_a", "name_b").alias("name_b"),
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )
