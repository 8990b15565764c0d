"""Tests for SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from shelfmart.llm import queries
from shelfmart.llm.gray_index import RUN_LENGTH, choose_block_count, link_fingerprints
from shelfmart.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

HASH_MODULUS = 2**64


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bit_strings)] for bits in zip(*bit_strings)
        ),
        2,
    )


def find_connected_components(edges) -> dict[int, frozenset]:
    components = defaultdict(frozenset)
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int):
    pairs = combinations(fingerprints, 2)
    return (
        (a, b) for a, b in pairs if ((a ^ b) % HASH_MODULUS).bit_count() <= max_distance
    )


def test_corpus_groups_match_brute_force(spark, shop_archive, corpus_texts):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in corpus_texts.items()}
    min_id_by_hash = {hashes[doc_id]: doc_id for doc_id in sorted(hashes, reverse=True)}
    components = find_connected_components(find_near_duplicate_pairs(min_id_by_hash, 3))
    component_ids = {
        value: min(map(min_id_by_hash.get, components[value] or [value]))
        for value in min_id_by_hash
    }
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in hashes.items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, shop_archive), expected)


@pytest.mark.parametrize(
    ("distance", "run_length", "blocks"),
    [
        (3, 4096, None),
        (3, 7, None),
        (6, 50, None),
        (3, 4096, 5),
        (3, 7, 6),
        (0, 7, None),
    ],
)
def test_index_components_match_brute_force_with_skewed_buckets(
    spark, distance, run_length, blocks
):
    rng = random.Random(distance)
    values = {0, HASH_MODULUS - 1, HASH_MODULUS // 2}
    for _ in range(400):
        value = rng.getrandbits(rng.choice([20, 48, 64]))
        for _ in range(3):
            values.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
    signed_values = [
        (value + HASH_MODULUS // 2) % HASH_MODULUS - HASH_MODULUS // 2
        for value in values
    ]
    fingerprints_df = make_df(spark, zip(signed_values), "fingerprint long")
    edges = link_fingerprints(fingerprints_df, distance, run_length, blocks).collect()
    assert find_connected_components(edges) == find_connected_components(
        find_near_duplicate_pairs(signed_values, distance)
    )


@pytest.mark.parametrize(
    "n_fingerprints", [0, *(10**exponent for exponent in range(5, 13))]
)
def test_expected_bucket_size_stays_bounded_as_corpus_grows(n_fingerprints):
    n_blocks = choose_block_count(n_fingerprints, 3)
    assert (
        n_blocks <= 6
        and n_fingerprints / 2 ** (64 * (n_blocks - 3) / n_blocks) < 5 * RUN_LENGTH
    )


def test_assigns_fingerprint_and_component_to_edge_case_rows(spark):
    actual = group_near_duplicates(documents(spark, make_edge_case_rows())).collect()
    expected_hashes = [
        (doc_id, reference_simhash(text)) for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.fingerprint % HASH_MODULUS, row.component_id)
            for row in actual
        ],
        [(doc_id, value, doc_id if value else -2) for doc_id, value in expected_hashes],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(5000)
    short_text = generate_text(60, 1)
    rows = [
        (None, long_text),
        (5, long_text + " more"),
        (7, long_text.upper()),
        *[(7, short_text)] * 3,
    ]
    rows += [
        (None, generate_text(60, 2)),
        (None, generate_text(60, 3)),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], *rows[6:9]]
    )
