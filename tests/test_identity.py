"""Tests for product entity resolution. All titles and URLs are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict

from shelfmart.matching.identity import resolve_products
from shelfmart.schemas import NAME_COLUMN
from shelfmart.sources.tables import read_table
from tests.builders import feed
from tests.comparison import assert_rows_equal

KETTLE = "Acme K1 Kettle, 1.7L, Red"


def listing(
    name: str | None, page: str | None = "p", picture: str | None = "i", **others
) -> dict:
    return {"product_name": name, "product_url": page, "image_url": picture} | others


def group_names_by_product(resolved_df) -> list[list[str]]:
    names_by_product = defaultdict(list)
    for row in resolved_df.collect():
        names_by_product[row.product_id].append(row.product_name)
    return sorted(map(sorted, names_by_product.values()))


def test_merges_noisy_titles_but_not_variants_or_similar_products(spark):
    matching_listings = [
        listing(KETTLE),
        listing(f"Sponsored Ad - {KETTLE}", None, None),
        listing(f"#1 BEST SELLER {KETTLE.upper()} ★", "other page", "other picture"),
        listing("\tAcme K1  Kettle 1.7 L Red | Bestseller"),
        listing(f"{KETTLE} (New Model)", "p?slot=3", "i#large"),
        listing(f"{KETTLE} - Unsponsored Review Pick"),
    ]
    distinct_listings = [
        listing("Acme K1 Kettle, 1.7L, Blue"),
        listing("Acme K1 Kettle, 17L, Red"),
        listing("Acme K1+ Kettle, 1.7L, Red"),
        listing("Acme K2 Kettle, 1.7L, Red"),
        listing(f"{KETTLE} (2-Pack)"),
        listing(f"{KETTLE} (Matte)", picture="other picture"),
        listing("★"),
        listing("☆"),
    ]
    resolved_df = resolve_products(
        feed(
            spark,
            [*matching_listings, *distinct_listings, listing(None), listing("  ")],
        )
    )
    expected = [
        sorted(row[NAME_COLUMN] for row in matching_listings),
        *([row[NAME_COLUMN]] for row in distinct_listings),
    ]
    assert group_names_by_product(resolved_df) == sorted(expected)


def test_variant_or_conflicting_title_suffixes_prevent_merging(spark):
    distinct_names = [
        "Acme Tee (Small)",
        "Acme Tee (Large)",
        "Acme Mug - Red",
        "Acme Mug - Blue",
    ]
    distinct_names += [
        "Acme Mug (Twin Pack)",
        "Acme Cap",
        "Acme Cap (XL)",
        "Tea (Mint)",
        "Tea (Lemon)",
    ]
    matching_names = ["Acme Pan", "Acme Pan (Dishwasher Safe)"]
    resolved_df = resolve_products(
        feed(spark, map(listing, distinct_names + matching_names))
    )
    assert group_names_by_product(resolved_df) == sorted(
        [matching_names, *([name] for name in distinct_names)]
    )


def test_master_record_has_canonical_name_and_latest_valid_values(spark):
    def make_observation(name, collected_at, price, category):
        return listing(
            name,
            collected_at=collected_at,
            current_discounted_price=price,
            category=category,
        )

    rows = [
        make_observation(KETTLE, "2025-08-01", "$30", "Tech"),
        make_observation(KETTLE, "not a date", "$99", "Toys"),
        make_observation(KETTLE.lower(), "2025-10-01", "$0.00", " "),
        *[
            make_observation(
                f"{KETTLE} [SPONSORED]", "2025-09-01", "$25.50 (3 offers)", "Home"
            )
        ]
        * 5,
    ]
    resolved_df = resolve_products(feed(spark, rows))
    actual_df = resolved_df.select(
        "master_name", "category", "latest_price", "names", "listings"
    )
    assert_rows_equal(actual_df, [(KETTLE, "Home", 25.5, 3, 8)] * 3)


def test_resolves_shop_feed_by_model_colour_and_pack_size(spark, shop_archive):
    def extract_product_key(name: str) -> tuple:
        model = re.search(
            r"(\w{6})\s+(?:basic|lite|max|pro|plus|classic)\b", name.lower()
        )[1]
        colours = "amber|black|grey|navy|olive|red|rosé|sand|silver|teal|white"
        return model, *re.findall(rf"\b(?:{colours}|\d(?=.pack))\b", name.lower())

    raw_df = read_table(spark, shop_archive, "raw_listings")
    names_by_key = defaultdict(set)
    for (name,) in (
        raw_df.select(NAME_COLUMN).where(f"trim({NAME_COLUMN}) <> ''").collect()
    ):
        names_by_key[extract_product_key(name)].add(name.strip(" "))
    assert group_names_by_product(resolve_products(raw_df)) == sorted(
        map(sorted, names_by_key.values())
    )
