"""Resolve product families and master records from titles, product URLs and image URLs.

A family contains all listings linked by a product or image URL, including colour and pack variants.
A product is narrower: a single purchasable item, regardless of promotional text in its title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.hashing import fingerprint
from shelfmart.functions.listings import has_product_name
from shelfmart.functions.numbers import first_number
from shelfmart.functions.text import normalize_url, trim_to_null, words
from shelfmart.functions.times import iso_instant
from shelfmart.operators.components import connected_components
from shelfmart.operators.joins import join_groups
from shelfmart.schemas import NAME_COLUMN, PRICE_COLUMN, URL_COLUMNS
from shelfmart.workspace import materialize_as_parquet

# Badges that the shop adds to titles: "Sponsored Ad", "SPONSORED", "#1 Best Seller", "Bestseller".
_BADGE_PATTERN = r"(?iU)(?:#\d+\s*)?\b(?:best\s*seller|sponsored(?:\s+ad)?)\b"

# A title suffix without digits, in brackets or after a dash or pipe: "(New Model)", "- Top Pick".
_TITLE_SUFFIX_PATTERN = r"(?U)(?:\([^()\d]*\)|\[[^\[\]\d]*\]|\s[-|]\s[^\d,|-]*+)\W*+\z"

# Keywords that classify a suffix as a variant (size, colour or pack) or as promotional.
_VARIANT_WORDS = (
    "mini small medium large big compact tall short long wide narrow slim xs s m l xl xxl size "
    "black white grey gray silver gold red pink orange yellow green blue navy teal purple brown "
    "beige colour color single double twin triple pair pack multipack set bundle dozen"
).split()
_PROMOTIONAL_WORDS = (
    "new latest top pick choice popular favourite favorite deal sale offer".split()
)

_TITLE_TOKEN_PATTERN = r"\p{Nd}+(?:[./]\p{Nd}+)*+|[\p{L}\p{M}]+|\+"


def cluster_product_families(raw_listings: DataFrame) -> DataFrame:
    """Return each name with its family's size and lexicographically smallest name.

    Families are the connected components of names that share a product URL or an image URL.
    """
    edges = materialize_as_parquet(
        raw_listings.select(
            trim_to_null(NAME_COLUMN).alias(NAME_COLUMN),
            *(normalize_url(c).alias(c) for c in URL_COLUMNS),
        )
        .where(has_product_name())
        .unpivot(NAME_COLUMN, None, "kind", "url")
        .distinct(),
        "links",
    )
    names = materialize_as_parquet(
        connected_components(edges, NAME_COLUMN, ["kind", "url"]), "families"
    )
    families = names.groupBy("component").agg(
        F.min(NAME_COLUMN).alias("family_name"), F.count("*").alias("family_size")
    )
    return join_groups(names, families, ["component"]).drop("component")


def _normalize_title(title: Column) -> Column:
    """Reduce a title to its ordered words and numbers, keeping 1.7L vs 17L and 6 vs 6+ distinct."""
    normalized = F.array_join(
        F.regexp_extract_all(F.lower(title), F.lit(_TITLE_TOKEN_PATTERN), 0), " "
    )
    return F.coalesce(F.nullif(normalized, F.lit("")), F.col(NAME_COLUMN))


def _latest_non_null(timestamp: Column, value: Column) -> Column:
    """Aggregate to the latest non-null ``value`` and its timestamp, as a re-aggregatable struct."""
    return F.max(
        F.when(value.isNotNull(), F.struct(timestamp.alias("at"), value.alias("value")))
    )


def _summarize_listings(raw_listings: DataFrame) -> DataFrame:
    """Aggregate listings by name and URLs, adding the normalized ``title`` and ``stem``."""
    timestamp = F.col("instant")
    price = F.col("price")
    name_without_badges = F.regexp_replace(NAME_COLUMN, _BADGE_PATTERN, "")
    return (
        raw_listings.select(
            trim_to_null(NAME_COLUMN).alias(NAME_COLUMN),
            *(normalize_url(name).alias(name) for name in URL_COLUMNS),
            trim_to_null("category").alias("category"),
            iso_instant(F.trim("collected_at")).alias("instant"),
            first_number(F.col(PRICE_COLUMN)).alias("price"),
        )
        .where(has_product_name())
        .groupBy(NAME_COLUMN, *URL_COLUMNS)
        .agg(
            F.count("*").alias("listings"),
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
            _latest_non_null(timestamp, F.col("category")).alias("category"),
            _latest_non_null(timestamp, F.when(price > 0, price)).alias("latest_price"),
        )
        .withColumn("title", _normalize_title(name_without_badges))
        .withColumn(
            "stem",
            _normalize_title(
                F.regexp_replace(name_without_badges, _TITLE_SUFFIX_PATTERN, "")
            ),
        )
        .withColumn(
            "remark",
            words(F.regexp_extract(name_without_badges, _TITLE_SUFFIX_PATTERN, 0)),
        )
    )


def _build_match_candidates(summaries: DataFrame) -> DataFrame:
    """Return titles with their URLs and ``stem``, keeping the suffix if it may denote a variant."""
    has_variant_word = F.arrays_overlap("remark", F.lit(_VARIANT_WORDS))
    is_promotional = F.arrays_overlap("remark", F.lit(_PROMOTIONAL_WORDS))
    is_descriptive = has_variant_word | (
        (F.col("title") != F.col("stem")) & ~is_promotional
    )
    has_multiple_titles = (F.min("title") != F.max("title")).alias("rivalled")
    stems = summaries.where(is_descriptive).groupBy("stem").agg(has_multiple_titles)
    is_variant = has_variant_word | (is_descriptive & F.col("rivalled"))
    stem = F.when(is_variant, F.col("title")).otherwise(F.col("stem")).alias("stem")
    return join_groups(summaries, stems, ["stem"], "left").select(
        "title", stem, *URL_COLUMNS
    )


def _history_aggregates() -> list[Column]:
    return [
        F.sum("listings").alias("listings"),
        F.min("first_seen").alias("first_seen"),
        *(
            F.max(name).alias(name)
            for name in ("last_seen", "category", "latest_price")
        ),
    ]


def resolve_products(raw_listings: DataFrame) -> DataFrame:
    """Return one row per name with its resolved product id and master record.

    Two names match if their titles are equal ignoring badges, case and punctuation, or if they
    differ only in a suffix and share both a product URL and an image URL. Any other difference,
    such as a model code, indicates a separate product, even with a shared URL. So does a suffix
    that specifies a size, colour or pack, or a non-promotional suffix when the same stem also
    occurs with another descriptive suffix, such as "(Mint)" and "(Lemon)".

    The master name is the most frequent spelling of the shortest title, preferring names without
    badges. Category and price are the latest non-null values across all of the product's names.
    """
    summaries = materialize_as_parquet(_summarize_listings(raw_listings), "appearances")
    edges = materialize_as_parquet(_build_match_candidates(summaries), "title_links")
    products = connected_components(edges, "title", ["stem", *URL_COLUMNS])
    names = materialize_as_parquet(
        summaries.groupBy(NAME_COLUMN, "title")
        .agg(*_history_aggregates())
        .transform(join_groups, products, ["title"]),
        "names",
    )
    sort_keys = [F.length("title"), F.col(NAME_COLUMN).rlike(_BADGE_PATTERN)]
    canonical_name = F.min(
        F.struct(*sort_keys, -F.col("listings"), NAME_COLUMN, "title")
    )
    master_records = (
        names.groupBy("component")
        .agg(
            canonical_name.alias("plainest"),
            F.count("*").alias("names"),
            *_history_aggregates(),
        )
        .select(
            "component",
            F.hex(fingerprint("plainest.title")).alias("product_id"),
            F.col("plainest")[NAME_COLUMN].alias("master_name"),
            F.col("category.value").alias("category"),
            F.col("latest_price.value").alias("latest_price"),
            "first_seen",
            "last_seen",
            "names",
            "listings",
        )
    )
    return join_groups(
        names.select(NAME_COLUMN, "component"), master_records, ["component"]
    ).drop("component")
