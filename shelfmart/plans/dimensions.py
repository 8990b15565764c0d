"""Product dimensions with a unique key, so joins neither duplicate nor drop fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.hashing import row_hash
from shelfmart.functions.listings import has_product_name
from shelfmart.operators.joins import join_groups, union_all
from shelfmart.operators.star import split_star
from shelfmart.schemas import DIM_PRODUCT, FACT_SALES, NAME_COLUMN
from shelfmart.workspace import materialize_with_stats

# A surrogate key is a hash followed by a few bits that resolve hash collisions.
_KEY_BITS = 63
_HASH_BITS = 55


def upsert_dim_product(dim_product: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per product name in either input, with its latest non-null category.

    Observations without a timestamp count as the oldest, and ties resolve to the smallest category.
    A product with no observed category keeps its ``previous_category``, which is its smallest
    category in the existing dimension.
    """
    existing_df = dim_product.select(
        NAME_COLUMN, F.col("category").alias("_stored"), F.lit(1).alias("_known")
    )
    newest_first = F.struct(
        F.col("collected_at").isNull(),
        -F.unix_micros("collected_at"),
        F.col("category"),
    )
    sort_key = F.when(F.col("category").isNotNull(), newest_first)
    updates_df = observations.select(NAME_COLUMN, sort_key.alias("_seen"))
    previous_category = F.min("_stored")
    category = F.coalesce(F.min("_seen")["category"], previous_category)
    change_type = (
        F.when(F.count("_known") == 0, "inserted")
        .when(category.eqNullSafe(previous_category), "unchanged")
        .otherwise("updated")
    )
    return (
        union_all([existing_df, updates_df])
        .where(has_product_name())
        .groupBy(NAME_COLUMN)
        .agg(
            category.alias("category"),
            previous_category.alias("previous_category"),
            change_type.alias("change_type"),
        )
    )


def _hashed_key(hash_bits: int) -> Column:
    hash_prefix = F.shiftrightunsigned(row_hash(DIM_PRODUCT.columns), 64 - hash_bits)
    return F.shiftleft(hash_prefix, _KEY_BITS - hash_bits)


def build_star_with_surrogate_keys(
    zone_df: DataFrame, hash_bits: int = _HASH_BITS
) -> tuple[DataFrame, DataFrame]:
    """Return the product dimension and fact table, linked by a surrogate ``product_key``.

    Keys depend only on the set of (name, category) pairs, never on row order or partitioning.
    Fact keys are computed per row, with a lookup only for the rare hash collisions, so the fact
    table is not shuffled.
    """
    natural_key = list(DIM_PRODUCT.columns)
    key_hash = _hashed_key(hash_bits)
    collision_index = (
        F.row_number().over(Window.partitionBy(key_hash).orderBy(*natural_key)) - 1
    )
    offset = F.when(
        collision_index < 2 ** (_KEY_BITS - hash_bits), collision_index
    ).otherwise(F.raise_error("too many products share one hash"))
    has_offset = F.col("_offset") > 0
    products_df, stats = materialize_with_stats(
        split_star(zone_df).dim_product.withColumn("_offset", offset),
        counted=has_offset,
    )

    product_key = (key_hash + F.coalesce("_offset", F.lit(0))).alias("product_key")
    fact_df = join_groups(
        zone_df, stats.join_side(products_df.where(has_offset)), natural_key, "left"
    )
    measures = [name for name in FACT_SALES.columns if name != NAME_COLUMN]
    return products_df.select(*natural_key, product_key), fact_df.select(
        product_key, *measures
    )
