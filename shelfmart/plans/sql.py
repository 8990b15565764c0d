"""DuckDB reference queries that compute the expected batch job output for tests."""

from shelfmart.operators.sql import (
    FACT_SELECT_LIST,
    WHOLE_FEED,
    ZONE_SELECT_LIST,
    clean_feed_sql,
)
from shelfmart.schemas import REQUIRED_FEED_COLUMNS
from shelfmart.sources.sql import CSV_RECORDS, STORED_STAR, stacked


def latest_per_month_sql(source_sql: str, id_column: str = "delivery_id") -> str:
    return f"""
    SELECT {ZONE_SELECT_LIST} FROM ({source_sql})
    QUALIFY rank() OVER (
        PARTITION BY crawl_year, crawl_month ORDER BY arrived_at DESC, {id_column} DESC) = 1"""


def overwrite_zone_months_sql(incoming_sql: str) -> str:
    return f"""
    SELECT {ZONE_SELECT_LIST} FROM (
        SELECT *, 0 AS newer FROM transformed_listings
        UNION ALL BY NAME SELECT *, 1 AS newer FROM ({incoming_sql}))
    QUALIFY newer = max(newer) OVER (PARTITION BY crawl_year, crawl_month)"""


def split_star_sql(zone_sql: str) -> str:
    return f"WITH zone_rows AS ({zone_sql})" + stacked(
        "SELECT DISTINCT product_name, category FROM zone_rows",
        "SELECT DISTINCT crawl_year, crawl_month FROM zone_rows",
        f"SELECT {FACT_SELECT_LIST} FROM zone_rows",
    )


CLEANED_DELIVERIES = clean_feed_sql(
    "FROM raw_listings JOIN deliveries USING (delivery_id)"
)

CLEAN_LISTINGS = clean_feed_sql(WHOLE_FEED)
CLEAN_INTO_ZONE = overwrite_zone_months_sql(CLEAN_LISTINGS)
REPLACE_DELIVERED_MONTHS = overwrite_zone_months_sql(
    latest_per_month_sql(CLEANED_DELIVERIES)
)
SPLIT_STAR = split_star_sql("FROM transformed_listings")
LOAD_WAREHOUSE = STORED_STAR

HOLD_SHRINKING_MONTHS = f"""
SELECT crawl_year, crawl_month, count(*) FILTER (delivered) AS delivered_rows,
    count(*) FILTER (NOT delivered) AS stored_rows, 2 * delivered_rows < stored_rows AS held
FROM (
    SELECT crawl_year, crawl_month, true AS delivered FROM ({CLEAN_LISTINGS})
    UNION ALL SELECT crawl_year, crawl_month, false FROM transformed_listings)
GROUP BY crawl_year, crawl_month HAVING delivered_rows > 0
"""

CLEAN_CSV_FILES = f"""
SELECT * EXCLUDE (arrived_at, names, whole_record) REPLACE (
    CASE WHEN list_has_all(names, ['listed_price', 'current_discounted_price'])
        THEN discount_flag END AS discount_flag,
    CASE WHEN list_contains(names, 'rating') THEN rating_bucket END AS rating_bucket)
FROM ({clean_feed_sql(CSV_RECORDS)})
"""

ACCEPTED_RECORDS = (
    f"FROM ({CSV_RECORDS}) WHERE list_has_all(names, {list(REQUIRED_FEED_COLUMNS)})"
)
CSV_TO_WAREHOUSE = split_star_sql(
    latest_per_month_sql(clean_feed_sql(ACCEPTED_RECORDS), "file_id")
)

RESUME_AFTER_STOP = f"""
SELECT crawl_year, crawl_month, count(*) AS zone_rows, count(*) AS curated_rows,
    count(*) AS warehouse_rows, 1::BIGINT AS date_rows
FROM ({CLEAN_INTO_ZONE}) GROUP BY ALL
"""

REFRESH_CHANGED_MONTHS = f"""
WITH keys_before AS (
    SELECT table_name, product_name, category, crawl_year, crawl_month FROM ({SPLIT_STAR})
    WHERE table_name <> 'fact_sales'
), keys_after AS (
    SELECT table_name, product_name, category, crawl_year, crawl_month
    FROM ({split_star_sql(CLEAN_INTO_ZONE)}) WHERE table_name <> 'fact_sales'
)
SELECT *, 'inserted' AS change_type, 1::BIGINT AS row_count
FROM (FROM keys_after EXCEPT FROM keys_before)
UNION ALL SELECT *, 'deleted', 1 FROM (FROM keys_before EXCEPT FROM keys_after)
UNION ALL SELECT 'fact_sales', NULL, NULL, crawl_year, crawl_month, 'replaced', count(*)
FROM ({CLEAN_LISTINGS}) GROUP BY crawl_year, crawl_month
"""

UPSERT_OBSERVATIONS = f"""
WITH delivered AS (
    SELECT {ZONE_SELECT_LIST}, delivery_id FROM ({CLEANED_DELIVERIES})
    WHERE product_name IS NOT NULL AND collected_at IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY product_name, collected_at ORDER BY arrived_at DESC, delivery_id DESC) = 1
)
FROM delivered
UNION ALL SELECT {ZONE_SELECT_LIST}, NULL
FROM transformed_listings ANTI JOIN delivered USING (product_name, collected_at)
"""

UPSERT_DIM_PRODUCT = """
WITH known AS (
    SELECT product_name, min(category) AS previous_category, true AS is_known
    FROM dim_product GROUP BY product_name
), seen AS (
    SELECT DISTINCT ON (product_name) product_name, category AS seen_category
    FROM transformed_listings
    ORDER BY category IS NULL, collected_at DESC NULLS LAST, category
)
SELECT product_name, coalesce(seen_category, previous_category) AS category, previous_category,
    CASE WHEN is_known IS NULL THEN 'inserted'
        WHEN category IS DISTINCT FROM previous_category THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM known FULL JOIN seen USING (product_name)
WHERE product_name IS NOT NULL
"""

LOAD_WITH_QUARANTINE = """
WITH products AS (
    SELECT *, CASE WHEN product_name IS NULL THEN 'null_key'
        WHEN strlen(product_name) > 255 OR strlen(category) > 255 THEN 'too_wide'
        ELSE 'loaded' END AS outcome
    FROM dim_product
), months AS (
    SELECT *, if(crawl_year + crawl_month IS NULL, 'null_key', 'loaded') AS outcome FROM dim_date
), facts AS (
    SELECT CASE WHEN strlen(product_name) > 255 OR strlen(rating_bucket) > 50 THEN 'too_wide'
        WHEN product_name IS NOT NULL AND NOT EXISTS (
            FROM products p WHERE p.product_name = f.product_name AND p.outcome = 'loaded')
            THEN 'unknown_product'
        WHEN crawl_year + crawl_month IS NOT NULL AND NOT EXISTS (
            FROM months m WHERE m.crawl_year = f.crawl_year AND m.crawl_month = f.crawl_month)
            THEN 'unknown_month'
        ELSE 'loaded' END AS outcome
    FROM fact_sales f
)
SELECT 'dim_product' AS table_name, outcome, count(*) AS row_count FROM products GROUP BY outcome
UNION ALL SELECT 'dim_date', outcome, count(*) FROM months GROUP BY outcome
UNION ALL SELECT 'fact_sales', outcome, count(*) FROM facts GROUP BY outcome
"""
