"""DuckDB reference queries that the tests compare with the final output of each stream."""

from shelfmart.operators.sql import (
    DISTINCT_FEED,
    FACT_SELECT_LIST,
    clean_feed_sql,
    to_utc_sql,
    instant,
)
from shelfmart.plans.sql import (
    latest_per_month_sql,
    split_star_sql,
    overwrite_zone_months_sql,
)
from shelfmart.schemas import FEED_COLUMNS

LANDED_DELIVERIES = f"""
SELECT delivery_id, arrived_at, {", ".join(f"nullif({c}, '') AS {c}" for c in FEED_COLUMNS)}
FROM raw_listings JOIN deliveries USING (delivery_id)
"""

PRICED_SIGHTINGS = """
SELECT *, current_discounted_price AS price FROM transformed_listings
WHERE product_name IS NOT NULL AND collected_at IS NOT NULL AND current_discounted_price > 0
"""

STREAM_INGEST = latest_per_month_sql(clean_feed_sql(LANDED_DELIVERIES))
STREAM_REFRESH_STAR = split_star_sql(overwrite_zone_months_sql(STREAM_INGEST))
STREAM_RESTART = f"SELECT {FACT_SELECT_LIST} FROM ({STREAM_INGEST})"
STREAM_DROP_REPEATS = DISTINCT_FEED

STREAM_RELOAD_WAREHOUSE = f"""
WITH delivered AS (
    SELECT *, dense_rank() OVER (ORDER BY arrived_at, delivery_id) AS turn
    FROM ({clean_feed_sql(LANDED_DELIVERIES)})
), zones AS (
    SELECT reload.delivery_id, product_name, category, crawl_year, crawl_month,
        current_discounted_price
    FROM (SELECT DISTINCT delivery_id, turn FROM delivered) reload
    JOIN delivered ON delivered.turn <= reload.turn
    QUALIFY rank() OVER (
        PARTITION BY reload.turn, crawl_year, crawl_month ORDER BY delivered.turn DESC) = 1
)
SELECT delivery_id, count(*) AS fact_rows,
    count(DISTINCT [product_name, category]) AS product_rows,
    count(DISTINCT [crawl_year, crawl_month]) AS date_rows,
    avg(current_discounted_price) AS avg_price
FROM zones GROUP BY delivery_id
"""

STREAM_REBUILD_TRIGGERS = f"""
WITH notices AS (
    SELECT unnest(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Records[*]')) AS r
    FROM storage_notifications
), events AS (
    SELECT r ->> '$.eventTime' AS event_time, r ->> '$.s3.object.key' AS object_key,
        TRY_CAST(r ->> '$.s3.object.size' AS BIGINT) AS object_size
    FROM notices
), files AS (
    SELECT to_timestamp(floor(epoch({instant("event_time")}) / 600) * 600) AS window_start,
        object_key, max(coalesce(object_size, 0)) AS object_size
    FROM events WHERE object_key LIKE 'transformed/%' AND object_key LIKE '%.parquet'
    GROUP BY ALL
)
SELECT window_start, count(*) AS new_files, sum(object_size)::BIGINT AS new_bytes
FROM files WHERE window_start IS NOT NULL GROUP BY window_start
"""

STREAM_UNKNOWN_PRODUCTS = """
SELECT product_name, count(*) AS sightings, count(DISTINCT delivery_id) AS delivery_count
FROM (SELECT trim(product_name, ' ') AS product_name, delivery_id FROM raw_listings)
ANTI JOIN dim_product USING (product_name)
WHERE product_name <> '' GROUP BY product_name
"""

STREAM_MONTHLY_SNAPSHOT = """
SELECT crawl_year, crawl_month, count(*) AS total_products, avg(rating) AS avg_rating,
    avg(current_discounted_price) AS avg_price
FROM transformed_listings GROUP BY ALL
"""

STREAM_LATEST_PRICE = f"""
SELECT product_name, max(collected_at) AS last_seen,
    first(price ORDER BY collected_at DESC, price) AS latest_price,
    min(price) AS lowest_price, max(price) AS highest_price
FROM ({PRICED_SIGHTINGS}) GROUP BY product_name
"""

STREAM_PRICE_DROP_ALERTS = f"""
WITH daily AS (
    SELECT product_name, {to_utc_sql("collected_at")}::DATE AS seen_on, min(price) AS low
    FROM ({PRICED_SIGHTINGS}) GROUP BY ALL
)
SELECT a.product_name, a.seen_on AS alert_date, a.low AS new_low, min(b.low) AS previous_low
FROM daily a JOIN daily b ON a.product_name = b.product_name AND b.seen_on < a.seen_on
GROUP BY ALL HAVING new_low < previous_low
"""

STREAM_CRAWL_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_us(collected_at) - lag(epoch_us(collected_at))
        OVER (PARTITION BY category ORDER BY collected_at) AS gap
    FROM transformed_listings WHERE collected_at IS NOT NULL
), runs AS (
    SELECT *, count(CASE WHEN gap > 1800e6 THEN 1 END)
        OVER (PARTITION BY category ORDER BY collected_at) AS run
    FROM gaps
)
SELECT category, min(collected_at) AS run_start, max(collected_at) AS run_end,
    count(*) AS listings, count(*) - count(current_discounted_price) AS unpriced
FROM runs GROUP BY category, run
"""
