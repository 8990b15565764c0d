"""DuckDB reference queries that compute the expected data quality results for tests."""

from shelfmart.operators.sql import (
    FACT_SELECT_LIST,
    FEED_SELECT_LIST,
    TRIMMED_SELECT_LIST,
    clean_feed_sql,
    instant,
    parse_number_sql,
)
from shelfmart.plans.sql import CLEANED_DELIVERIES
from shelfmart.schemas import FEED_COLUMNS, NUMBER_COLUMNS, REQUIRED_FEED_COLUMNS
from shelfmart.sources.sql import CSV_HEADERS, split_csv_fields_sql

AUDIT_PRIMARY_KEYS = """
WITH all_keys AS (
    SELECT 'dim_product' AS table_name, product_name, NULL::INT AS crawl_year,
        NULL::INT AS crawl_month, if(product_name IS NULL, 'null_key', 'repeated_key') AS problem
    FROM dim_product
    UNION ALL SELECT 'dim_date', NULL, crawl_year, crawl_month,
        if(crawl_year + crawl_month IS NULL, 'null_key', 'repeated_key')
    FROM dim_date
)
SELECT *, count(*) AS row_count FROM all_keys
GROUP BY ALL HAVING problem = 'null_key' OR row_count > 1
"""

AUDIT_FOREIGN_KEYS = """
SELECT 'dim_product' AS missing_from, * FROM fact_sales ANTI JOIN dim_product USING (product_name)
WHERE product_name IS NOT NULL
UNION ALL SELECT 'dim_date', * FROM fact_sales ANTI JOIN dim_date USING (crawl_year, crawl_month)
WHERE crawl_year + crawl_month IS NOT NULL
"""

AUDIT_WIDTHS = """
WITH texts (table_name, column_name, text_value, width) AS (
    SELECT 'dim_product', 'product_name', product_name, 255 FROM dim_product
    UNION ALL SELECT 'dim_product', 'category', category, 255 FROM dim_product
    UNION ALL SELECT 'fact_sales', 'product_name', product_name, 255 FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'rating_bucket', rating_bucket, 50 FROM fact_sales
)
SELECT table_name, column_name, text_value, strlen(text_value)::INT AS byte_length,
    count(*) AS row_count
FROM texts WHERE strlen(text_value) > width GROUP BY ALL
"""

CSV_HEADER_CHECK = f"""
WITH judged AS (
    SELECT *, list_filter({list(REQUIRED_FEED_COLUMNS)}, lambda c: c NOT IN names) AS missing,
        list_sort(list_distinct(list_filter(
            names, lambda c: len(list_filter(names, lambda d: d = c)) > 1))) AS colliding
    FROM ({CSV_HEADERS})
)
SELECT file_id, array_to_string(names, ',') AS column_names,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(colliding, ','), '') AS colliding_columns,
    missing = [] AND colliding = [] AS accepted,
    (SELECT count(*) FROM csv_lines WHERE file_id = judged.file_id) AS line_count
FROM judged
"""

CSV_INFER_TYPES = rf"""
WITH places AS (
    SELECT file_id, header_line, unnest(range(1, len(names) + 1))::INT AS column_position
    FROM ({CSV_HEADERS})
), lines AS (
    SELECT *, {split_csv_fields_sql("line_text")} AS cells FROM csv_lines WHERE trim(line_text, ' ') <> ''
), texts AS (
    SELECT places.file_id, column_position, nullif(cells[column_position], '') AS v
    FROM places LEFT JOIN lines ON lines.file_id = places.file_id AND line_text <> header_line
)
SELECT file_id, column_position,
    CASE count(v) WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(v AS INT)) FILTER (v ~ '^[+-]?\d+$') THEN 'int'
        WHEN count(TRY_CAST(v AS BIGINT)) FILTER (v ~ '^[+-]?\d+$') THEN 'bigint'
        WHEN count(*) FILTER (v ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN 'double'
        WHEN count({instant("v")}) FILTER (length(v) > 10) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(v) AS non_null_values
FROM texts GROUP BY file_id, column_position
"""

CSV_MALFORMED_LINES = f"""
SELECT line_id, file_id,
    CASE WHEN line_text = header_line THEN 'repeated_header'
        WHEN line_text ~ '^(("([^"]|"")*"|[^",][^,]*|),)*"([^"]|"")*$' THEN 'unclosed_quote'
        WHEN len({split_csv_fields_sql("line_text")}) < len(names) THEN 'too_few_fields'
        WHEN len({split_csv_fields_sql("line_text")}) > len(names) THEN 'too_many_fields' END AS reason,
    line_text
FROM csv_lines JOIN ({CSV_HEADERS}) USING (file_id)
WHERE trim(line_text, ' ') <> '' AND reason IS NOT NULL
"""

FEED_QUALITY_PROFILE = f"""
SELECT delivery_id, column_name, count(*) AS row_count, count(*) - count(v) AS null_values,
    count(*) FILTER (v = '') AS blank_values,
    count(*) FILTER (v <> '' AND (
        column_name IN {NUMBER_COLUMNS} AND {parse_number_sql("v")} IS NULL
        OR column_name = 'collected_at' AND {instant("v")} IS NULL)) AS unreadable_values,
    count(DISTINCT nullif(v, '')) AS distinct_values, max(strlen(v))::INT AS max_bytes
FROM (SELECT delivery_id, {TRIMMED_SELECT_LIST} FROM raw_listings)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN ({FEED_SELECT_LIST}))
GROUP BY delivery_id, column_name
"""

PARSE_FIRST_NUMBER = rf"""
SELECT *, {parse_number_sql("raw_text")} AS stripped_value,
    TRY_CAST(regexp_extract(replace(raw_text, ',', ''), '\d*\.\d+|\d+') AS DOUBLE) AS first_number,
    stripped_value IS DISTINCT FROM first_number AS differs
FROM (
    SELECT column_name, raw_text, count(*) AS row_count
    FROM raw_listings UNPIVOT (raw_text FOR column_name IN ({", ".join(NUMBER_COLUMNS)}))
    GROUP BY ALL)
"""

REPEAT_CAUSES = f"""
WITH trimmed AS (SELECT delivery_id, {TRIMMED_SELECT_LIST} FROM raw_listings),
blanked AS (
    SELECT delivery_id, {", ".join(f"nullif({c}, '') AS {c}" for c in FEED_COLUMNS)} FROM trimmed
), bare AS (SELECT * EXCLUDE (product_url, image_url) FROM blanked),
parsed AS ({clean_feed_sql("FROM raw_listings")})
FROM (SELECT delivery_id, count(*) AS raw_rows, count(DISTINCT r) AS distinct_raw
      FROM raw_listings r GROUP BY 1)
NATURAL JOIN (SELECT delivery_id, count(DISTINCT r) AS after_trim FROM trimmed r GROUP BY 1)
NATURAL JOIN (SELECT delivery_id, count(DISTINCT r) AS after_blanks FROM blanked r GROUP BY 1)
NATURAL JOIN (SELECT delivery_id, count(DISTINCT r) AS after_urls FROM bare r GROUP BY 1)
NATURAL JOIN (SELECT delivery_id, count(DISTINCT r) AS after_parsing FROM parsed r GROUP BY 1)
"""

DELIVERY_MONTH_IMPACT = f"""
WITH delivered AS (
    SELECT delivery_id, arrived_at, crawl_year, crawl_month, count(*) AS rows_after
    FROM ({CLEANED_DELIVERIES}) GROUP BY ALL
), compared AS (
    SELECT delivery_id, crawl_year, crawl_month, lag(delivery_id) OVER w AS previous_delivery_id,
        coalesce(lag(rows_after) OVER w, (
            SELECT count(*) FROM transformed_listings t
            WHERE t.crawl_year IS NOT DISTINCT FROM d.crawl_year
                AND t.crawl_month IS NOT DISTINCT FROM d.crawl_month)) AS rows_before,
        rows_after
    FROM delivered d
    WINDOW w AS (PARTITION BY crawl_year, crawl_month ORDER BY arrived_at, delivery_id)
)
SELECT *, rows_after < rows_before AS shrinks FROM compared
"""

DELIVERY_CHANGES = f"""
WITH lowest AS (
    SELECT delivery_id, arrived_at, crawl_year, crawl_month, product_name,
        min(current_discounted_price) AS price
    FROM ({CLEANED_DELIVERIES}) WHERE crawl_year IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
), prices AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY crawl_year, crawl_month ORDER BY arrived_at, delivery_id) AS turn
    FROM lowest
), compared AS (
    SELECT crawl_year, crawl_month, turn, product_name, a.price AS old_price, b.price AS new_price,
        CASE WHEN a.delivery_id IS NULL THEN 'added' WHEN b.delivery_id IS NULL THEN 'removed'
            WHEN a.price IS DISTINCT FROM b.price THEN 'repriced' END AS change_type
    FROM (SELECT * REPLACE (turn + 1 AS turn) FROM prices) a
    FULL JOIN prices b USING (crawl_year, crawl_month, turn, product_name)
)
SELECT delivery_id, crawl_year, crawl_month, product_name, change_type, old_price, new_price
FROM compared NATURAL JOIN (SELECT DISTINCT delivery_id, crawl_year, crawl_month, turn FROM prices)
WHERE turn > 1 AND change_type IS NOT NULL
"""

RECONCILE_ZONE_AND_FACT = f"""
WITH zone_facts AS (SELECT {FACT_SELECT_LIST} FROM transformed_listings),
sides AS (
    SELECT crawl_year, crawl_month, 'zone' AS side FROM zone_facts
    UNION ALL SELECT crawl_year, crawl_month, 'fact' FROM fact_sales
    UNION ALL SELECT crawl_year, crawl_month, 'both'
    FROM (FROM zone_facts INTERSECT ALL FROM fact_sales)
)
SELECT crawl_year, crawl_month, count(*) FILTER (side = 'zone') AS zone_rows,
    count(*) FILTER (side = 'fact') AS fact_rows, count(*) FILTER (side = 'both') AS matched_rows,
    zone_rows - matched_rows AS only_in_zone, fact_rows - matched_rows AS only_in_fact,
    only_in_zone = 0 AND only_in_fact = 0 AS in_step
FROM sides GROUP BY crawl_year, crawl_month
"""

JOIN_FANOUT_AUDIT = """
WITH counted AS (
    SELECT *, (SELECT count(*) FROM dim_product d WHERE d.product_name = f.product_name) AS n
    FROM fact_sales f
)
SELECT crawl_year, crawl_month, count(*) AS fact_rows, count(*) FILTER (n = 0) AS dropped_rows,
    count(*) FILTER (n > 1) AS multiplied_rows, sum(n)::BIGINT AS joined_rows,
    avg(rating) AS avg_rating,
    sum(rating * n) / nullif(sum(n) FILTER (rating IS NOT NULL), 0) AS avg_rating_joined
FROM counted GROUP BY ALL
"""
