"""DuckDB reference queries that define the expected analytics results in tests."""

from shelfmart.operators.sql import to_utc_sql
from shelfmart.reports.sql import IS_BEST_SELLER, LISTING_TYPE_EXPR
from shelfmart.streaming.sql import PRICED_SIGHTINGS


def _build_dated_subquery(table: str) -> str:
    return f"""(
    SELECT *, crawl_year * 12 + crawl_month - 1 AS m FROM {table}
    WHERE product_name IS NOT NULL AND m IS NOT NULL)"""


DATED_FACTS = _build_dated_subquery("fact_sales")
DATED_LISTINGS = _build_dated_subquery("transformed_listings")

LATEST_LISTING = """
SELECT product_name, category, current_discounted_price, listed_price, rating, number_of_reviews,
    min(collected_at) OVER w AS first_seen, collected_at AS last_seen, count(*) OVER w AS sightings
FROM transformed_listings WHERE product_name IS NOT NULL AND collected_at IS NOT NULL
WINDOW w AS (PARTITION BY product_name)
QUALIFY row_number() OVER (w ORDER BY collected_at DESC, current_discounted_price, listed_price,
    rating, number_of_reviews, category) = 1
"""

PRODUCT_LEADERBOARDS = """
WITH products AS (
    SELECT product_name, max(number_of_reviews) AS reviews,
        max(current_discounted_price) FILTER (current_discounted_price > 0) AS highest,
        min(current_discounted_price) FILTER (current_discounted_price > 0) AS lowest
    FROM fact_sales WHERE product_name IS NOT NULL GROUP BY ALL
), boards (board, place, product_name, score) AS (
    SELECT 'most_reviewed', row_number() OVER (ORDER BY reviews DESC, product_name), product_name,
        reviews FROM products
    UNION ALL SELECT 'dearest', row_number() OVER (ORDER BY highest DESC, product_name),
        product_name, highest FROM products
    UNION ALL SELECT 'cheapest', row_number() OVER (ORDER BY lowest, product_name),
        product_name, lowest FROM products
)
SELECT * REPLACE (place::INT AS place) FROM boards WHERE place <= 10 AND score IS NOT NULL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH products AS (
    SELECT category, crawl_year, crawl_month, product_name, max(number_of_reviews) AS reviews
    FROM {DATED_FACTS} JOIN dim_product USING (product_name)
    WHERE number_of_reviews IS NOT NULL GROUP BY ALL
)
SELECT category, crawl_year, crawl_month, row_number() OVER w::INT AS place, product_name, reviews
FROM products
WINDOW w AS (PARTITION BY category, crawl_year, crawl_month ORDER BY reviews DESC, product_name)
QUALIFY place <= 10
"""

ASSORTMENT_CHURN = f"""
WITH seen AS (
    SELECT DISTINCT product_name, crawl_year, crawl_month, dense_rank() OVER (ORDER BY m) AS turn
    FROM {DATED_FACTS}
), judged AS (
    SELECT *, turn = min(turn) OVER (PARTITION BY product_name) AS is_new,
        EXISTS (FROM seen b WHERE b.product_name = a.product_name AND b.turn = a.turn - 1)
            AS stayed,
        EXISTS (FROM seen b WHERE b.product_name = a.product_name AND b.turn = a.turn + 1) AS stays
    FROM seen a
)
SELECT crawl_year, crawl_month, count(*) AS active_products,
    count(*) FILTER (is_new) AS new_products, count(*) FILTER (stayed) AS continuing_products,
    count(*) FILTER (NOT is_new AND NOT stayed) AS returning_products,
    lag(count(*) FILTER (NOT stays), 1, 0) OVER (ORDER BY turn) AS vanished_products
FROM judged GROUP BY crawl_year, crawl_month, turn
"""

BEST_SELLER_TREND = f"""
WITH seen AS (
    SELECT DISTINCT category, crawl_year, crawl_month, m, product_name, {IS_BEST_SELLER} AS badged
    FROM {DATED_LISTINGS}
)
SELECT a.category, a.crawl_year, a.crawl_month, count(*) AS products,
    count(*) FILTER (a.badged) AS best_sellers, best_sellers / products AS best_seller_share,
    count(*) FILTER (a.badged AND b.m IS NULL) AS new_best_sellers
FROM seen a LEFT JOIN seen b ON a.product_name = b.product_name AND a.m = b.m + 1
    AND a.category IS NOT DISTINCT FROM b.category
GROUP BY 1, 2, 3
"""

RATING_TRANSITIONS = f"""
WITH usual AS (
    SELECT product_name, m, rating_bucket FROM {DATED_FACTS} WHERE rating IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY product_name, m ORDER BY count(*) DESC, rating_bucket) = 1
)
SELECT a.rating_bucket AS from_bucket, b.rating_bucket AS to_bucket, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY a.rating_bucket) AS move_share
FROM usual a JOIN usual b ON a.product_name = b.product_name AND b.m = a.m + 1
GROUP BY 1, 2
"""

SPONSORED_GAP_BY_CATEGORY = f"""
WITH products AS (
    SELECT category, {LISTING_TYPE_EXPR} AS listing_type, count(*) AS n,
        avg(current_discounted_price) AS price, avg(rating) AS stars,
        avg(number_of_reviews) AS reviews
    FROM transformed_listings WHERE product_name IS NOT NULL GROUP BY category, product_name
)
SELECT category, listing_type, count(*) AS products,
    sum(n) / sum(sum(n)) OVER (PARTITION BY category) AS listing_share,
    median(price) AS median_price, median(stars) AS median_rating, median(reviews) AS median_reviews
FROM products GROUP BY category, listing_type
"""

MONTHLY_TREND = """
WITH facts AS (
    SELECT crawl_year * 12 + crawl_month - 1 AS m, current_discounted_price AS price FROM fact_sales
), calendar AS (SELECT unnest(range(min(m), max(m) + 1)) AS c FROM facts),
months AS (
    SELECT (c // 12)::INT AS crawl_year, (c % 12 + 1)::INT AS crawl_month,
        (SELECT count(*) FROM facts WHERE m = c) AS listings,
        (SELECT avg(price) FROM facts WHERE m = c) AS avg_price,
        (SELECT avg(price) FROM facts WHERE m BETWEEN c - 2 AND c) AS avg_price_3m,
        (SELECT avg(price) FROM facts WHERE m = c - 12) AS year_ago
    FROM calendar
)
SELECT * EXCLUDE (year_ago), avg_price / nullif(year_ago, 0) AS year_ago_ratio FROM months
"""

PRICE_CHANGES = f"""
WITH prices AS (
    SELECT product_name, crawl_year, crawl_month, m, min(current_discounted_price) AS price
    FROM {DATED_FACTS} WHERE current_discounted_price > 0 GROUP BY ALL
)
SELECT a.product_name, a.crawl_year, a.crawl_month, a.price, b.price AS previous_price,
    a.m - b.m AS months_apart, a.price / b.price AS price_ratio
FROM prices a ASOF JOIN prices b ON a.product_name = b.product_name AND a.m > b.m
WHERE a.price <> b.price
"""

PRICE_OUTLIERS = """
SELECT product_name, crawl_year, crawl_month, current_discounted_price, median_price,
    if(current_discounted_price > median_price, 'high', 'low') AS direction
FROM fact_sales JOIN (
    SELECT product_name, median(current_discounted_price) AS median_price FROM fact_sales
    GROUP BY ALL HAVING count(current_discounted_price) >= 5) USING (product_name)
WHERE current_discounted_price NOT BETWEEN median_price / 4 AND median_price * 4
"""

PRICE_POSITION = f"""
WITH prices AS (
    SELECT category, crawl_year, crawl_month, product_name, min(current_discounted_price) AS price
    FROM {DATED_LISTINGS} WHERE current_discounted_price > 0 GROUP BY ALL
)
SELECT *, count(*) OVER w - 1 AS rivals, rank() OVER (w ORDER BY price) - 1 AS cheaper_rivals,
    100 * percent_rank() OVER (w ORDER BY price) AS price_percentile
FROM prices WINDOW w AS (PARTITION BY category, crawl_year, crawl_month)
"""

BEST_VALUE_FRONTIER = f"""
WITH offers AS (
    SELECT DISTINCT category, crawl_year, crawl_month, product_name, current_discounted_price,
        rating
    FROM {DATED_LISTINGS} WHERE current_discounted_price > 0 AND rating < 6
)
FROM offers a WHERE NOT EXISTS (
    FROM offers b
    WHERE b.category IS NOT DISTINCT FROM a.category
        AND b.crawl_year = a.crawl_year AND b.crawl_month = a.crawl_month
        AND b.current_discounted_price <= a.current_discounted_price AND b.rating >= a.rating
        AND (b.current_discounted_price < a.current_discounted_price OR b.rating > a.rating))
"""

PRICE_RATING_CORRELATION = """
WITH ranked AS (
    SELECT category, current_discounted_price AS price, rating,
        rank() OVER by_price + count(*) OVER by_price AS price_rank,
        rank() OVER by_rating + count(*) OVER by_rating AS rating_rank
    FROM transformed_listings WHERE current_discounted_price > 0 AND rating < 6
    WINDOW by_price AS (PARTITION BY category ORDER BY current_discounted_price),
        by_rating AS (PARTITION BY category ORDER BY rating)
)
SELECT category, count(*) AS listings,
    CASE WHEN min(price) < max(price) AND min(rating) < max(rating)
        THEN corr(price, rating) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(price_rank, rating_rank) END AS spearman
FROM ranked GROUP BY category
"""

PRICE_HISTORY_INTERVALS = f"""
WITH lowest AS (
    SELECT product_name, collected_at, min(price) AS price FROM ({PRICED_SIGHTINGS}) GROUP BY ALL
), starts AS (
    SELECT *, row_number() OVER w AS nth, count(*) OVER (PARTITION BY product_name) AS total
    FROM lowest WINDOW w AS (PARTITION BY product_name ORDER BY collected_at)
    QUALIFY price IS DISTINCT FROM lag(price) OVER w
)
SELECT product_name, row_number() OVER w AS version_number, price, collected_at AS valid_from,
    lead(collected_at) OVER w AS valid_to, lead(nth, 1, total + 1) OVER w - nth AS instants
FROM starts WINDOW w AS (PARTITION BY product_name ORDER BY collected_at)
"""

MATCHED_PRICE_INDEX = f"""
WITH prices AS (
    SELECT category, crawl_year, crawl_month, product_name,
        median(current_discounted_price) AS price,
        dense_rank() OVER (PARTITION BY category ORDER BY crawl_year, crawl_month) AS turn
    FROM {DATED_LISTINGS} WHERE current_discounted_price > 0 GROUP BY 1, 2, 3, 4
), links AS (
    SELECT a.category, a.crawl_year, a.crawl_month, count(b.price) AS matched_products,
        geomean(a.price / b.price) AS price_link
    FROM prices a LEFT JOIN prices b ON a.product_name = b.product_name AND a.turn = b.turn + 1
        AND a.category IS NOT DISTINCT FROM b.category
    GROUP BY 1, 2, 3
)
SELECT *, 100 * product(coalesce(price_link, 1))
    OVER (PARTITION BY category ORDER BY crawl_year, crawl_month) AS price_index
FROM links
"""

DISCOUNT_AGAINST_RECENT_LOW = f"""
WITH daily AS (
    SELECT product_name, {to_utc_sql("collected_at")}::DATE AS offer_date, min(price) AS low,
        min(price) FILTER (discount_flag = 1) AS offer_price
    FROM ({PRICED_SIGHTINGS}) GROUP BY ALL
)
SELECT a.product_name, a.offer_date, a.offer_price, min(b.low) AS recent_low,
    CASE WHEN recent_low IS NULL THEN 'unknown' WHEN a.offer_price < recent_low THEN 'real'
        ELSE 'not_lower' END AS verdict
FROM daily a LEFT JOIN daily b ON a.product_name = b.product_name
    AND a.offer_date - b.offer_date BETWEEN 1 AND 30
WHERE a.offer_price IS NOT NULL GROUP BY 1, 2, 3
"""

DISCOUNT_REVIEW_GROWTH = f"""
WITH months AS (
    SELECT product_name, crawl_year, crawl_month, m, max(number_of_reviews) AS reviews,
        max(discount_flag) AS discount_flag
    FROM {DATED_FACTS} WHERE number_of_reviews IS NOT NULL GROUP BY ALL
)
SELECT a.crawl_year, a.crawl_month, a.discount_flag, count(*) AS products,
    avg(b.reviews - a.reviews) AS avg_gain, median(b.reviews - a.reviews) AS median_gain
FROM months a JOIN months b ON a.product_name = b.product_name AND b.m = a.m + 1
GROUP BY ALL
"""
