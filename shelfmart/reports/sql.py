"""DuckDB reference queries that give the expected report results in tests."""

from shelfmart.operators.sql import JOIN_PRODUCT, WHOLE_FEED, clean_feed_sql
from shelfmart.schemas import NUMBER_COLUMNS

IS_BEST_SELLER = "contains(lower(product_name), 'best seller')"
LISTING_TYPE_EXPR = (
    "if(contains(lower(product_name), 'sponsored'), 'Sponsored', 'Organic')"
)
MEAN_PRICES_SELECT_LIST = """avg(current_discounted_price) AS avg_discounted_price,
    avg(listed_price) AS avg_listed_price"""


def _top_ten_sql(measure: str, sort_order: str) -> str:
    return f"""
    SELECT product_name, {measure} FROM fact_sales
    QUALIFY row_number() OVER (ORDER BY {measure} {sort_order}, product_name NULLS LAST) <= 10"""


def _share_of_total_sql(source_sql: str, group_key: str) -> str:
    return f"""
    WITH counted AS (SELECT {group_key}, count(*) AS product_count FROM ({source_sql}) GROUP BY ALL)
    SELECT *, (100000 * product_count // (SELECT sum(product_count) FROM counted) + 5) // 10 / 100
        AS pct_share
    FROM counted"""


MOST_REVIEWED = _top_ten_sql("number_of_reviews", "DESC NULLS FIRST")
BEST_SELLERS_BY_CATEGORY = f"""
SELECT category, count(*) AS bestseller_count FROM ({JOIN_PRODUCT})
WHERE {IS_BEST_SELLER} GROUP BY ALL
"""
RATING_DISTRIBUTION = _share_of_total_sql("FROM fact_sales", "rating_bucket")
PRICE_BY_RATING = (
    f"SELECT rating_bucket, {MEAN_PRICES_SELECT_LIST} FROM fact_sales GROUP BY ALL"
)
DISCOUNT_EFFECTIVENESS = f"""
SELECT discount_flag, {MEAN_PRICES_SELECT_LIST}, count(*) AS product_count FROM fact_sales GROUP BY ALL
"""
SPONSORED_VS_ORGANIC = f"""
SELECT {LISTING_TYPE_EXPR} AS listing_type, avg(rating) AS avg_rating,
    avg(number_of_reviews) AS avg_reviews
FROM ({JOIN_PRODUCT}) GROUP BY ALL
"""
PRICE_EXTREMES = f"""
({_top_ten_sql("current_discounted_price", "DESC NULLS FIRST")})
UNION ALL ({_top_ten_sql("current_discounted_price", "ASC NULLS LAST")})
"""
DUPLICATE_LISTINGS = """
FROM (SELECT product_name, listed_price, count(*) AS variants FROM fact_sales GROUP BY ALL)
WHERE variants >= 2
"""
AVERAGE_DISCOUNT_PCT = """
SELECT 100 * avg(1 - current_discounted_price / listed_price) FILTER (listed_price > 0)
    AS avg_discount_pct
FROM fact_sales
"""
MONTHLY_SNAPSHOT = """
SELECT crawl_year, crawl_month, count(*) AS total_products, avg(rating) AS avg_rating,
    avg(current_discounted_price) AS avg_price
FROM fact_sales GROUP BY ALL
"""

PUBLISH_REPORTS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({report_sql})"
    for name, report_sql in {
        "most_reviewed": MOST_REVIEWED,
        "best_sellers_by_category": BEST_SELLERS_BY_CATEGORY,
        "rating_distribution": RATING_DISTRIBUTION,
        "price_by_rating": PRICE_BY_RATING,
        "discount_effectiveness": DISCOUNT_EFFECTIVENESS,
        "sponsored_vs_organic": SPONSORED_VS_ORGANIC,
        "price_extremes": PRICE_EXTREMES,
        "duplicate_listings": DUPLICATE_LISTINGS,
        "average_discount_pct": AVERAGE_DISCOUNT_PCT,
        "monthly_snapshot": MONTHLY_SNAPSHOT,
    }.items()
)

RAW_RATING_DISTRIBUTION = _share_of_total_sql(
    clean_feed_sql(WHOLE_FEED), "rating_bucket"
)

CATEGORY_MONTH_CUBE = """
SELECT grouping(category) = 1 AS all_categories, grouping(crawl_year) = 1 AS all_months,
    grouping(rating_bucket) = 1 AS all_buckets, category, crawl_year, crawl_month, rating_bucket,
    count(*) AS listings, count(DISTINCT product_name) AS products,
    count(*) FILTER (discount_flag = 1) AS discounted_listings,
    avg(current_discounted_price) AS avg_price
FROM transformed_listings
GROUP BY CUBE (category, (crawl_year, crawl_month), rating_bucket) HAVING listings > 0
"""

PRICE_LIST = "SELECT product_name, current_discounted_price AS price, listed_price FROM fact_sales"
BEST_SELLER_LISTINGS = f"SELECT * FROM fact_sales WHERE {IS_BEST_SELLER}"
LISTINGS_WITH_LIST_PRICE = "SELECT * FROM fact_sales WHERE listed_price > 0"
LISTINGS_WITH_TYPE = (
    f"SELECT product_name, {LISTING_TYPE_EXPR} AS listing_type FROM fact_sales"
)
LISTING_TYPE_TOTALS = f"""
SELECT {LISTING_TYPE_EXPR} AS listing_type, count(*) AS listings,
    avg(current_discounted_price) AS avg_price
FROM fact_sales GROUP BY ALL
"""
REPEATED_PRODUCT_NAMES = """
SELECT product_name, count(*) AS row_count FROM dim_product GROUP BY ALL HAVING row_count > 1
"""
ZONE_SIZE = "SELECT count(*) AS row_count FROM transformed_listings"
CATEGORY_SIZES = (
    "SELECT category, count(*) AS listings FROM transformed_listings GROUP BY ALL"
)
CATEGORY_SHARES = _share_of_total_sql("FROM transformed_listings", "category")
CATEGORY_MEANS = f"""
SELECT category, {", ".join(f"avg({name}) AS avg_{name}" for name in NUMBER_COLUMNS)}
FROM transformed_listings GROUP BY ALL
"""
MONTHLY_PRICE_POINTS = """
SELECT crawl_year, crawl_month, listed_price, count(*) AS listings FROM fact_sales GROUP BY ALL
"""
AVERAGE_SAVING = (
    "SELECT avg(listed_price - current_discounted_price) AS avg_saving FROM fact_sales"
)
LARGEST_DISCOUNTS = _top_ten_sql("discount_amount", "DESC NULLS LAST")
LARGEST_MARKUPS = _top_ten_sql("discount_amount", "ASC NULLS LAST")
DISCOUNT_EXTREMES = f"({LARGEST_DISCOUNTS}) UNION ALL ({LARGEST_MARKUPS})"
PRODUCTS_BY_LISTINGS = (
    "SELECT product_name, count(*) AS listings FROM fact_sales GROUP BY ALL"
)
MONTHLY_ASSORTMENTS = (
    "SELECT DISTINCT crawl_year, crawl_month, product_name FROM fact_sales"
)
