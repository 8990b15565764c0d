"""DuckDB reference queries that tests compare against the cleaning and modelling steps.

The functions build SQL fragments shared by the ``sql`` modules of the other packages.
"""

from shelfmart.schemas import FACT_SALES, FEED_COLUMNS, NUMBER_COLUMNS, ZONE_SCHEMA

FACT_SELECT_LIST = ", ".join(FACT_SALES.columns)
ZONE_SELECT_LIST = ", ".join(ZONE_SCHEMA.names)
FEED_SELECT_LIST = ", ".join(FEED_COLUMNS)
TRIMMED_SELECT_LIST = ", ".join(f"trim({name}, ' ') AS {name}" for name in FEED_COLUMNS)


def parse_number_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_replace({expr}, '[^0-9.]', '', 'g') AS DOUBLE)"


def instant(expr: str) -> str:
    date = r"\d{4}-\d\d-\d\d"
    time = r"[ T]([01]\d|2[0-3]):\d\d"
    seconds = r":\d\d(\.\d+)?"
    offset = r"(Z|[+-]\d\d(:?\d\d)?)"
    return rf"""TRY_CAST(CASE
        WHEN {expr} ~ '^\d{{4}}$' THEN {expr} || '-01-01 00:00:00Z'
        WHEN {expr} ~ '^\d{{4}}-\d\d$' THEN {expr} || '-01 00:00:00Z'
        WHEN {expr} ~ '^{date}$' THEN {expr} || ' 00:00:00Z'
        WHEN {expr} ~ '^{date}{time}$' THEN {expr} || ':00Z'
        WHEN {expr} ~ '^{date}{time}{seconds}$' THEN {expr} || 'Z'
        WHEN {expr} ~ '^{date}{time}{offset}$' THEN left({expr}, 16) || ':00' || substr({expr}, 17)
        WHEN {expr} ~ '^{date}{time}{seconds}{offset}$' THEN {expr}
    END AS TIMESTAMPTZ)"""


def to_utc_sql(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


NUMBER_SELECT_LIST = ", ".join(
    f"{parse_number_sql(name)} AS {name}" for name in NUMBER_COLUMNS
)
MONTH_SELECT_LIST = f"""year({to_utc_sql("collected_at")})::INT AS crawl_year,
    month({to_utc_sql("collected_at")})::INT AS crawl_month"""
DISCOUNT_AMOUNT_EXPR = "listed_price - current_discounted_price"
DISCOUNT_FLAG_EXPR = f"CASE WHEN {DISCOUNT_AMOUNT_EXPR} > 0 THEN 1 ELSE 0 END"
RATING_BUCKET_EXPR = """CASE WHEN rating >= 4.5 THEN 'Excellent' WHEN rating >= 3.5 THEN 'Good'
    WHEN rating >= 2.5 THEN 'Average' ELSE 'Poor' END"""


def clean_feed_sql(feed_query: str) -> str:
    """Build SQL that cleans the ten feed columns. Extra columns are part of the deduplication key."""
    return f"""
    SELECT *, {DISCOUNT_AMOUNT_EXPR} AS discount_amount, {DISCOUNT_FLAG_EXPR} AS discount_flag, {RATING_BUCKET_EXPR} AS rating_bucket,
        length(about_product)::INT AS about_product_length, {MONTH_SELECT_LIST}
    FROM (
        SELECT * EXCLUDE (product_url, image_url) REPLACE (
            nullif(product_name, '') AS product_name, nullif(category, '') AS category,
            nullif(about_product, '') AS about_product, {NUMBER_SELECT_LIST},
            {instant("collected_at")} AS collected_at)
        FROM (SELECT DISTINCT * REPLACE ({TRIMMED_SELECT_LIST}) FROM ({feed_query})))"""


WHOLE_FEED = f"SELECT {FEED_SELECT_LIST} FROM raw_listings"
TRIMMED_FEED = f"SELECT {TRIMMED_SELECT_LIST} FROM raw_listings"
DISTINCT_FEED = f"SELECT DISTINCT {TRIMMED_SELECT_LIST} FROM raw_listings"
FEED_WITHOUT_BLANKS = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in FEED_COLUMNS)} FROM ({TRIMMED_FEED})
"""
FEED_WITHOUT_URLS = (
    "SELECT * EXCLUDE (delivery_id, product_url, image_url) FROM raw_listings"
)
FEED_NUMBERS = f"SELECT product_name, {NUMBER_SELECT_LIST} FROM raw_listings"
FEED_INSTANTS = f"""
SELECT product_name, {instant("collected_at")} AS collected_at FROM ({TRIMMED_FEED})
"""
FEED_MONTHS = f"SELECT *, {MONTH_SELECT_LIST} FROM ({FEED_INSTANTS})"
FEED_DISCOUNTS = f"""
SELECT product_name, current_discounted_price, listed_price, {DISCOUNT_AMOUNT_EXPR} AS discount_amount
FROM ({FEED_NUMBERS})
"""
FEED_DISCOUNT_FLAGS = (
    f"SELECT *, {DISCOUNT_FLAG_EXPR} AS discount_flag FROM ({FEED_DISCOUNTS})"
)
FEED_RATING_BUCKETS = f"""
SELECT product_name, rating, {RATING_BUCKET_EXPR} AS rating_bucket FROM ({FEED_NUMBERS})
"""
FEED_DESCRIPTION_LENGTHS = f"""
SELECT product_name, length(about_product)::INT AS about_product_length FROM ({FEED_WITHOUT_BLANKS})
"""

ZONE_PRODUCTS = "SELECT DISTINCT product_name, category FROM transformed_listings"
ZONE_MONTHS = "SELECT DISTINCT crawl_year, crawl_month FROM transformed_listings"
ZONE_FACTS = f"SELECT {FACT_SELECT_LIST} FROM transformed_listings"
JOIN_PRODUCT = "SELECT * FROM fact_sales JOIN dim_product USING (product_name)"
