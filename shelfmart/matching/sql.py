"""Brute-force DuckDB reference queries that the tests compare the matching jobs against."""

RESPELLED_LISTINGS = r"""
WITH spelled AS (
    SELECT regexp_replace(lower(product_name), '[^\pL\p{Nd}]', '', 'g') AS name_key, product_name,
        count(*) AS n
    FROM fact_sales GROUP BY ALL
)
SELECT name_key, first(product_name ORDER BY n DESC, product_name) AS usual_name,
    count(*) AS spellings, sum(n)::BIGINT AS listings
FROM spelled WHERE name_key <> '' GROUP BY name_key HAVING spellings > 1
"""

SIMILAR_PRODUCT_NAMES = r"""
WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS n FROM (
        SELECT DISTINCT product_name,
            unnest(regexp_extract_all(lower(product_name), '[\pL\p{Nd}]+')) AS word
        FROM dim_product)
)
SELECT a.product_name AS name_a, b.product_name AS name_b,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.product_name < b.product_name
GROUP BY name_a, name_b, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""

PRODUCT_IDENTITY_CLUSTERS = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT trim(product_name, ' ') AS title,
        nullif(regexp_extract(trim(product_url, ' '), '^[^?#]*'), '') AS page,
        nullif(regexp_extract(trim(image_url, ' '), '^[^?#]*'), '') AS picture
    FROM raw_listings WHERE title <> ''
), links AS (
    SELECT a.title, b.title AS other FROM seen a JOIN seen b USING (page)
    UNION SELECT a.title, b.title FROM seen a JOIN seen b USING (picture)
), reached (product_name, title) AS (
    SELECT title, title FROM seen
    UNION SELECT product_name, other FROM reached JOIN links USING (title)
)
SELECT product_name, min(title) AS family_name, count(*) AS family_size FROM reached GROUP BY ALL
"""
