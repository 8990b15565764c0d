"""DuckDB reference queries that give the expected results for the reader and writer tests."""

from shelfmart.operators.sql import ZONE_SELECT_LIST
from shelfmart.schemas import FEED_COLUMNS, STAR_COLUMNS, STAR_TABLES


def split_csv_fields_sql(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%'
            THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END)"""


def stacked(products: str, months: str, facts: str) -> str:
    return f"""
    SELECT table_name, {", ".join(STAR_COLUMNS)} FROM (
        SELECT 'dim_product' AS table_name, * FROM ({products})
        UNION ALL BY NAME SELECT 'dim_date' AS table_name, * FROM ({months})
        UNION ALL BY NAME SELECT 'fact_sales' AS table_name, * FROM ({facts}))"""


def _describe_tables_sql(prefix: str) -> str:
    return "\nUNION ALL ".join(
        f"""SELECT '{prefix}{table.name}' AS table_name, {position} AS column_position,
            '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
            count(*) AS row_count, count(*) - count({field.name}) AS null_count FROM {table.name}"""
        for table in STAR_TABLES
        for position, field in enumerate(table.schema, start=1)
    )


CSV_HEADERS = rf"""
SELECT *, list_transform({split_csv_fields_sql("header_line")},
    lambda h: translate(lower(regexp_replace(h, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' /', '__'))
    AS names
FROM csv_files
"""

CSV_RECORDS = f"""
SELECT file_id, arrived_at, names,
    list_transform(names, lambda name, i: trim(nullif(cells[i], ''), ' ')) AS whole_record,
    {", ".join(f"nullif(cells[list_position(names, '{c}')], '') AS {c}" for c in FEED_COLUMNS)}
FROM ({CSV_HEADERS})
JOIN (SELECT file_id, {split_csv_fields_sql("line_text")} AS cells FROM csv_lines
      WHERE trim(line_text, ' ') <> '') USING (file_id)
WHERE list_unique(names) = len(names)
"""

CSV_SCAN = f"SELECT * EXCLUDE (arrived_at, names, whole_record) FROM ({CSV_RECORDS})"

COLUMN_NAMES = (
    "list_transform(names, lambda name, i: if(name = '', '_c' || (i - 1), name))"
)
CSV_COLUMNS = f"""
SELECT file_id, column_name, count(cell) AS filled_values FROM (
    SELECT file_id, unnest({COLUMN_NAMES}) AS column_name, unnest(whole_record) AS cell
    FROM ({CSV_RECORDS})
    UNION ALL SELECT file_id, unnest({COLUMN_NAMES}), NULL
    FROM ({CSV_HEADERS}) WHERE list_unique(names) = len(names))
GROUP BY ALL
"""

STORED_ZONE = f"SELECT {ZONE_SELECT_LIST} FROM transformed_listings"
STORED_STAR = stacked("FROM dim_product", "FROM dim_date", "FROM fact_sales")
REGISTER_CURATED = _describe_tables_sql("curated_")
WAREHOUSE_COLUMNS = _describe_tables_sql("")
EMPTIED_WAREHOUSE = "\nUNION ALL ".join(
    f"""SELECT '{t.name}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after
    FROM {t.name}"""
    for t in STAR_TABLES
)
WRITE_CLUSTERED_FACT = "SELECT * FROM fact_sales"
