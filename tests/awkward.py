"""Test tables sampled from small pools of edge-case values, with many nulls, ties and duplicates.

All data is synthetic, including the deliberately malformed CSV lines and storage notifications.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from shelfmart.schemas import FEED_COLUMNS
from tests.builders import HEADERS, to_csv_line, parse_utc

NAMES = [
    *["Hot Sponsored Fan"] * 8,
    *(
        None,
        "",
        "Lamp",
        "lamp",
        "LAMP!",
        "\tLamp",
        "Lamp\u00a0",
        "Lámp",
        "★",
        "😀 Mug",
        "￮ Mug",
    ),
    *(
        "Desk best SELLER",
        "Desk Bestseller",
        "Desk Best  Seller",
        "unsponsored Cable",
        "# 1 \\",
    ),
    *(
        '15" TV, big',
        "a b c d e",
        "a b c d",
        "e d c b a",
        "é" * 128,
        "x" * 255,
        "x" * 256,
    ),
]
CATEGORIES = ["Home", "Home", "Home", "home", "Tools, DIY", None, "ü" * 130]
PRICES = [None, 0.0, 0.5, 10.0, 10.0, 10.001, 10.002, 10.003, 12.5, 40.0, 999.99, 1e5]
NUMBER_TEXTS = [
    *(
        None,
        "",
        "  ",
        "5",
        " 5 ",
        "$5.00",
        "$1,299.99",
        "12.",
        ".5",
        ".",
        "-5",
        "007",
        "1.2K",
    ),
    *(
        "1.2.3",
        "1.234,56 €",
        "$10.99 - $20.99",
        "4.6 out of 5",
        "4 out of 5",
        "free",
        "７５",
    ),
]
TIME_TEXTS = [
    *(
        None,
        "",
        " ",
        "2025",
        "2025-08",
        "2025-08-21",
        " 2025-08-21 10:00:00 ",
        "2025-08-21T10:00",
    ),
    *(
        "2025-08-31T23:30:00-02:00",
        "2025-09-01T01:30:00Z",
        "2025-09-01T03:30+0200",
        "10:00:00",
    ),
    *(
        "2025-10-05 08:00:00.25",
        "2025-10-05 08:00:00.250001",
        "2025-02-30",
        "08/21/2025",
        "now",
    ),
]
URLS = [None, "", " ", "?q", *(f"https://shop.example/{n}" for n in range(400))]
MONTHS = [(2024, 8), (2024, 12), (2025, 1), (2025, 2), (2025, 8), (2025, 9)]
MINUTES = [
    0,
    0,
    1,
    2,
    3,
    30,
    60,
    90.001,
    600,
    1439.99,
    1440,
    20 * 1440 + 600,
    27 * 1440,
]


def _random_raw_row(rng: random.Random) -> list[str | None]:
    name = rng.choice(NAMES)
    return [
        name and rng.choice(["", "", " "]) + name,
        rng.choice([*CATEGORIES, "  "]),
        *rng.choices(NUMBER_TEXTS, k=4),
        rng.choice(TIME_TEXTS),
        rng.choice(
            [None, " ", "café 😀", 'say "hi", twice', "back\\slash\\", "two\r\nlines\n"]
        ),
        *(rng.choice(URLS[:4] * 800 + URLS) for _ in range(2)),
    ]


def _add_near_duplicates(rng: random.Random, rows: list[list]) -> list[list]:
    duplicates = [list(row) for row in rng.choices(rows, k=len(rows))]
    for row in duplicates[::2]:
        column_index = rng.randrange(len(FEED_COLUMNS))
        row[column_index] = rng.choice(
            [None, "", " ", f" {row[column_index] or ''}", f"${row[column_index]}"]
        )
    return rows + duplicates


def _random_listing(rng: random.Random) -> dict:
    year, month = rng.choice(MONTHS)
    collected_at = parse_utc(f"{year}-{month:02}-01") + timedelta(
        minutes=rng.choice(MINUTES)
    )
    row = {
        "product_name": rng.choice(NAMES),
        "category": rng.choice(CATEGORIES),
        "current_discounted_price": rng.choice(PRICES),
        "listed_price": rng.choice(PRICES),
        "rating": rng.choice([None, 0.0, 3.0, 4.5, 4.5, 4.501, 5.05, 6.0, 45.0]),
        "number_of_reviews": rng.choice([None, 0.0, 1.2, 7.0, 7.0, 300.0, 5e4]),
        "collected_at": collected_at,
        "discount_amount": rng.choice([None, -2.0, 0.0, 3.5]),
        "discount_flag": rng.randrange(2),
        "rating_bucket": rng.choice(
            ["Excellent", "Good", "Good", "Poor", "Poor", "P" * 51]
        ),
        "crawl_year": year,
        "crawl_month": month,
    }
    time_columns = ["collected_at", "crawl_year", "crawl_month"]
    return row | dict.fromkeys(
        rng.choice([[]] * 20 + [time_columns] + [[name] for name in time_columns])
    )


def _random_csv_tables(rng: random.Random) -> dict[str, list]:
    headers = {
        1: HEADERS,
        2: [*(name.upper() for name in HEADERS), "Ship.Weight (kg)", 'A, "b"/`c`'],
        3: [*HEADERS[:3], "Seller", *HEADERS[4:]],
        4: HEADERS[:4],
        5: [*HEADERS, "listed_price", "RATING", "rating"],
        6: HEADERS[:7],
        -7: HEADERS,
    }
    lines = []
    for file_id, header in [*headers.items(), (99, HEADERS)]:
        rows = _add_near_duplicates(rng, [_random_raw_row(rng) for _ in range(25)])
        file_lines = [
            to_csv_line([*row, rng.choice("xy"), " z", ""][: len(header)])
            for row in rows
        ]
        file_lines += [
            "",
            "   ",
            ",",
            '"cut, off',
            'a,"cut ""off""',
            "a," * 20,
            to_csv_line(header),
        ]
        lines += [(file_id, text) for text in file_lines if "\n" not in text]
    headers |= {8: HEADERS, 9: list("abcdefg")}
    lines += [
        (9, "+1,2147483648,9223372036854775808,2025-08-21 10:00:00,2025-08-21,1,"),
        (
            9,
            '-2147483648,"1",.5e-3,2025-08-21T10:00Z,2025-08-22,2025-08-21 10:00:00,""',
        ),
    ]
    arrival_times = {
        file_id: parse_utc(f"2025-10-0{1 + file_id % 3}") for file_id in headers
    }
    return {
        "csv_files": [
            (key, arrival_times[key], to_csv_line(header))
            for key, header in headers.items()
        ],
        "csv_lines": [(line_number, *line) for line_number, line in enumerate(lines)],
    }


def _random_notification(rng: random.Random) -> str | None:
    def make_record() -> dict:
        keys = [
            "transformed/a.parquet",
            "transformed/b%3D.parquet",
            "transformed/B.PARQUET",
            "c",
        ]
        s3_object = {
            "key": rng.choice([*keys, None]),
            "size": rng.choice([None, 5, 7, 2**40]),
        }
        time_of_day = rng.choice(
            ["10:00:00Z", "10:09:59.999Z", "10:10:00Z", "12:05:00+02:00", "noon"]
        )
        non_null_fields = {
            name: value for name, value in s3_object.items() if value is not None
        }
        return {
            "eventTime": f"2025-{rng.choice([10, 11])}-01T{time_of_day}",
            "s3": {"object": non_null_fields},
        }

    payload = json.dumps({"Records": [make_record() for _ in range(rng.randrange(4))]})
    malformed_payloads = [
        None,
        "",
        "{}",
        "[]",
        payload[:-1],
        payload[:-9],
        payload.replace('"', "'"),
    ]
    return rng.choice([payload] * 3 + malformed_payloads)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate edge-case rows for every archive table."""
    rng = random.Random(seed)
    raw_rows = [
        [delivery_id, *row]
        for delivery_id, n_rows in {1: 60, 2: 2, 3: 40, 10: 3, -4: 30, 99: 10}.items()
        for row in _add_near_duplicates(
            rng, [_random_raw_row(rng) for _ in range(n_rows)]
        )
    ]
    arrival_dates = {
        3: "2025-10-01",
        1: "2025-10-02",
        -4: "2025-10-02",
        5: "2025-10-03",
    }
    arrival_dates |= {10: "2025-10-04", 2: "2025-10-04"}
    transformed_rows = [_random_listing(rng) for _ in range(400)]
    return _random_csv_tables(rng) | {
        "raw_listings": raw_rows,
        "deliveries": [
            (delivery_id, parse_utc(day)) for delivery_id, day in arrival_dates.items()
        ],
        "transformed_listings": transformed_rows + transformed_rows[:40],
        "fact_sales": transformed_rows[:150]
        + transformed_rows[:20] * 2
        + [_random_listing(rng) for _ in range(150)],
        "dim_product": [(rng.choice(NAMES), rng.choice(CATEGORIES)) for _ in range(60)],
        "dim_date": [*MONTHS[1:], MONTHS[1], (None, None), (2025, None), (2030, 1)],
        "storage_notifications": [
            (n % 90, parse_utc("2025-12-01"), _random_notification(rng))
            for n in range(120)
        ],
    }


def make_null_tables() -> dict[str, list]:
    """Generate rows for every archive table with all nullable columns set to null."""
    timestamp = parse_utc("2025-01-01")
    listing_rows = [{"discount_flag": 0, "rating_bucket": "Poor"}] * 6
    return {
        "raw_listings": [(1,)] * 3,
        "deliveries": [(1, timestamp)],
        "csv_files": [(1, timestamp, to_csv_line(HEADERS)), (2, timestamp, "rating,")],
        "csv_lines": [(1, 1, ","), (2, 2, '""')],
        "transformed_listings": listing_rows,
        "fact_sales": listing_rows,
        "dim_product": [{}],
        "dim_date": [{}],
        "storage_notifications": [(1, timestamp)],
    }
