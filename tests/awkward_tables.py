"""Small test tables covering edge cases that are rare in real data.

All data, including the malformed text, is synthetic. Values are drawn from small pools so that
ties, duplicates, zero sums and half-cent amounts are common.
"""

from datetime import datetime, timedelta
from random import Random

from tests.rows import NOON, day

CUSTOMERS = [
    "C1",
    "c1",
    "C1 ",
    "007",
    "7",
    "",
    "Zoë",
    "😀",
    "\uffee",
    *map(str, range(100, 125)),
]
PRODUCTS = [
    "P1",
    "p1",
    " P1",
    "",
    "é",
    "e\u0301",
    *(f"P{number}" for number in range(2, 44)),
]
CATEGORIES = ["Tools", "tools", 'Pots, "Pans"', "", None]
SUB_CATEGORIES = [None, "", "x" * 300, "😀", *(f"S{number}" for number in range(10))]
LOCATIONS = [
    ("West", "Utah"),
    ("West", None),
    ("West", None),
    ("West", ""),
    ("west", "Utah"),
    ("East", "Ohio"),
    ("East", "Ohio"),
    ("Øst", None),
]
AMOUNTS = [0.0, 0.005, 0.0049, 1.0, 1.0, 2.675, 16.0, 32.0, 32.0, 0.1, 0.2, 99999.9999]
DISCOUNTS = [0.0, 0.0, 0.0001, 0.1, 0.1001, 0.3, 0.3001, 1.0, -0.1]
DAY_OFFSETS = [
    -370,
    -366,
    -365,
    -2,
    -1,
    *range(0, 9),
    30,
    31,
    38,
    39,
    59,
    69,
    70,
    89,
    90,
    120,
    364,
    365,
]

NULL_MARKERS = [None, "", "NA", "NaN", "#N/A"]
IMPOSSIBLE_DATES = [
    "2025-02-30",
    "2/29/2025",
    "13/1/2025",
    "0000-01-01",
    "2025-01-05 24:00:00",
]
UNSUPPORTED_FORMAT_DATES = [
    "2025",
    "2025-1-5",
    "20250105",
    "1/5/25",
    "2025-01-05T10:00:00",
    "２０２５-01-05",
]
PADDED_DATES = [
    " 2025-01-05",
    "2025-01-05 ",
    "2025-01-05\n",
    "+2025-01-05",
    "2025-01-05 10:00",
]
INVALID_DATES = (
    NULL_MARKERS + IMPOSSIBLE_DATES + UNSUPPORTED_FORMAT_DATES + PADDED_DATES
)

NON_NUMBERS = [" ", "-", ".", "1e", "1.2.3", "1 2", "inf", "-Infinity", "1e999"]
FORMATTED_NUMBERS = [
    "$12.50",
    "1,204.50",
    "12d",
    "12f",
    "0x10",
    "\t1",
    "1\n",
    "1_000",
    "１２",
]
INVALID_NUMBERS = NULL_MARKERS + NON_NUMBERS + FORMATTED_NUMBERS
EDGE_CASE_NUMBERS = [" 2", "2 ", "+2", "2.", ".5", "2.9", "02", "2e0", "25E-1", "-0"]
EDGE_CASE_QUANTITIES = [
    "2147483647.9",
    "2147483648",
    "-2147483648.9",
    "-2147483649",
    "-0.9",
    "1e10",
]


def build_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    customers = [
        {"customer_sk": 3 * index + 2, "customer_id": customer_id, "created_at": NOON}
        for index, customer_id in enumerate(CUSTOMERS[:-6])
    ]
    products = [
        {
            "product_sk": 500 - 7 * index,
            "product_id": product_id,
            "category": rng.choice(CATEGORIES),
            "sub_category": rng.choice(SUB_CATEGORIES),
            "created_at": NOON,
        }
        for index, product_id in enumerate(PRODUCTS[:-6])
    ]
    regions = [
        {"region_sk": 2**33 + 2 * index, "region": region, "state": state}
        for index, (region, state) in enumerate(LOCATIONS)
    ]
    return {
        "dim_customer": customers,
        "dim_product": products,
        "dim_region": regions,
        "dim_date": _make_date_rows(rng),
        "prior_summary": _make_prior_summary_rows(rng),
        "fact_sales": _make_fact_rows(rng, customers, products, regions),
        "stg_sales": _make_staging_rows(rng),
        "order_feed": _make_feed_rows(rng),
    }


def make_raw_record(rng: Random, junk_share: float = 0.04) -> dict:
    """Generate a raw order record as an outlet might send it."""

    def random_date_str() -> str | None:
        date = day(rng.choice(DAY_OFFSETS))
        valid_dates = [
            f"{date}",
            f"{date} 23:59:59",
            f"{date.month}/{date.day}/{date.year}",
        ]
        return rng.choice(INVALID_DATES if rng.random() < junk_share else valid_dates)

    def random_number_str(edge_cases: list[str]) -> str | None:
        if rng.random() < junk_share:
            return rng.choice(INVALID_NUMBERS)
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.3
            else str(rng.choice(AMOUNTS[:5]))
        )

    region, state = rng.choice([*LOCATIONS, ("North", "NA"), ("null", "Utah")])
    return {
        "order_id": rng.choice([None, "N/A", *(f"O{number}" for number in range(12))]),
        "order_date": random_date_str(),
        "ship_date": random_date_str(),
        "customer_id": rng.choice(
            [customer_id for customer_id in CUSTOMERS if customer_id] * 3 + ["NULL"]
        ),
        "region": region,
        "state": state,
        "category": rng.choice(CATEGORIES),
        "sub_category": rng.choice([*SUB_CATEGORIES, "back\\slash", " NA"]),
        "product_id": rng.choice([*PRODUCTS[:8], *PRODUCTS[-4:]]),
        "sales": random_number_str(EDGE_CASE_NUMBERS),
        "quantity": random_number_str(EDGE_CASE_NUMBERS + EDGE_CASE_QUANTITIES),
        "discount": random_number_str(INVALID_NUMBERS),
        "profit": random_number_str(["-1", "-0.005", *EDGE_CASE_NUMBERS]),
    }


def _or_null(rng: Random, value: object, share: float = 0.06) -> object:
    return None if rng.random() < share else value


def _skewed_choice(rng: Random, choices: list) -> object:
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _date_key(offset: int) -> int:
    return int(day(offset).strftime("%Y%m%d"))


def _make_date_rows(rng: Random) -> list[dict]:
    return [
        {
            "date_sk": _date_key(offset),
            "full_date": day(offset),
            "day_name": _or_null(rng, day(offset).strftime("%A")),
            "quarter": _or_null(rng, (day(offset).month + 2) // 3),
            "year": _or_null(rng, day(offset).year),
            "is_weekend": _or_null(rng, day(offset).weekday() >= 5),
        }
        for offset in [*DAY_OFFSETS[2:], 500, 501]
    ]


def _make_prior_summary_rows(rng: Random) -> list[dict]:
    group_keys = [
        (offset, region)
        for offset in (-1, 0, 1, 700)
        for region in ("West", "west", "Gone")
    ]
    return [
        {
            "agg_sk": 5 * index + 1,
            "agg_date": day(offset),
            "region": region,
            "category": "Tools",
            "total_sales": _or_null(rng, 1.5, 0.3),
            "total_orders": 9,
            "refreshed_at": NOON,
        }
        for index, (offset, region) in enumerate(group_keys)
    ]


def _make_measures(rng: Random) -> dict:
    return {
        "sales": rng.choice([*AMOUNTS, -1.0, -32.0]),
        "quantity": _or_null(rng, rng.choice([1, 1, 2, 0, -1, 2**31 - 1])),
        "discount": rng.choice(DISCOUNTS),
        "profit": rng.choice([1, -1]) * rng.choice(AMOUNTS),
        "ship_date": _or_null(rng, day(rng.choice([*DAY_OFFSETS, 500, 27_000]))),
    }


def _make_fact_rows(
    rng: Random, customers: list, products: list, regions: list
) -> list[dict]:
    def random_foreign_key(dim_rows: list[dict], key_col: str) -> object:
        return _or_null(
            rng, _skewed_choice(rng, [*(row[key_col] for row in dim_rows), -1])
        )

    rows = []
    for sale_sk in rng.sample(range(1, 2**40), 700):
        offset = _skewed_choice(rng, DAY_OFFSETS[5:] + DAY_OFFSETS[:5])
        rows.append(
            _make_measures(rng)
            | {
                "sale_sk": sale_sk,
                "order_id": _skewed_choice(
                    rng, ["O1", "o1", "", *(f"O{n}" for n in range(2, 90))]
                ),
                "customer_sk": random_foreign_key(customers[:-2], "customer_sk"),
                "product_sk": random_foreign_key(products[:-2], "product_sk"),
                "region_sk": random_foreign_key(regions[:-1], "region_sk"),
                "date_sk": _or_null(rng, _date_key(offset)),
                "order_date": _or_null(rng, day(offset)),
                "loaded_at": NOON,
            }
        )
    return rows


def _make_staging_rows(rng: Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-1000, 2**40), 600):
        region, state = rng.choice(
            [*LOCATIONS, ("North", None), ("North", "Iowa"), ("", "")]
        )
        order_line = _make_measures(rng) | {
            "order_id": _skewed_choice(
                rng, ["O1", "o1", "", *(f"O{n}" for n in range(80, 120))]
            ),
            "order_date": day(rng.choice(DAY_OFFSETS)),
            "customer_id": _skewed_choice(rng, CUSTOMERS),
            "region": region,
            "state": state,
            "category": rng.choice(CATEGORIES),
            "sub_category": rng.choice(SUB_CATEGORIES),
            "product_id": _skewed_choice(rng, PRODUCTS),
            "discount": rng.choice([*DISCOUNTS, float("nan"), -0.0]),
        }
        ingested_at = datetime(2024, 1, 8) + timedelta(
            days=rng.choice([0, 1, 2]), microseconds=-1
        )
        line_with_nulls = {
            column: _or_null(rng, value) for column, value in order_line.items()
        }
        rows.append(line_with_nulls | {"row_id": row_id, "ingested_at": ingested_at})
    return rows


def _make_feed_rows(rng: Random) -> list[dict]:
    deliveries = {
        400: [make_raw_record(rng) for _ in range(20)],
        401: [make_raw_record(rng) for _ in range(220)],
        403: [make_raw_record(rng, junk_share=1) for _ in range(60)],
        404: [make_raw_record(rng) for _ in range(220)],
        409: [
            make_raw_record(rng) | {"sales": rng.choice(["1", "-1"])}
            for _ in range(200)
        ],
    }
    records = [
        record | {"delivery_date": day(offset)}
        for offset, delivery in deliveries.items()
        for record in delivery
    ]
    rng.shuffle(records)
    return [record | {"record_id": 3 * index} for index, record in enumerate(records)]
