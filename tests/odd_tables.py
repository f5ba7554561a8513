"""Small tables of edge-case rows. All values, including the deliberately malformed lines, are synthetic test data."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    FEED_ARROW_SCHEMA,
    PURCHASES_ARROW_SCHEMA,
    STOCK_ARROW_SCHEMA,
    make_feed_rows,
    hour,
    make_stock_level,
    make_purchase,
)

# Repeated values skew the distribution: the first product and the first shop each get about a third of the rows.
PRODUCTS = [7] * 6 + [None, -3, 0, 1, 2, 3, 4, 5, 2_000_000_000_001, 2**63 - 1]
SHOPS = [4] * 3 + [None, -1, 1, 2, 3, 5, 6]
TYPES = ["shoe"] * 4 + ["Shoe", "shoe ", "", None, "baño", "a > b" * 200]
TYPES += ["ban\N{COMBINING TILDE}o", "\N{FULLWIDTH TILDE}", "\N{WRAPPED PRESENT}"]
PRICES = (
    [19.99] * 5
    + [25.0] * 3
    + [
        0.0,
        -19.99,
        1.005,
        0.1,
        1999.0,
        1234567.891,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
)
PAYMENTS = ["paypal"] * 3 + [
    "PayPal",
    " paypal",
    "card",
    "cash",
    "",
    " ",
    "unknown",
    None,
]
LONGITUDES = [
    -180.0,
    -108.0,
    -36.0,
    35.99999999999999,
    36.0,
    108.0,
    180.0,
    180.01,
    -0.5,
    -999.0,
    math.nan,
    None,
]
LATITUDES = [40.5] * 5 + [90.0, -90.0, 91.0, math.nan, None]
SALE_DAYS = [
    number for number in range(-2, 34) if number != 4 and not 14 <= number < 21
]

MALFORMED_PURCHASE_LINES = [
    '{"product_id":1,"price":2.5,"shop_id":1,"location":{"lat":7.',
    '{"product_id":1,"price":2.5,"shop_id":1,"location":{"lat":7.5}',
    '{"product_id":1,"item_type":"a\\q}',
    '{"product_id":1}{"product_id":2}',
    '{"product_id":1} and more',
    '[{"product_id":1}]',
    "{'product_id':1}",
    '{"product_id":01}',
    '"end of batch"',
    "null",
    "0",
    "{",
]
EDGE_CASE_PURCHASE_LINES = [
    "",
    " \t ",
    "{}",
    ' {"shop_id" : 1, "price" : 1e2, "product_id" : -0} ',
    '{"product_id":"7","price":"12,50","shop_id":1}',
    '{"product_id":7.0,"price":"NaN","shop_id":true}',
    '{"product_id":9223372036854775808,"price":1,"shop_id":1}',
    '{"Product_ID":7,"price":1,"shop_id":1}',
    '{"product_id":7,"price":1,"shop_id":1,"location":"unknown"}',
    '{"product_id":7,"price":1,"shop_id":1,"location":{"lat":"north","lon":200}}',
    '{"product_id":7,"price":1,"shop_id":1,"item_type":12,"payment_type":false}',
    '{"product_id":7,"price":1,"shop_id":1,"item_type":"12","payment_type":"[card]"}',
    '{"product_id":7,"price":1,"shop_id":1,"item_type":["a"],"purchased_at":1741000000}',
    '{"product_id":7,"price":1,"shop_id":1,"purchased_at":"03/03/2025 12:00"}',
    '{"product_id":7,"price":1,"shop_id":1,"purchased_at":"2025-03-03T12:00:00"}',
    '{"product_id":7,"price":1,"shop_id":1,"purchased_at":"2025-02-30T12:00:00Z"}',
    '{"product_id":7,"price":1,"shop_id":1,"purchased_at":"2025-03-03T12:00:00.25-03:30"}',
    '{"product_id":7,"price":1,"shop_id":1,"coupon":{"code":"A","terms":{"percent":5.0}},"tags":[],"gift":true}',
    json.dumps(
        {
            "product_id": 7,
            "price": 1,
            "shop_id": 1,
            "gift_note": 'a "long" note\n' * 2000,
            "extra": None,
        }
    ),
]
EDGE_CASE_STOCK_LINES = [
    "",
    "\t",
    "product_id,quantity",
    '"1","2"',
    " 2 , +3 ",
    "3,n/a",
    "4,12.5",
    "P-5,1",
    "5",
    "5,1,1",
    ",",
    "3000000000,-9223372036854775808",
    "9223372036854775808,1",
    '1,2,"a, ""quoted"" remark"',
]


def write(data_dir: Path, keep_rows: bool = True) -> str:
    """Write the four source tables to `data_dir`, each as several Parquet files with rows in random order."""
    rng = random.Random(1)
    for name, schema, rows in [
        ("purchases", PURCHASES_ARROW_SCHEMA, _generate_purchases(rng)),
        ("stock", STOCK_ARROW_SCHEMA, _generate_stock(rng)),
        ("purchase_feed", FEED_ARROW_SCHEMA, _generate_purchase_feed(rng)),
        ("stock_feed", FEED_ARROW_SCHEMA, _generate_stock_feed(rng)),
    ]:
        rng.shuffle(rows)
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3] if keep_rows else [], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def _generate_purchase(rng: random.Random, day_offset: int) -> dict:
    choice = rng.choice
    row = make_purchase(
        choice(PRODUCTS),
        day_offset,
        choice(LATITUDES),
        choice(LONGITUDES),
        shop_id=choice(SHOPS),
    )
    delay_days = choice([0] * 8 + [-1, 1, 13, None])
    row |= {
        "item_type": choice(TYPES),
        "price": choice(PRICES),
        "payment_type": choice(PAYMENTS),
    }
    row["purchased_at"] = (
        None
        if delay_days is None
        else hour(24 * (day_offset - delay_days) + rng.randrange(24))
    )
    return row | ({"location": None} if rng.random() < 0.05 else {})


def _generate_purchases(rng: random.Random) -> list[dict]:
    rows = [_generate_purchase(rng, rng.choice(SALE_DAYS)) for _ in range(1200)]
    return (
        rows
        + rows[:100]
        + [make_purchase(7, on=9, shop_id=2)] * 60
        + [make_purchase(50, on=1), make_purchase(51, on=33, price=None)]
    )


def _generate_stock(rng: random.Random) -> list[dict]:
    quantities = [None, -2, 0, 1, 1, 2, 2, 3, 8, 8, 40]
    day_offsets = [offset for offset in range(32) if offset != 6]
    rows = [
        make_stock_level(
            rng.choice(PRODUCTS), rng.choice(quantities), rng.choice(day_offsets)
        )
        for _ in range(400)
    ]
    return (
        rows
        + rows[:40]
        + [make_stock_level(product_id, 5, on=31) for product_id in (50, 51, 52)]
    )


def _generate_purchase_feed(rng: random.Random) -> list[dict]:
    def generate_lines(count: int) -> list[str]:
        json_lines = [
            json.dumps(
                _generate_purchase(rng, 35), default=lambda value: value.isoformat()
            )
            for _ in range(count)
        ]
        return [
            line for line in json_lines if "NaN" not in line and "Infinity" not in line
        ]

    redelivered_lines = generate_lines(40)
    return make_feed_rows(
        [
            (35, 24 * 37, generate_lines(80) + MALFORMED_PURCHASE_LINES),
            (35, 24 * 37, EDGE_CASE_PURCHASE_LINES),
            (36, 24 * 38, redelivered_lines),
            (36, 24 * 39, redelivered_lines[::-1]),
            (38, 24 * 40 + 0.001, generate_lines(40)),
            (39, 24 * 41, redelivered_lines + generate_lines(20)),
            (39, 24 * 40, redelivered_lines[:20] * 2),
            (1, 24 * 40, generate_lines(30)),
            (33, 24 * 40, ["", " "]),
            (32, 24 * 40, ["{"]),
        ]
    )


def _generate_stock_feed(rng: random.Random) -> list[dict]:
    def generate_lines(template: str = "{0},{1}") -> list[str]:
        return [
            template.format(rng.choice(PRODUCTS) or "", rng.randrange(-1, 6))
            for _ in range(12)
        ]

    return make_feed_rows(
        [
            (
                35,
                24 * 35,
                ["", "product_id,quantity", *generate_lines(), *EDGE_CASE_STOCK_LINES],
            ),
            (35, 24 * 35, ["quantity,product_id", *generate_lines("{1},{0}")]),
            (36, 24 * 36, ["product_id,quantity", "60,4", *generate_lines()]),
            (36, 24 * 37, ["product_id;quantity", *generate_lines("{0};{1}")]),
            (
                38,
                24 * 38,
                [
                    'remark,"product_id",quantity,quantity,',
                    *generate_lines('"a,b",{0},{1},1e3,'),
                ],
            ),
            (39, 24 * 39, ["product_id,quantity", "7,0"]),
            (39, 24 * 40, ["product_id,quantity"]),
            (31, 24 * 40, ["product_id, quantity", "51,9"]),
            (31, 24 * 41, ["product_id,quantity", "50,9"]),
            (6, 24 * 41, ["product_id,quantity", "52,1", *generate_lines()]),
            (40, 24 * 41, [" "]),
        ]
    )
