"""Fuzz tests comparing the purchase parser and validator with Python's `json` on randomly mutated lines."""

import json
import random

import pytest

from shelftally.loads.validation import check_purchase_lines
from shelftally.sources.inference import infer_json_schema
from tests.builders import make_feed_df, collect_rows, write_lines

VALUES = [
    7,
    -0.0,
    2.5,
    1e300,
    200,
    2**63,
    -(2**63),
    "7",
    "",
    "NaN",
    'a"b\\ñ',
    True,
    None,
    [],
    [1, {}],
    {},
]
FRAGMENTS = [*"{}[]\",:.\\ -+e0'\t", "null", "NaN", "\\u12", "}{", '"x":1,', ""]
LINE_TEMPLATES = [
    '@,"purchased_at":"2025-04-28T00:14:03Z"',
    '@,"complete":true} junk',
    '0,"record":@',
    "@,@",
    "null,@",
    "[@]",
    '@,{"seal":true}]} junk',
    '@],"records":[@',
    " @ ",
]


def refuse(constant):
    raise ValueError(constant)


def parsed(line):
    """Parse a line as a JSON object, returning None if it is malformed or not an object."""
    try:
        value = json.loads(line, parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(9)

    def maybe_mutate(value):
        return value if rng.random() < 0.85 else rng.choice(VALUES)

    def generate_line():
        location = {"lat": maybe_mutate(1.5), "lon": maybe_mutate(-3.25)}
        record = {
            "product_id": 12,
            "item_type": "shoe",
            "price": 9.5,
            "location": location,
            "shop_id": 3,
            "gift": {},
        }
        text = json.dumps(
            {name: maybe_mutate(value) for name, value in record.items()},
            separators=(",", ":"),
        )
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(FRAGMENTS)
                + text[pos + rng.choice([0, 0, 1, 1, 1000]) :]
            )
        comma_positions = [
            pos for pos, character in enumerate(text) if character == ","
        ]
        if comma_positions and rng.random() < 0.05:
            pos = rng.choice(comma_positions)
            text = f"{text[:pos]}}}{text[pos:-1]}"
        if rng.random() < 0.1:
            text = rng.choice(LINE_TEMPLATES).replace("@", text)
        return text

    return [
        text for text in (generate_line() for _ in range(20_000)) if text.strip(" \t")
    ]


def typed_value_or_none(value, *allowed_types):
    if type(value) not in allowed_types:
        return None
    if float in allowed_types:
        return float(value)
    return None if isinstance(value, int) and not -(2**63) <= value < 2**63 else value


def expected_row(line):
    if (record := parsed(line)) is None:
        return (line, "broken_json", *[None] * 5)
    location = typed_value_or_none(record.get("location"), dict) or {}
    numeric_fields = [
        (record.get("product_id"), int),
        (record.get("shop_id"), int),
        (record.get("price"), int, float),
    ]
    numeric_fields += [(location.get(name), int, float) for name in ("lat", "lon")]
    other_fields = [(record.get("item_type"), str), (record.get("location"), dict)]
    values = [typed_value_or_none(*field) for field in numeric_fields]
    if any(
        field[0] is not None and typed_value_or_none(*field) is None
        for field in numeric_fields + other_fields
    ):
        return (line, "wrong_type", *values)
    if None in values[:3]:
        return (line, "missing_field", *values)
    return (line, "bad_longitude" if abs(values[4] or 0) > 180 else None, *values)


def expected_leaves(records, prefix=""):
    for name in {name for record in records for name in record}:
        values = [record[name] for record in records if record.get(name) is not None]
        if values and all(isinstance(value, dict) for value in values):
            yield from expected_leaves(values, f"{prefix}{name}.")
            continue
        type_map = {
            "bigint": [int],
            "double": [int, float],
            "boolean": [bool],
            "array": [list],
        }
        compatible_types = [
            sql_type
            for sql_type in type_map
            if values
            and all(
                typed_value_or_none(value, *type_map[sql_type]) is not None
                for value in values
            )
        ]
        yield prefix + name, compatible_types[0] if compatible_types else "string"


def test_parsed_fields_and_rejection_reasons_match_reference(spark, lines):
    validated = check_purchase_lines(make_feed_df(spark, [(0, 1, lines)])).orderBy(
        "line_id"
    )
    rows = collect_rows(
        validated.select(
            "line", "reason", "product_id", "shop_id", "price", "location.*"
        )
    )
    assert [row for row in rows if row != expected_row(row[0])] == []
    assert len(rows) == len(lines)


def test_inferred_schema_matches_reference(spark, lines, tmp_path):
    expected = expected_leaves(
        [record for record in map(parsed, lines) if record is not None]
    )
    assert sorted(
        collect_rows(infer_json_schema(spark, write_lines(tmp_path / "a.json", lines)))
    ) == sorted(expected)
