"""Tests for money, text, date and area column expressions, checked against plain Python."""

import csv
import io
import math
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelftally.functions import dates, geo, money, text
from tests.builders import day, hour, collect_rows, make_df

hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, arrow_type=None):
    return [
        value
        for (value,) in collect_rows(
            make_df(spark, value=pa.array(values, arrow_type)).select(expression)
        )
    ]


@hypothesis_settings
@given(
    st.lists(
        st.floats(-1e15, 1e15)
        | st.integers(-(10**9), 10**9).map(lambda cents: cents / 100),
        min_size=20,
        max_size=60,
    )
)
def test_exact_sum_matches_decimal_sum(spark, prices):
    with localcontext(prec=50):
        expected = sum(
            Decimal(repr(price)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            for price in prices
        )
    fast_sum = money.exact_sum().alias("fast")
    plain_sum = money.sum_totals(money.amount()).alias("plain")
    sums_df = make_df(spark, price=prices).agg(fast_sum, plain_sum)
    assert collect_rows(
        sums_df.selectExpr("fast.exact AS fast", "plain.exact AS plain")
    ) == [(expected, expected)]


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.1] * 10, 1.0),
        ([1e20, 0.01, -1e20], 0.01),
        ([9e18] * 4, 3.6e19),
        ([1e22, 5.0, -1e22], 5.0),
        ([1e300, 0.01], 1e300),
        ([1.7e308, 1.7e308, -1.7e308], 1.7e308),
        ([2.5, math.nan, math.inf, -math.inf, None], 2.5),
        ([math.nan, None], None),
    ],
)
def test_revenue(spark, prices, expected):
    assert evaluate(spark, money.revenue("value"), prices, pa.float64()) == [expected]


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        ("0.25", 2, 0.13),
        ("-0.25", 2, -0.13),
        ("0.049999", 10, 0.0),
        ("-0.049999", 10, 0.0),
        ("1", 0, None),
    ],
)
def test_mean_is_rounded_only_once(spark, total, count, expected):
    mean = money.rounded_mean(
        money.as_total(lit(total).cast(money.EXACT_TYPE), lit(0.0)), col("value")
    )
    assert evaluate(spark, mean, [count]) == [expected]


def test_percentage_rounds_half_up(spark):
    assert evaluate(spark, money.percentage(col("value"), lit(160)), [23, 0, 160]) == [
        14.38,
        0.0,
        100.0,
    ]


def test_area_boundaries_are_exact(spark):
    cases = [
        (-180.01, 6),
        (-180.0, 1),
        (-108.01, 1),
        (-108.0, 2),
        (-36.0, 3),
        (35.99999999999999, 3),
        (36.0, 4),
        (108.0, 5),
        (180.0, 5),
        (180.01, 6),
        (math.nan, 6),
        (-math.inf, 6),
        (None, 6),
    ]
    longitudes = [lon for lon, _ in cases]
    expected = [f"Area{area_number}" for _, area_number in cases]
    assert evaluate(spark, geo.area("value"), longitudes) == expected
    assert list(map(geo.area_rule(), longitudes)) == expected


def test_date_functions_ignore_session_time_zone(spark, as_if_large):
    timestamps = [
        hour(-0.001),
        hour(0),
        hour(23.999),
        datetime(1969, 12, 31, 23, 59, 59, 1, timezone.utc),
    ]
    assert evaluate(spark, dates.utc_date("value"), timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]
    assert evaluate(spark, dates.utc_midnight("value"), [day(1)]) == [hour(24)]
    assert evaluate(spark, dates.week_start("value"), [day(-1), day(0), day(6)]) == [
        day(-7),
        day(0),
        day(0),
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text(' ,"a1ñ;\\', max_size=6), min_size=1, max_size=5),
        min_size=10,
        max_size=30,
    )
)
def test_csv_fields_parses_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(spark, text.csv_fields(col("value")), buffer.getvalue().splitlines())
        == rows
    )


def test_csv_fields_handles_very_long_quoted_field(spark):
    line = '1,"' + 'a,""' * 100_000 + '",2'
    assert evaluate(spark, text.csv_fields(col("value")), [line]) == [
        ["1", 'a,"' * 100_000, "2"]
    ]


def test_to_integer_parses_only_valid_integer_strings(spark):
    cases = {" +7 ": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "12.5", "12.0", "1e3", "n/a", ""])
    cases |= dict.fromkeys(
        ["\t7", "7\N{NO-BREAK SPACE}", "\N{ARABIC-INDIC DIGIT SEVEN}"]
    )
    assert evaluate(spark, text.to_integer(col("value")), list(cases)) == list(
        cases.values()
    )


def test_parse_timestamp_requires_utc_offset(spark, as_if_large):
    cases = {
        "2025-03-03T01:00:00Z": hour(1),
        "2025-03-03T01:00Z": hour(1),
        "2025-03-03T03:00:00+02:00": hour(1),
        "2025-03-03T00:30:00-0030": hour(1),
        "2025-03-03T02:00+01": hour(1),
        "2025-03-03T00:00:03.6Z": hour(0.001),
    }
    cases |= dict.fromkeys(
        [
            "2025-03-03T01:00:00",
            "03/03/2025 01:00",
            "2025-03-03",
            "2025-13-03T01:00:00Z",
            "now",
        ]
    )
    assert evaluate(spark, text.parse_timestamp(col("value")), list(cases)) == list(
        cases.values()
    )
