"""Test the DataFrame and SQL versions of the daily questions against hand-computed results."""

import math

import pytest
from pyspark.sql.functions import col, concat, lit

from shelftally.analyses import areas, inventory, sales
from shelftally.analyses.report import answer_questions
from shelftally.sources import tables
from shelftally.sql import QUESTIONS, register_views, run_question, run_sql
from tests.builders import (
    collect_multiset,
    day,
    collect_rows,
    make_stock_level,
    make_purchases_df,
    make_purchase,
    make_stock_df,
)

FIELDS = ("product_id", "item_type", "price", "shop_id", "payment_type", "lon")
PURCHASES = [
    (1, "shoe", 10.0, 1, "paypal", -180.0),
    (1, "shoe", 10.0, 1, "paypal", -180.0),
    (1, "shoe", 70.0, 1, "card", -108.0),
    (2, "shoe", 60.0, 2, "paypal", -36.0),
    (2, "shoe", 60.0, 2, "paypal", 35.99),
    (3, "shoe", 40.0, 1, "PayPal", 0.0),
    (4, "shoe", 20.0, 3, "cash", 0.0),
    (1, "shirt", 30.0, 3, "cash", 0.0),
    (5, "shirt", 90.0, 2, "card", 36.0),
    (5, "shirt", 90.0, 2, "card", 108.0),
    (6, None, 35.0, 3, "cash", 180.0),
    (6, None, 4.0, 1, None, 180.01),
    (7, "shirt", 1.0, 3, "cash", None),
    (7, "shirt", None, 3, "cash", -108.01),
]
STOCK = [(1, 3), (2, 2), (3, 0), (4, None), (5, 10), (99, -1), (None, 0)]
EXPECTED_ANSWERS = {
    "top_products": [(1, 4), (2, 2), (5, 2), (6, 2), (7, 2), (3, 1), (4, 1)],
    "item_type_share": [("shoe", 50.0), ("shirt", 35.71), (None, 14.29)],
    "top_products_per_type": [
        (5, "shirt", 2, 1),
        (7, "shirt", 2, 2),
        (1, "shirt", 1, 3),
        (1, "shoe", 3, 1),
        (2, "shoe", 2, 2),
        (3, "shoe", 1, 3),
        (6, None, 2, 1),
    ],
    "above_average_products": [
        (2, "shoe", 60.0, 40.0),
        (1, "shoe", 70.0, 40.0),
        (5, "shirt", 90.0, 40.0),
    ],
    "top_shops_by_units": [(1, 5)],
    "top_shops_by_revenue": [(2, 300.0)],
    "top_areas_by_payment": [("Area1", 2)],
    "top_products_per_area": [
        ("Area1", 1, 2, 1),
        ("Area1", 7, 1, 2),
        ("Area2", 1, 1, 1),
        ("Area3", 2, 2, 1),
        ("Area3", 1, 1, 2),
        ("Area3", 3, 1, 3),
        ("Area4", 5, 1, 1),
        ("Area5", 5, 1, 1),
        ("Area5", 6, 1, 2),
        ("Area6", 6, 1, 1),
        ("Area6", 7, 1, 2),
    ],
    "lowest_revenue_areas": [("Area6", 5.0)],
    "insufficient_stock": [(1, 3, 4), (3, 0, 1)],
}


@pytest.fixture
def purchases(spark):
    return make_purchases_df(
        spark, [make_purchase(**dict(zip(FIELDS, row))) for row in PURCHASES]
    )


@pytest.fixture
def stock(spark):
    return make_stock_df(spark, [make_stock_level(*row) for row in STOCK])


def run_dataframe_and_sql(purchases, stock, question, **parameters):
    """Assert that the DataFrame and SQL versions of a purchases-only question match, and return the rows."""
    register_views(purchases, stock)
    sql_result = run_question(purchases.sparkSession, question, **parameters)
    dataframe_result = (getattr(sales, question, None) or getattr(areas, question))(
        purchases, **parameters
    )
    rows = collect_rows(dataframe_result)
    assert (sql_result.dtypes, collect_rows(sql_result)) == (
        dataframe_result.dtypes,
        rows,
    )
    return rows


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_answers_without_date_columns(spark, purchases, stock, question):
    purchases = purchases.drop("feed_date", "purchased_at")
    stock = stock.drop("feed_date")
    register_views(purchases, stock)
    normalize_order = sorted if question == "insufficient_stock" else list
    assert (
        normalize_order(collect_rows(answer_questions(purchases, stock)[question]))
        == EXPECTED_ANSWERS[question]
    )
    assert (
        normalize_order(collect_rows(run_question(spark, question)))
        == EXPECTED_ANSWERS[question]
    )


@pytest.mark.parametrize(
    "question", [name for name, defaults in QUESTIONS.items() if "n" in defaults]
)
def test_increasing_n_preserves_top_rows_and_order(purchases, stock, question):
    top_1, top_2 = (
        run_dataframe_and_sql(purchases, stock, question, n=n) for n in (1, 2)
    )
    assert len(top_1) < len(top_2)
    assert [row for row in top_2 if row in top_1] == top_1 and top_2[0] == top_1[0]


@pytest.mark.parametrize(
    ("payment_type", "expected"),
    [("cash", [("Area3", 2)]), ("PayPal", [("Area3", 1)]), ("x' or '1'='1", [])],
)
def test_payment_type_is_matched_exactly(purchases, stock, payment_type, expected):
    assert (
        run_dataframe_and_sql(
            purchases, stock, "top_areas_by_payment", payment_type=payment_type
        )
        == expected
    )


def test_with_area_preserves_extra_columns(purchases, stock):
    rows = run_dataframe_and_sql(
        purchases.withColumn("coupon", lit("A")), stock, "with_area"
    )
    assert rows[0][-2:] == ("A", "Area1")


@pytest.mark.parametrize(
    ("prices", "dear"),
    [
        ([0.1] * 3, []),
        ([math.nan, None], []),
        ([5.0, 5.0, 5.000001], [5.000001]),
        ([5.0, 5.000000001], []),
    ],
)
def test_mean_price_comparison_is_exact(spark, stock, prices, dear):
    purchases = make_purchases_df(
        spark, [make_purchase(price=price) for price in prices]
    )
    assert [
        row[2]
        for row in run_dataframe_and_sql(purchases, stock, "above_average_products")
    ] == dear


def test_null_revenue_sorts_last(spark, stock):
    purchases = make_purchases_df(
        spark,
        [make_purchase(lon=-150.0, price=None), make_purchase(lon=0.0, price=3.0)],
    )
    assert run_dataframe_and_sql(purchases, stock, "lowest_revenue_areas", n=2) == [
        ("Area3", 3.0),
        ("Area1", None),
    ]


def test_insufficient_stock_is_evaluated_per_row_and_day(spark):
    purchases = make_purchases_df(
        spark, [make_purchase(1, on=0)] * 3 + [make_purchase(1, on=1)]
    )
    stock = make_stock_df(
        spark,
        [
            make_stock_level(1, 2, on=0),
            make_stock_level(1, 2, on=0),
            make_stock_level(1, 2, on=1),
        ],
    )
    assert collect_multiset(inventory.insufficient_stock(purchases, stock)) == {
        (day(0), 1, 2, 3): 2
    }


def test_supports_string_ids(purchases, stock):
    purchases = purchases.withColumn("shop_id", concat(lit("shop "), "shop_id"))
    assert run_dataframe_and_sql(purchases, stock, "top_shops_by_revenue") == [
        ("shop 2", 300.0)
    ]


def test_answers_grouped_by_day_match_single_day_answers(spark, small_dir):
    purchases, stock = tables.read_purchases_and_stock(spark, small_dir)
    day_filter = col("feed_date") == day(5)
    single_day_answers = answer_questions(
        purchases.filter(day_filter), stock.filter(day_filter)
    )
    for question, answer in answer_questions(
        purchases, stock, by=["feed_date"]
    ).items():
        assert collect_multiset(
            answer.filter(day_filter).drop("feed_date")
        ) == collect_multiset(single_day_answers[question].drop("feed_date")), question


def test_adhoc_sql_with_parameters(spark, purchases, stock):
    register_views(purchases, stock)
    count_df = run_sql(
        spark,
        "select count(1) from purchases_with_area where area = :area",
        area="Area3",
    )
    register_views(purchases.limit(0), stock)
    assert collect_rows(count_df) == [(5,)]


def test_rejects_unknown_questions_and_parameters(spark):
    with pytest.raises(ValueError, match="unknown question"):
        run_question(spark, "worst_products")
    with pytest.raises(ValueError, match="takes no parameter n"):
        run_question(spark, "item_type_share", n=3)
