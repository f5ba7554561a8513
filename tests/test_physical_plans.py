"""Check the physical plan properties that determine whether a query scales to large tables."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, date_add, lit, struct, when

from shelftally.analyses.inventory import insufficient_stock
from shelftally.analyses.report import build_combined_answers
from shelftally.plans.catalog import discover_plans
from shelftally.session import changed_settings
from shelftally.sinks import scratch
from shelftally.sources import tables
from shelftally.sources.inference import infer_json_schema
from shelftally.sources.purchase_files import parse_purchases
from shelftally.sources.stock_files import read_stock
from shelftally.sql import QUESTIONS, register_views, run_question
from tests.builders import day, make_json_line, write_lines

PLANS = discover_plans()


def capture_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", [*QUESTIONS, *[f"{question}_sql" for question in QUESTIONS]]
)
def test_questions_are_lazy_and_avoid_python_udfs_and_cross_joins(
    spark, small_dir, capsys, name
):
    spark.sparkContext.setJobGroup(f"build {name}", "")
    plan = capture_physical_plan(PLANS[name](spark, small_dir), capsys)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"build {name}")
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("top_products", "ReadSchema: struct<product_id:bigint>\n"),
        ("top_products", "TakeOrderedAndProject"),
        ("top_products", "partial_count"),
        ("top_areas_by_payment", "EqualTo(payment_type,paypal)"),
        (
            "top_areas_by_payment",
            "ReadSchema: struct<payment_type:string,location:struct<lon:double>>\n",
        ),
        ("top_products_per_type", "row_number(), 3, Partial"),
        ("top_products_per_area", "row_number(), 3, Partial"),
    ],
)
@pytest.mark.parametrize("form", ["", "_sql"])
def test_data_is_reduced_before_shuffle(spark, small_dir, capsys, name, form, expected):
    assert expected in capture_physical_plan(
        PLANS[name + form](spark, small_dir), capsys
    )


def test_combined_reports_avoid_global_sort(spark, small_dir, capsys):
    dataframe_report = build_combined_answers(
        *tables.read_purchases_and_stock(spark, small_dir)
    )
    for report in (PLANS["retail_report_sql"](spark, small_dir), dataframe_report):
        assert "rangepartitioning" not in capture_physical_plan(report, capsys)


def test_raw_lines_are_neither_materialized_nor_sorted(spark, tmp_path, capsys):
    purchases_path = write_lines(
        tmp_path / "a.json", [make_json_line(product_id) for product_id in range(100)]
    )
    stock_path = write_lines(
        tmp_path / "a.csv", ["product_id,quantity", *["1,2"] * 100]
    )
    with mock.patch.object(
        scratch, "materialize", wraps=scratch.materialize
    ) as materialize_spy:
        assert (
            read_stock(spark, stock_path).count() == 100
            and infer_json_schema(spark, purchases_path).count() == 3
        )
    assert len(materialize_spy.call_args_list) == 2
    for call in materialize_spy.call_args_list:
        assert call.args[0].count() == 1 and "Sort" not in capture_physical_plan(
            call.args[0], capsys
        )


def test_filter_does_not_reparse_lines(spark, small_dir, capsys):
    sales = parse_purchases(tables.purchase_feed(spark, small_dir)).filter(
        "is_object and price > 0"
    )
    assert capture_physical_plan(sales, capsys).count("StructField(product_id") == 1


@pytest.mark.parametrize("form", ["function", "sql"])
def test_insufficient_stock_uses_skew_join_for_hot_key(
    spark, as_if_large, capsys, form
):
    row_id = col("id")
    stock = spark.range(30_000, numPartitions=8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("product_id"),
        (-row_id).alias("quantity"),
        date_add(lit(day(0)), (row_id % 3).cast("int")).alias("feed_date"),
    )
    purchases = stock.withColumn("location", struct(lit(0.0).alias("lon")))
    register_views(purchases, stock)
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with changed_settings(spark, low_skew_threshold_conf):
        shortages = (
            run_question(spark, "insufficient_stock")
            if form == "sql"
            else insufficient_stock(purchases, stock)
        )
        assert shortages.toArrow().num_rows == 30_000
    assert "SortMergeJoin(skew=true)" in capture_physical_plan(shortages, capsys)
