"""Compare each catalog query with its reference SQL."""

import pytest

from shelftally.plans.catalog import discover_plans
from shelftally.plans.expected import load_expected_sql, list_expected_sql_names
from tests.comparison import assert_matches_sql

PLANS = discover_plans()
SQL_NAME_OVERRIDES = {
    "retail_report_sql": "retail_answers",
    "adhoc_sql": "shortages_by_area",
    "with_area_udf": "with_area",
}
SQL_NAME_BY_PLAN = {
    name: SQL_NAME_OVERRIDES.get(name, name.removesuffix("_sql")) for name in PLANS
}
PLANS_WITH_EXPECTED_SQL = [
    name
    for name, sql_name in SQL_NAME_BY_PLAN.items()
    if sql_name in list_expected_sql_names()
]
ORDERED_QUERIES = {
    "top_products",
    "item_type_share",
    "top_products_per_type",
    "above_average_products",
    "top_products_per_area",
    "preview",
}


def assert_plan_matches_sql(spark, name, data_dir):
    sql_name = SQL_NAME_BY_PLAN[name]
    assert_matches_sql(
        PLANS[name](spark, data_dir),
        load_expected_sql(sql_name),
        data_dir,
        sql_name in ORDERED_QUERIES,
    )


def test_all_expected_sql_is_used():
    assert {SQL_NAME_BY_PLAN[name] for name in PLANS_WITH_EXPECTED_SQL} == set(
        list_expected_sql_names()
    )


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_plan_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_plan_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_plan_matches_sql_on_edge_case_tables(spark, odd_dir, as_if_large, name):
    assert_plan_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_plan_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - PLANS_WITH_EXPECTED_SQL))
def test_plan_without_expected_sql_has_same_schema_on_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, name
):
    edge_case_result, empty_input_result = (
        PLANS[name](spark, data_dir) for data_dir in (odd_dir, empty_dir)
    )
    assert edge_case_result.dtypes == empty_input_result.dtypes
    assert len(empty_input_result.collect()) <= len(edge_case_result.collect())
