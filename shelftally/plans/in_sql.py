"""Spark SQL versions of the daily report queries."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses.report import REPORTED_COLUMNS, combine_answers
from shelftally.analyses.sales import row_count
from shelftally.sources import tables
from shelftally.sql import register_views, run_question, run_sql

EXAMPLE_SQL = """
    with short_days as (
        select feed_date, product_id
        from (select feed_date, product_id, count(1) as units from purchases group by all)
        join (select feed_date, product_id, min(quantity) as on_hand from stock group by all)
            using (feed_date, product_id)
        where on_hand < units
    ),
    area_days as (
        select area, feed_date, product_id, count(1) as units from purchases_with_area group by all
    )
    select area, sum(units) as units_sold_while_short, count(distinct product_id) as short_products
    from area_days
    join short_days using (feed_date, product_id)
    group by all
"""

# Daily units per area, including how many were for products with insufficient or unknown stock.
SHORT_SALES_BY_AREA_SQL = """
    with area_days as (
        select feed_date, area, product_id, count(1) as units from purchases_with_area group by all
    ),
    demand as (
        select *, sum(units) over (partition by feed_date, product_id) as purchases_made from area_days
    ),
    levels as (
        select feed_date, product_id, min(quantity) as on_hand from stock group by all
    )
    select
        feed_date,
        area,
        sum(units) as units,
        sum(if(on_hand < purchases_made, units, 0)) as short_units,
        sum(if(on_hand is null, units, 0)) as unchecked_units
    from demand
    left join levels using (feed_date, product_id)
    group by all
"""


def retail_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten SQL report queries and combine the results into one DataFrame."""
    register_views(*tables.read_purchases_and_stock(spark, data_dir))
    return combine_answers(
        {
            question: run_question(spark, question, ordered=False)
            for question in REPORTED_COLUMNS
        }
    )


def adhoc_sql(spark: SparkSession, data_dir: str, text: str = EXAMPLE_SQL) -> DataFrame:
    """Run ad hoc SQL against the registered views. The default query reports shortages by area."""
    register_views(*tables.read_purchases_and_stock(spark, data_dir))
    return run_sql(spark, text)


def top_products_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `top_products`."""
    return _run_sql_question(spark, data_dir, "top_products")


def item_type_share_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `item_type_share`."""
    return _run_sql_question(spark, data_dir, "item_type_share")


def top_products_per_type_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `top_products_per_type`."""
    return _run_sql_question(spark, data_dir, "top_products_per_type")


def above_average_products_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `above_average_products`."""
    return _run_sql_question(spark, data_dir, "above_average_products")


def top_shops_by_units_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `top_shops_by_units`."""
    return _run_sql_question(spark, data_dir, "top_shops_by_units")


def top_shops_by_revenue_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `top_shops_by_revenue`."""
    return _run_sql_question(spark, data_dir, "top_shops_by_revenue")


def with_area_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `with_area`."""
    return tables.flatten_location(_run_sql_question(spark, data_dir, "with_area"))


def top_areas_by_payment_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `top_areas_by_payment`."""
    return _run_sql_question(spark, data_dir, "top_areas_by_payment")


def top_products_per_area_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `top_products_per_area`."""
    return _run_sql_question(spark, data_dir, "top_products_per_area")


def lowest_revenue_areas_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `lowest_revenue_areas`."""
    return _run_sql_question(spark, data_dir, "lowest_revenue_areas")


def insufficient_stock_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of `insufficient_stock`."""
    return _run_sql_question(spark, data_dir, "insufficient_stock")


def above_average_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of `above_average_products_sql`."""
    return row_count(above_average_products_sql(spark, data_dir))


def _run_sql_question(spark: SparkSession, data_dir: str, question: str) -> DataFrame:
    register_views(*tables.read_purchases_and_stock(spark, data_dir))
    return run_question(spark, question)
