"""Daily product and shop sales queries, run over all loaded days."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses import sales
from shelftally.sources import tables


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return sales.top_products(tables.purchases(spark, data_dir))


def item_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product type's percentage of total units sold."""
    return sales.item_type_share(tables.purchases(spark, data_dir))


def top_products_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products of each product type."""
    return sales.top_products_per_type(tables.purchases(spark, data_dir))


def above_average_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products sold above the mean purchase price, with their prices."""
    return sales.above_average_products(tables.purchases(spark, data_dir))


def top_shops_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop with the most units sold."""
    return sales.top_shops_by_units(tables.purchases(spark, data_dir))


def top_shops_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop with the highest revenue."""
    return sales.top_shops_by_revenue(tables.purchases(spark, data_dir))


def product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold per product."""
    return sales.product_demand(tables.purchases(spark, data_dir))


def mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean purchase price."""
    return sales.mean_price(tables.purchases(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of units sold."""
    return sales.row_count(tables.purchases(spark, data_dir))


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the units sold, the mean price and the number of above-average prices."""
    return sales.purchase_totals(tables.purchases(spark, data_dir))
