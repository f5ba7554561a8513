"""Inventory queries that compare stock levels with sales."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses import allocation, inventory
from shelftally.sources import tables


def insufficient_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock rows whose quantity does not cover that day's purchases."""
    return inventory.insufficient_stock(
        *tables.read_purchases_and_stock(spark, data_dir)
    )


def sold_without_stock_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no matching stock count, along with the reason."""
    return inventory.sold_without_stock_row(
        *tables.read_purchases_and_stock(spark, data_dir)
    )


def idle_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-stock products that have not sold for two weeks."""
    return inventory.idle_stock(*tables.read_purchases_and_stock(spark, data_dir))


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover for each stock level at the trailing week's sales rate."""
    return inventory.stock_days_of_cover(
        *tables.read_purchases_and_stock(spark, data_dir)
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stock receipts and losses from consecutive snapshots."""
    return inventory.stock_movements(*tables.read_purchases_and_stock(spark, data_dir))


def shortage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and unit shortfall of each shortage."""
    return inventory.shortage_streaks(*tables.read_purchases_and_stock(spark, data_dir))


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each day's stock at the latest selling price."""
    return inventory.stock_valuation(*tables.read_purchases_and_stock(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's reorder point and whether it has been reached."""
    return inventory.reorder_points(*tables.read_purchases_and_stock(spark, data_dir))


def unfilled_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made after the day's stock ran out."""
    return allocation.unfilled_purchases(
        *tables.read_purchases_and_stock(spark, data_dir)
    )


def fair_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate limited stock evenly across the shops with demand for it."""
    return allocation.fair_stock_allocation(
        *tables.read_purchases_and_stock(spark, data_dir)
    )


def shortage_lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost revenue per shortage, highest impact first."""
    return allocation.shortage_lost_revenue(
        *tables.read_purchases_and_stock(spark, data_dir)
    )


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of on-hand inventory."""
    return inventory.stock_ageing(*tables.read_purchases_and_stock(spark, data_dir))
