"""Product and pricing queries."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses import prices, products, sketches
from shelftally.sources import tables


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product dimension table from purchases."""
    return products.product_catalog(tables.purchases(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by revenue share."""
    return products.product_abc_classes(tables.purchases(spark, data_dir))


def weekly_best_seller_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products with their rank in the previous week."""
    return products.weekly_best_seller_moves(tables.purchases(spark, data_dir))


def above_type_average_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above the average for their type."""
    return prices.above_type_average_products(tables.purchases(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods."""
    return prices.product_price_history(tables.purchases(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose price is an outlier relative to the product's median."""
    return prices.price_outliers(tables.purchases(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's daily unit sales."""
    return prices.price_elasticity(tables.purchases(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.5% of all units sold using a sketch."""
    return sketches.approx_best_sellers(tables.purchases(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase price percentiles per product type using a sketch."""
    return sketches.approx_price_quantiles(tables.purchases(spark, data_dir))
