"""Jobs that compare shops."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses import shops
from shelftally.sources import tables


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's key metrics and ranks."""
    return shops.shop_scorecard(tables.purchases(spark, data_dir))


def top_earners_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top three products by revenue."""
    return shops.top_earners_per_shop(tables.purchases(spark, data_dir))


def shop_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a shop sold far more than usual."""
    return shops.shop_sales_spikes(tables.purchases(spark, data_dir))


def similar_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar shops for each shop, by product assortment."""
    return shops.similar_shops(tables.purchases(spark, data_dir))
