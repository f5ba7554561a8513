"""Jobs that maintain a table. Each run does a full load into a new scratch folder and reads it back.

To persist such a table between runs, use its class from `shelftally.loads` with your own folder.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftally.loads import cleaning
from shelftally.loads.assortment import AssortmentSummaries
from shelftally.loads.headlines import DailyHeadlines
from shelftally.loads.level_history import StockLevelHistory
from shelftally.loads.shop_sales import DailyShopSales
from shelftally.sinks.scratch import create_scratch_folder
from shelftally.sources import tables


def backfill_daily_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top results of the daily queries for every loaded day."""
    headlines = DailyHeadlines(spark, create_scratch_folder(spark))
    headlines.add(*tables.read_purchases_and_stock(spark, data_dir))
    return headlines.read()


def daily_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by actual sale date, shop and product type."""
    summary = DailyShopSales(spark, create_scratch_folder(spark))
    summary.add(tables.purchases(spark, data_dir))
    return summary.read()


def stock_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each product's stock level was unchanged."""
    history = StockLevelHistory(spark, create_scratch_folder(spark))
    history.add(tables.stock(spark, data_dir))
    return history.read()


def approx_distinct_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active products and shops per area and week from stored daily sketches."""
    summaries = AssortmentSummaries(spark, create_scratch_folder(spark))
    summaries.add(tables.purchases(spark, data_dir))
    return summaries.read()


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize spellings and repair locations, then write the purchases to a new table and read it back."""
    cleaned_df = cleaning.clean_purchases(tables.purchases(spark, data_dir))
    path = tables.table_path(create_scratch_folder(spark), "purchases")
    cleaned_df.write.parquet(path)
    flattened_df = tables.flatten_location(
        spark.read.schema(cleaned_df.schema).parquet(path)
    )
    return flattened_df.select("feed_date", *flattened_df.drop("feed_date").columns)
