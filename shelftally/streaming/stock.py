"""Streaming comparison of stock levels and sales.

The two streams are unioned and aggregated rather than joined, so arrival order does not matter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelftally.analyses.daily import (
    aggregate_positions,
    is_short,
    on_hand,
    stock_events,
)
from shelftally.streaming.live_table import LiveReport, LiveTable

_POSITIONS = "product_id bigint, feed_date date, units bigint, quantity bigint"


class StockAlerts(LiveReport):
    """One alert per product and day where purchases exceed the stock level, updated as data arrives."""

    inputs = ("purchases", "stock")
    schema = _POSITIONS
    period = "feed_date"
    report_schema = "feed_date date, product_id bigint, quantity_in_stock bigint, purchases_made bigint, missing_units bigint"

    def _follow(self, purchases: DataFrame, stock: DataFrame) -> DataFrame:
        return stock_events(purchases, stock)

    def _combine(self, df: DataFrame) -> DataFrame:
        return aggregate_positions(df)

    def _present(self, df: DataFrame) -> DataFrame:
        alerts_df = df.filter(is_short()).withColumn(
            "missing_units", col("units") - on_hand()
        )
        return alerts_df.withColumnsRenamed(
            {"quantity": "quantity_in_stock", "units": "purchases_made"}
        )


class AvailableStock(LiveTable):
    """Available stock per product: the latest snapshot quantity minus units sold on or after its date.

    Days before a product's latest snapshot no longer affect the result and are pruned during compaction.
    """

    inputs = ("purchases", "stock")
    schema = _POSITIONS

    def _follow(self, purchases: DataFrame, stock: DataFrame) -> DataFrame:
        return stock_events(purchases, stock)

    def _combine(self, df: DataFrame) -> DataFrame:
        snapshot_date = when(col("quantity").isNotNull(), col("feed_date"))
        positions_df = aggregate_positions(df).withColumn(
            "newest", F.max(snapshot_date).over(Window.partitionBy("product_id"))
        )
        return positions_df.filter(
            col("newest").isNull() | (col("feed_date") >= col("newest"))
        ).drop("newest")

    def _present(self, df: DataFrame) -> DataFrame:
        products_df = df.groupBy("product_id").agg(
            F.min("feed_date").alias("snapshot_date"),
            F.min("quantity").alias("quantity"),
            F.sum("units").alias("units_since"),
        )
        return products_df.dropna(subset="quantity").withColumn(
            "available", col("quantity") - col("units_since")
        )
