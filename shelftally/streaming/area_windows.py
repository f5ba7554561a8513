"""Per-area metrics over event-time windows. Purchases with a null timestamp are excluded.

With six areas, state is a few hundred rows per day regardless of sales volume, so these jobs use
Spark's built-in windowed aggregation, which emits only the updated windows.
"""

from typing import Any, ClassVar

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, window
from pyspark.sql.streaming import StreamingQuery

from shelftally.analyses.areas import with_area
from shelftally.functions import money
from shelftally.functions.payments import paypal_units
from shelftally.session import changed_settings
from shelftally.streaming.live_table import LiveTable

_STATE_PARTITIONS = 4


class AreaWindows(LiveTable):
    """Base class for tables that upsert metrics by area and window.

    By default, all late rows are counted. Set `max_delay` (e.g. "30 days") to add a watermark, so
    that Spark evicts state for older windows and drops late rows that belong to them.
    """

    start_column: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str, max_delay: str | None = None):
        super().__init__(spark, folder)
        self._max_delay = max_delay

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        # A query captures its configuration at startup. Thousands of shuffle partitions would mean
        # committing thousands of nearly empty state stores in every batch.
        with changed_settings(
            self._spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
        ):
            return super().start(*streams, **trigger)

    def _windows(
        self, purchases: DataFrame, duration: str, step: str | None = None
    ) -> GroupedData:
        events_df = (
            purchases.withWatermark("purchased_at", self._max_delay)
            if self._max_delay
            else purchases
        )
        return with_area(events_df).groupBy(
            "area", window("purchased_at", duration, step)
        )

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(self.start_column, col("window.start")).drop(
            "window"
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per area and window: the one with the most units, since counts only increase."""
        metrics = struct(df.drop("area", self.start_column, "run").columns)
        latest_df = df.groupBy("area", self.start_column).agg(
            max_by(metrics, "units").alias("latest")
        )
        return latest_df.select("area", self.start_column, "latest.*")


class HourlyAreaRevenue(AreaWindows):
    """Units and revenue per area in hourly tumbling windows aligned to UTC."""

    schema = "area string, hour_start timestamp, units bigint, revenue double"
    start_column = "hour_start"

    def _follow(self, purchases: DataFrame) -> DataFrame:
        hourly_windows = self._windows(purchases, "1 hour")
        return hourly_windows.agg(
            count("*").alias("units"), money.revenue().alias("revenue")
        )


class PaypalShare(AreaWindows):
    """PayPal share per area over a 24-hour sliding window, to detect outages or shifts in payment behaviour.

    Windows slide every six hours, aligned to midnight UTC.
    """

    schema = "area string, window_start timestamp, units bigint, paypal_units bigint, paypal_share double"
    start_column = "window_start"

    def _follow(self, purchases: DataFrame) -> DataFrame:
        sliding_windows = self._windows(purchases, "24 hours", step="6 hours")
        counts_df = sliding_windows.agg(
            count("*").alias("units"), paypal_units().alias("paypal_units")
        )
        return counts_df.withColumn("paypal_share", col("paypal_units") / col("units"))
