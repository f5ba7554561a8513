"""Sessionisation of purchases by shop, to identify opening hours and inactive tills."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, window

from shelftally.functions import money
from shelftally.streaming.live_table import LiveTable


class ShopSessions(LiveTable):
    """Sales sessions per shop, split by periods of inactivity longer than `gap`.

    A late row can merge two sessions, which Spark's streaming session window could only report by
    re-emitting all sessions in every batch. Instead, each batch stores its own sales intervals, which
    are merged during compaction or on read. Rows with a null shop ID or timestamp are excluded.
    """

    schema = f"shop_id bigint, first_at timestamp, last_at timestamp, units bigint, takings {money.TOTAL_TYPE}"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=2)
    ):
        super().__init__(spark, folder)
        self._gap_micros = gap // timedelta(microseconds=1)

    def _follow(self, purchases: DataFrame) -> DataFrame:
        valid_df = purchases.filter(
            col("shop_id").isNotNull() & col("purchased_at").isNotNull()
        )
        return valid_df.select("shop_id", "purchased_at", "price")

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        # Sales in one tumbling window of length `gap` always share a session. Pre-aggregating them leaves
        # only a few rows per day for the window functions in `_combine`, even for the busiest shop.
        time_bucket = window("purchased_at", f"{self._gap_micros} microseconds")
        intervals_df = batch_df.groupBy("shop_id", time_bucket).agg(
            F.min("purchased_at").alias("first_at"),
            F.max("purchased_at").alias("last_at"),
            count("*").alias("units"),
            money.exact_sum().alias("takings"),
        )
        return intervals_df.drop("window")

    def _combine(self, df: DataFrame) -> DataFrame:
        shop_window = Window.partitionBy("shop_id").orderBy("first_at")
        max_previous_end = F.max("last_at").over(
            shop_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            unix_micros("first_at") - unix_micros(max_previous_end) > self._gap_micros
        )
        return (
            df.withColumn("follows_silence", is_new_session)
            .withColumn("session", count_if("follows_silence").over(shop_window))
            .groupBy("shop_id", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("units").alias("units"),
                money.sum_totals("takings").alias("takings"),
            )
            .drop("session")
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.select(
            "shop_id",
            "first_at",
            "last_at",
            "units",
            money.rounded("takings").alias("revenue"),
        )
