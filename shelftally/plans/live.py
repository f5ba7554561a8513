"""Streaming jobs that process all available files in the loaded tables and then stop.

To run a job continuously, create it from `shelftally.streaming` with your own directory and call `start`.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftally.sinks.scratch import create_scratch_folder
from shelftally.sources import tables
from shelftally.streaming.area_windows import HourlyAreaRevenue, PaypalShare
from shelftally.streaming.best_sellers import DailyBestSellers
from shelftally.streaming.live_table import LiveTable
from shelftally.streaming.sessions import ShopSessions
from shelftally.streaming.stock import AvailableStock, StockAlerts


def stream_daily_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per day."""
    return _run_streaming_job(DailyBestSellers, spark, data_dir)


def stream_hourly_area_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per area and hour."""
    return _run_streaming_job(HourlyAreaRevenue, spark, data_dir)


def stream_paypal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's PayPal share over a one-day sliding window."""
    return _run_streaming_job(PaypalShare, spark, data_dir)


def stream_shop_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each shop's purchases into sessions."""
    return _run_streaming_job(ShopSessions, spark, data_dir)


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each product and day where purchases exceed stock."""
    return _run_streaming_job(StockAlerts, spark, data_dir)


def stream_available_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's remaining stock since its latest snapshot."""
    return _run_streaming_job(AvailableStock, spark, data_dir)


def _run_streaming_job(
    job: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    streams = [tables.read_table_stream(spark, data_dir, name) for name in job.inputs]
    return job(spark, create_scratch_folder(spark)).catch_up(*streams)
