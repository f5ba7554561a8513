"""Data quality checks and audits for the purchase and stock feeds."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses import audits, coupons
from shelftally.loads import validation
from shelftally.sinks.scratch import create_scratch_folder
from shelftally.sources import tables


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest purchases."""
    purchases = tables.flatten_location(tables.purchases(spark, data_dir))
    return audits.preview(purchases, order_by=["feed_date", "purchased_at"])


def purchase_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values per purchase column and day."""
    return audits.quality_profile(tables.purchases(spark, data_dir))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily delivery status of both feeds: loaded, missing, late or resent."""
    purchases, stock = tables.read_purchases_and_stock(spark, data_dir)
    purchase_audit = audits.delivery_audit(
        purchases, tables.purchase_feed(spark, data_dir), "purchases"
    )
    return purchase_audit.union(
        audits.delivery_audit(stock, tables.stock_feed(spark, data_dir), "stock")
    )


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between deliveries of the same day's purchases."""
    return audits.resend_differences(tables.purchase_feed(spark, data_dir))


def late_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between purchase and arrival in the feed for each shop."""
    return audits.late_purchase_audit(tables.purchases(spark, data_dir))


def validate_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the purchase feed and return the quarantined records."""
    return _run_purchase_validation(spark, data_dir).quarantined


def validate_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stock feed and return the quarantined records."""
    return _run_stock_validation(spark, data_dir).quarantined


def purchase_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid and invalid record counts for each purchase file."""
    return _run_purchase_validation(spark, data_dir).counts_per_file


def stock_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid and invalid record counts for each stock file."""
    return _run_stock_validation(spark, data_dir).counts_per_file


def coupon_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and discount per coupon code."""
    return coupons.coupon_effect(tables.purchase_feed(spark, data_dir))


def _run_purchase_validation(
    spark: SparkSession, data_dir: str
) -> validation.ValidatedFeed:
    feed = tables.purchase_feed(spark, data_dir)
    return validation.write_validated_feed(
        validation.check_purchase_lines(feed), create_scratch_folder(spark), feed
    )


def _run_stock_validation(
    spark: SparkSession, data_dir: str
) -> validation.ValidatedFeed:
    feed = tables.stock_feed(spark, data_dir)
    return validation.write_validated_feed(
        validation.check_stock_lines(feed), create_scratch_folder(spark), feed
    )
