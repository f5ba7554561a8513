"""Headline results of the daily analyses, stored in a table that can be backfilled incrementally."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelftally.analyses.areas import with_area
from shelftally.analyses.daily import PRODUCT_DAY
from shelftally.analyses.inventory import insufficient_stock
from shelftally.functions import money
from shelftally.functions.payments import paypal_units
from shelftally.loads.days import DAYS_PER_UPDATE, DatePartitionedTable, filter_by_days
from shelftally.operators.joins import union_all
from shelftally.operators.ranking import argmin

_HEADLINES_SCHEMA = (
    "feed_date date, units bigint, top_product_id bigint, top_units_shop_id bigint, "
    "top_revenue_shop_id bigint, top_paypal_area string, lowest_revenue_area string, short_stock_rows bigint"
)


def compute_daily_headlines(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Return units, each ranking's top result and the insufficient-stock row count for each day with purchases.

    Rankings follow the same rules as the daily analyses. Those on the same dimension share one
    aggregation here, so purchases are scanned four times instead of seven. `short_stock_rows` is
    null, not 0, on a day without a snapshot.
    """
    units = count("*").alias("units")
    revenue = money.revenue().alias("revenue")
    shops = purchases.groupBy("feed_date", "shop_id").agg(units, revenue)
    areas = (
        with_area(purchases)
        .groupBy("feed_date", "area")
        .agg(paypal_units().alias("paypal"), revenue)
    )
    products = purchases.groupBy(PRODUCT_DAY).agg(units)
    metrics = union_all(
        [
            shops.groupBy("feed_date").agg(
                F.sum("units").alias("units"),
                argmin(-col("units"), "shop_id").alias("top_units_shop_id"),
                argmin(-col("revenue"), "shop_id").alias("top_revenue_shop_id"),
            ),
            areas.groupBy("feed_date").agg(
                when(F.max("paypal") > 0, argmin(-col("paypal"), "area")).alias(
                    "top_paypal_area"
                ),
                argmin(col("revenue"), "area").alias("lowest_revenue_area"),
            ),
            products.groupBy("feed_date").agg(
                argmin(-col("units"), "product_id").alias("top_product_id")
            ),
            insufficient_stock(purchases, stock)
            .groupBy("feed_date")
            .agg(count("*").alias("short_stock_rows")),
            stock.select("feed_date", lit(0).alias("short_stock_rows")).distinct(),
        ]
    )
    headlines = metrics.groupBy("feed_date").agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )
    return headlines.filter(col("units").isNotNull())


class DailyHeadlines:
    """Persisted output of `compute_daily_headlines`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(spark, path, _HEADLINES_SCHEMA)

    def add(
        self,
        purchases: DataFrame,
        stock: DataFrame,
        redo: Iterable[str] = (),
        days_per_update: int = DAYS_PER_UPDATE,
        arrivals: Mapping[str, int] | None = None,
    ) -> list[str]:
        """Compute headlines for days that are missing, have newer `arrivals` or are in `redo`; return those days."""

        def compute(days: list[str]) -> DataFrame:
            return compute_daily_headlines(
                filter_by_days(purchases, days), filter_by_days(stock, days)
            )

        return self._table.fill(purchases, compute, redo, days_per_update, arrivals)

    def read(self) -> DataFrame:
        """Return one row per processed day."""
        return self._table.read()
