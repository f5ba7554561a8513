"""Purchases and stock aggregated to one row per product and day, the base grain for most stock analyses.

Map-side aggregation removes the skew caused by best sellers, and a window partitioned by product
then holds at most one row per calendar day. Rows with a null product id are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    row_number,
    struct,
    unix_date,
)

from shelftally.functions import money

PRODUCT_DAY = ["product_id", "feed_date"]


def daily_units(purchases: DataFrame) -> DataFrame:
    """Count `units` sold per product and day, omitting days without sales."""
    sales = purchases.filter(col("product_id").isNotNull())
    return sales.groupBy(PRODUCT_DAY).agg(count("*").alias("units"))


def counted_stock(stock: DataFrame) -> DataFrame:
    """Return stock rows where both product id and quantity are non-null."""
    return stock.filter(col("product_id").isNotNull() & col("quantity").isNotNull())


def daily_levels(stock: DataFrame) -> DataFrame:
    """Return each product's daily stock level as `quantity`, using the minimum if snapshot rows conflict."""
    return (
        counted_stock(stock)
        .groupBy(PRODUCT_DAY)
        .agg(F.min("quantity").alias("quantity"))
    )


def stock_events(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Union both feeds into one schema: sales have `units` = 1, stock counts have a `quantity`. Supports streaming."""
    sales = purchases.filter(col("product_id").isNotNull()).select(
        *PRODUCT_DAY, lit(1).alias("units")
    )
    stock_counts = counted_stock(stock).select(
        *PRODUCT_DAY, lit(0).alias("units"), "quantity"
    )
    return sales.unionByName(stock_counts, allowMissingColumns=True)


def aggregate_positions(events: DataFrame) -> DataFrame:
    """Aggregate stock events, or previous outputs of this function, to one row per product and day."""
    return events.groupBy(PRODUCT_DAY).agg(
        F.sum("units").alias("units"), F.min("quantity").alias("quantity")
    )


def daily_positions(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute `units` sold (0 if none) and stock `quantity` (null if none) per product and day in one shuffle."""
    return aggregate_positions(stock_events(purchases, stock))


def daily_prices(purchases: DataFrame) -> DataFrame:
    """Return the modal `price` and the `units` sold at any positive price, per product and day.

    Ties for the most frequent price resolve to the highest, because coupons only lower prices.
    """
    sales = purchases.filter(col("product_id").isNotNull() & money.is_selling_price())
    price_counts = sales.groupBy(*PRODUCT_DAY, "price").agg(count("*").alias("units"))
    return price_counts.groupBy(PRODUCT_DAY).agg(
        F.max(struct("units", "price"))["price"].alias("price"),
        F.sum("units").alias("units"),
    )


def is_short() -> Column:
    """Return whether a daily position has sales and a stock level strictly below the units sold."""
    return (col("units") > 0) & (col("quantity") < col("units"))


def on_hand() -> Column:
    """Return the available units, floored at zero, for a daily position with a known stock level."""
    return greatest("quantity", lit(0))


def streak_id() -> Column:
    """Return an id shared by a product's consecutive days, computed as date minus row number (gaps and islands)."""
    return unix_date("feed_date") - row_number().over(
        Window.partitionBy("product_id").orderBy("feed_date")
    )
