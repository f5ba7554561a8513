"""Inventory analyses: shortages, days of cover, stock movements and valuation.

A product's *stock level* on a given day is its minimum quantity in that day's snapshot.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from shelftally.analyses.daily import (
    PRODUCT_DAY,
    counted_stock,
    daily_levels,
    daily_positions,
    daily_units,
    is_short,
    on_hand,
    streak_id,
)
from shelftally.functions import money
from shelftally.operators.joins import union_all
from shelftally.operators.ranking import argmin


def insufficient_stock(
    purchases: DataFrame, stock: DataFrame, units: Column | None = None
) -> DataFrame:
    """Return stock rows whose quantity is strictly below the product's units sold across all shops.

    If present, `feed_date` is part of the join key; otherwise the inputs are one snapshot and its sales.
    Multiple stock rows for a product are checked individually, not summed. Products sold without a
    usable stock row are not reported here; see `sold_without_stock_row`. For pre-aggregated
    purchases, pass the aggregate expression that counts them as `units`.
    """
    join_keys = (
        ["feed_date", "product_id"] if "feed_date" in stock.columns else ["product_id"]
    )
    units = count("*") if units is None else units
    # The redundant grouping key leaves the groups unchanged but forces a separate shuffle before the join.
    # Spark needs that shuffle to split a skewed join when a faulty snapshot has many rows for one product.
    demand = purchases.groupBy(*join_keys, isnull("product_id")).agg(
        units.alias("purchases_made")
    )
    return (
        stock.select(*join_keys, col("quantity").alias("quantity_in_stock"))
        .join(demand.select(*join_keys, "purchases_made"), join_keys)
        .filter(col("quantity_in_stock") < col("purchases_made"))
    )


def sold_without_stock_row(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Return sales per product and day that have no usable stock row to check against.

    `reason` is `no_snapshot` if the day's snapshot is missing, `not_listed` if the snapshot lacks the
    product, and `null_quantity` if it lists the product without a quantity.
    """
    listed_products = stock.groupBy(PRODUCT_DAY).agg(count("quantity").alias("counts"))
    snapshot_dates = (
        stock.select("feed_date").distinct().withColumn("has_snapshot", lit(True))
    )
    reason = (
        when(col("has_snapshot").isNull(), "no_snapshot")
        .when(col("counts").isNull(), "not_listed")
        .otherwise("null_quantity")
    )
    unmatched_sales = (
        daily_units(purchases)
        .join(listed_products, PRODUCT_DAY, "left")
        .filter(zeroifnull("counts") == 0)
    )
    # Safe to broadcast: at most one row per day.
    return unmatched_sales.join(broadcast(snapshot_dates), "feed_date", "left").select(
        "feed_date",
        "product_id",
        col("units").alias("purchases_made"),
        reason.alias("reason"),
    )


def idle_stock(
    purchases: DataFrame, stock: DataFrame, min_idle_days: int = 14
) -> DataFrame:
    """Return products that are in stock in the latest snapshot but have not sold for at least `min_idle_days` days.

    Sales after that snapshot are ignored. `last_sold` and `idle_days` are null for a product that
    has never sold.
    """
    snapshot_date = counted_stock(stock).agg(F.max("feed_date")).scalar()
    in_stock = daily_levels(stock.filter(col("feed_date") == snapshot_date)).filter(
        col("quantity") > 0
    )
    last_sales = (
        purchases.filter(col("feed_date") <= snapshot_date)
        .groupBy("product_id")
        .agg(F.max("feed_date").alias("last_sold"))
    )
    idle_days = datediff("feed_date", "last_sold").cast("long")
    return (
        in_stock.join(last_sales, "product_id", "left")
        .filter(idle_days.isNull() | (idle_days >= min_idle_days))
        .select("product_id", "quantity", "last_sold", idle_days.alias("idle_days"))
    )


def stock_days_of_cover(
    purchases: DataFrame, stock: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compute days of cover at the sales rate of the preceding `lookback_days` days, or null if nothing sold."""
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("feed_date"))
        .rangeBetween(-lookback_days, -1)
    )
    days_of_cover = try_divide(on_hand() * float(lookback_days), "recent_units")
    return (
        daily_positions(purchases, stock)
        .withColumn("recent_units", zeroifnull(F.sum("units").over(lookback_window)))
        .filter(col("quantity").isNotNull())
        .select(
            *PRODUCT_DAY,
            "quantity",
            "recent_units",
            days_of_cover.alias("days_of_cover"),
        )
    )


def stock_movements(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Return changes between a product's consecutive stock levels that are not explained by sales.

    A positive `unexplained` means goods received or overselling; a negative value means
    shrinkage. Snapshots are taken in the morning, so sales are counted from `from_date` (inclusive)
    to `to_date` (exclusive).
    """
    product_window = Window.partitionBy("product_id").orderBy("feed_date")
    intervals = _levels_with_cumulative_sales(purchases, stock).select(
        "product_id",
        col("feed_date").alias("from_date"),
        lead("feed_date").over(product_window).alias("to_date"),
        col("quantity").alias("opening"),
        lead("quantity").over(product_window).alias("closing"),
        (lead("sold_before").over(product_window) - col("sold_before")).alias(
            "units_sold"
        ),
    )
    unexplained = col("closing") - col("opening") + col("units_sold")
    return intervals.withColumn("unexplained", unexplained).filter(
        col("unexplained") != 0
    )


def stock_ageing(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute the age of the units in each product's latest stock level, assuming first in, first out (FIFO).

    Stock in excess of the previous level minus intervening sales is treated as received that day.
    Returns one row per product and receipt date that still has `remaining_units`.
    """
    product_window = Window.partitionBy("product_id").orderBy("feed_date")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_sales = col("sold_before") - lag("sold_before").over(product_window)
    carryover = greatest(lag(on_hand()).over(product_window) - interval_sales, lit(0))
    received = greatest(on_hand() - carryover, lit(0)).cast("decimal(20,0)")
    received_later = F.sum("received").over(unbounded_window) - F.sum("received").over(
        product_window
    )
    lots = (
        _levels_with_cumulative_sales(purchases, stock)
        .withColumn("received", received)
        .select(
            "product_id",
            col("feed_date").alias("received_on"),
            last("feed_date").over(unbounded_window).alias("snapshot_date"),
            least(
                "received", last(on_hand()).over(unbounded_window) - received_later
            ).alias("remaining_units"),
        )
    )
    return lots.filter(col("remaining_units") > 0).withColumns(
        {
            "remaining_units": col("remaining_units").cast("long"),
            "age_days": datediff("snapshot_date", "received_on").cast("long"),
        }
    )


def shortage_streaks(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each product's streaks of consecutive shortage days, with the total shortfall in units."""
    shortage_days = daily_positions(purchases, stock).filter(is_short())
    return (
        shortage_days.withColumn("streak", streak_id())
        .groupBy("product_id", "streak")
        .agg(
            F.min("feed_date").alias("first_date"),
            F.max("feed_date").alias("last_date"),
            count("*").alias("days"),
            F.sum(col("units") - on_hand()).alias("missing_units"),
        )
        .drop("streak")
    )


def stock_valuation(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Value each positive stock level at the mean price of the product's latest sales day on or before that date.

    The as-of lookup uses a window over the union of both feeds, so each level matches at most one price.
    Price and value are null until the product has sold at a positive price.
    """
    priced_purchases = purchases.filter(
        col("product_id").isNotNull() & money.is_selling_price()
    )
    product_days = (
        union_all(
            [
                priced_purchases.select(*PRODUCT_DAY, "price"),
                counted_stock(stock).select(*PRODUCT_DAY, "quantity"),
            ]
        )
        .groupBy(PRODUCT_DAY)
        .agg(avg("price").alias("price"), F.min("quantity").alias("quantity"))
    )
    running_window = (
        Window.partitionBy("product_id")
        .orderBy("feed_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    price_date = when(col("price").isNotNull(), col("feed_date"))
    priced_stock = product_days.select(
        *PRODUCT_DAY,
        "quantity",
        F.max(price_date).over(running_window).alias("price_date"),
        last("price", ignorenulls=True).over(running_window).alias("unit_price"),
    )
    return priced_stock.filter(col("quantity") > 0).withColumn(
        "stock_value", col("quantity") * col("unit_price")
    )


def reorder_points(
    purchases: DataFrame,
    stock: DataFrame,
    lead_days: int = 4,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute each sold product's reorder point and flag whether its latest stock level is below it.

    The reorder point is mean lead-time demand plus `safety_factor` standard deviations of that demand.
    All loaded days are included, counting days without sales as 0. `reorder` is null without a stock level.
    """
    num_loaded_days = purchases.agg(count_distinct("feed_date")).scalar()
    units = col("units").cast("decimal(18,0)")
    moments = (
        daily_units(purchases)
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), F.sum(units * units).alias("squares"))
        .withColumn("days", num_loaded_days)
    )
    demand_stats = moments.select(
        "product_id",
        (col("units") / col("days")).alias("mean_units"),
        (sqrt(col("days") * col("squares") - units * units) / col("days")).alias(
            "stddev_units"
        ),
    )
    latest_quantity = argmin(-unix_date("feed_date"), "quantity")
    latest_levels = (
        daily_levels(stock).groupBy("product_id").agg(latest_quantity.alias("quantity"))
    )
    reorder_point = lead_days * col("mean_units") + safety_factor * math.sqrt(
        lead_days
    ) * col("stddev_units")
    return (
        demand_stats.withColumn("reorder_point", reorder_point)
        .join(latest_levels, "product_id", "left")
        .withColumn("reorder", col("quantity") < col("reorder_point"))
    )


def _levels_with_cumulative_sales(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each stock level with `sold_before`, the product's cumulative units sold before that day."""
    running_window = (
        Window.partitionBy("product_id")
        .orderBy("feed_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positions = daily_positions(purchases, stock).withColumn(
        "sold_before", F.sum("units").over(running_window) - col("units")
    )
    return positions.filter(col("quantity").isNotNull())
