"""Stock allocation when daily demand exceeds supply. Nothing carries over to the next day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    least,
    row_number,
    zeroifnull,
)

from shelftally.analyses.daily import (
    PRODUCT_DAY,
    daily_positions,
    is_short,
    on_hand,
    streak_id,
)
from shelftally.functions import money
from shelftally.operators.joins import join_summary
from shelftally.operators.ranking import (
    ascending,
    highest,
    with_rank,
    with_running_totals,
)
from shelftally.sinks.scratch import materialize


def unfilled_purchases(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the purchases left unfilled after allocating each day's stock first come, first served.

    Purchases are ordered by time, shop and price, and `queue_position` is 1-based. Only products
    with a shortage are ranked, and skewed keys such as best sellers are ranked in slices.
    """
    order_cols = ("purchased_at", "shop_id", "price")
    shortage_purchases = materialize(
        _get_shortage_purchases(purchases, stock).select(
            *PRODUCT_DAY, "supply", *order_cols
        )
    )
    return (
        with_rank(
            shortage_purchases, ascending(*order_cols), PRODUCT_DAY, "queue_position"
        )
        .filter(col("queue_position") > col("supply"))
        .select("feed_date", "product_id", "queue_position", *order_cols)
    )


def shortage_lost_revenue(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute the revenue lost to `unfilled_purchases` per product and streak of consecutive shortage days.

    `rank` orders by `lost_revenue` descending. `lost_revenue` is null if no unfilled purchase has a price.
    """
    daily_losses = (
        unfilled_purchases(purchases, stock)
        .groupBy(PRODUCT_DAY)
        .agg(
            count("*").alias("units"),
            count_if(money.is_finite()).alias("priced"),
            money.exact_sum().alias("takings"),
        )
    )
    shortages = (
        daily_losses.withColumn("streak", streak_id())
        .groupBy("product_id", "streak")
        .agg(
            F.min("feed_date").alias("first_date"),
            F.max("feed_date").alias("last_date"),
            F.sum("units").alias("unfilled_units"),
            F.sum(col("units") - col("priced")).alias("unpriced_units"),
            money.rounded(money.sum_totals("takings")).alias("lost_revenue"),
        )
    )
    return with_rank(
        materialize(shortages.drop("streak")),
        highest("lost_revenue", "product_id", "first_date"),
    )


def fair_stock_allocation(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate each understocked product's supply evenly among the shops that sold it that day.

    Equivalent to round-robin allocation, one unit at a time in shop order, to shops with unmet
    demand. Computed in closed form: each shop gets its demand capped at a common `quota`, and
    the remaining `spare` units go to the first shops whose demand exceeds the quota.
    """
    shop_demand = materialize(
        _get_shortage_purchases(purchases, stock)
        .groupBy(*PRODUCT_DAY, "supply", "shop_id")
        .agg(count("*").alias("demanded"))
    )
    shop_quotas = join_summary(
        shop_demand, _compute_quotas(shop_demand), PRODUCT_DAY, weight="shops"
    )
    exceeds_quota = col("demanded") > col("quota")
    ranked_shops = with_running_totals(
        shop_quotas, ascending("shop_id"), PRODUCT_DAY, turn=exceeds_quota.cast("int")
    )
    gets_extra_unit = exceeds_quota & (col("turn") <= col("spare"))
    allocated = least("demanded", "quota") + gets_extra_unit.cast("int")
    return ranked_shops.select(
        "feed_date", "product_id", "shop_id", "demanded", allocated.alias("allocated")
    )


def _get_shortage_purchases(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Return purchases of products with a shortage that day, along with the available `supply`."""
    positions_with_sales = daily_positions(purchases, stock).filter(col("units") > 0)
    shortage_purchases = join_summary(
        purchases, positions_with_sales, PRODUCT_DAY, weight="units", where=is_short()
    )
    return shortage_purchases.withColumn("supply", on_hand())


def _compute_quotas(shop_demand: DataFrame) -> DataFrame:
    """Compute the largest feasible `quota`, the `spare` units and the number of `shops` per product and day.

    The window runs over distinct demand values, so `u` units produce fewer than `sqrt(2u)` rows.
    """
    demand_histogram = shop_demand.groupBy(*PRODUCT_DAY, "supply", "demanded").agg(
        count("*").alias("shops")
    )
    demand_window = Window.partitionBy(PRODUCT_DAY).orderBy("demanded")
    prior_window = demand_window.rowsBetween(Window.unboundedPreceding, -1)
    total_shops = F.sum("shops").over(
        demand_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Remaining supply and shop count after all smaller demands are met in full.
    candidates = demand_histogram.select(
        *PRODUCT_DAY,
        "demanded",
        total_shops.alias("shops"),
        (
            col("supply")
            - zeroifnull(F.sum(col("demanded") * col("shops")).over(prior_window))
        ).alias("left"),
        (total_shops - zeroifnull(F.sum("shops").over(prior_window))).alias("waiting"),
    )
    quota = call_function("div", col("left"), col("waiting"))
    return (
        candidates.filter((col("left") >= 0) & (quota < col("demanded")))
        .withColumn("step", row_number().over(demand_window))
        .filter(col("step") == 1)
        .select(
            *PRODUCT_DAY,
            "shops",
            quota.alias("quota"),
            (col("left") % col("waiting")).alias("spare"),
        )
    )
