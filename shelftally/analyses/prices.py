"""Price analyses: above-average products, price history, outliers and price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_intercept, regr_slope, when

from shelftally.analyses.daily import daily_prices
from shelftally.analyses.sales import units_by
from shelftally.functions import money
from shelftally.operators.joins import join_summary, with_group_aggregates
from shelftally.operators.ranking import ascending, with_running_totals
from shelftally.operators.sequences import collapse_into_periods
from shelftally.sinks.scratch import materialize


def above_type_average_products(purchases: DataFrame) -> DataFrame:
    """Return products whose mean price is strictly above the mean for their item type.

    Both means are weighted by units and compared by cross-multiplication to avoid rounding.
    """
    product_totals = materialize(
        purchases.filter(money.is_finite())
        .groupBy("item_type", "product_id")
        .agg(money.exact_sum().alias("takings"), count("*").alias("units"))
    )
    revenue, units, type_revenue, type_units = map(
        col, ("takings", "units", "type_takings", "type_units")
    )
    return (
        with_group_aggregates(
            product_totals,
            ["item_type"],
            type_takings=money.sum_totals(revenue),
            type_units=F.sum(units),
        )
        .filter(money.is_greater_scaled(revenue, type_units, type_revenue, units))
        .select(
            "item_type",
            "product_id",
            money.rounded_mean(revenue, units).alias("product_average"),
            money.rounded_mean(type_revenue, type_units).alias("type_average"),
        )
    )


def product_price_history(purchases: DataFrame) -> DataFrame:
    """Return each product's periods of constant daily price, which help identify promotions.

    `valid_to` is exclusive, and null for the current period. Days without sales do not end a period.
    """
    periods = collapse_into_periods(
        daily_prices(purchases), "product_id", "feed_date", "price"
    )
    return periods.withColumnRenamed("previous", "previous_price")


def price_outliers(purchases: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return purchases priced above `usual_price * factor` or below `usual_price / factor`.

    `usual_price` is the exact lower median of the product's positive prices. It is computed from
    cumulative counts over distinct prices, so no task has to hold all of a product's purchases.
    """
    priced = purchases.filter(col("product_id").isNotNull() & money.is_finite())
    price = col("price")
    median_price = col("usual_price")
    cumulative = with_running_totals(
        units_by(priced, ["product_id", "price"]),
        ascending("price"),
        ["product_id"],
        paid=when(price > 0, col("units")).otherwise(0),
    )
    reaches_median = (price > 0) & (col("paid") * 2 >= col("paid_total"))
    price_stats = cumulative.groupBy("product_id").agg(
        F.min(when(reaches_median, price)).alias("usual_price"),
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
        F.sum("units").alias("units"),
    )
    has_outliers = (col("highest") > median_price * factor) | (
        col("lowest") < median_price / factor
    )
    return (
        join_summary(
            priced, price_stats, ["product_id"], weight="units", where=has_outliers
        )
        .filter((price > median_price * factor) | (price < median_price / factor))
        .select("feed_date", "product_id", "shop_id", "price", "usual_price")
    )


def price_elasticity(
    purchases: DataFrame, min_days: int = 10, min_price_range: float = 0.05
) -> DataFrame:
    """Estimate each product's price elasticity with a log-log least-squares fit of daily units on price.

    An elasticity of -2 means a 1% price cut sells about 2% more units. A product needs at least `min_days`
    days with sales and a log-price range of at least `min_price_range`, or the slope would be mostly noise.
    """
    log_price = log("price")
    log_units = log("units")
    fits = (
        daily_prices(purchases)
        .groupBy("product_id")
        .agg(
            count("*").alias("days"),
            F.round(regr_slope(log_units, log_price), 6).alias("elasticity"),
            F.round(regr_intercept(log_units, log_price), 6).alias("intercept"),
            (F.max(log_price) - F.min(log_price)).alias("price_range"),
        )
    )
    return fits.filter(
        (col("days") >= min_days) & (col("price_range") >= min_price_range)
    ).drop("price_range")
