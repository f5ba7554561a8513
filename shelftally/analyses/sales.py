"""Sales analyses for the daily report: product and shop rankings, item type shares and average prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullifzero, when

from shelftally.functions import money
from shelftally.operators.joins import with_group_aggregates
from shelftally.operators.ranking import ascending, highest, ranked_top_n, top_n


def units_by(
    purchases: DataFrame, keys: Sequence[str], name: str = "units"
) -> DataFrame:
    """Count units sold, grouped by `keys`."""
    return purchases.groupBy(*keys).agg(count("*").alias(name))


def product_demand(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count units sold per product, as `purchases_made`."""
    return units_by(purchases, [*by, "product_id"], "purchases_made")


def top_products(
    purchases: DataFrame, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` products by units sold, in descending order."""
    counts = units_by(purchases, [*by, "product_id"], "total_purchases")
    return top_n(counts, highest("total_purchases", "product_id"), n, by)


def item_type_share(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each item type's percentage of units sold, largest first. Percentages are rounded independently."""
    counts = units_by(purchases, [*by, "item_type"])
    share = money.percentage(col("units"), col("all_units"))
    return (
        with_group_aggregates(counts, by, all_units=F.sum("units"))
        .orderBy(*by, *highest("units", "item_type"))
        .select(*by, "item_type", share.alias("purchase_percentage"))
    )


def best_sellers_within(
    purchases: DataFrame, group_keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` products per group by `purchase_count`, ordered by group and `rank`."""
    counts = units_by(purchases, [*group_keys, "product_id"], "purchase_count")
    ranked = ranked_top_n(
        counts, highest("purchase_count", "product_id"), n, group_keys
    )
    return ranked.orderBy(*ascending(*group_keys), "rank")


def top_products_per_type(
    purchases: DataFrame, n: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `n` best sellers per item type. A product sold under two types is ranked in both."""
    ranked = best_sellers_within(purchases, [*by, "item_type"], n)
    return ranked.select(*by, "product_id", "item_type", "purchase_count", "rank")


def row_count(rows: DataFrame) -> DataFrame:
    """Return the row count as a lazily evaluated single-row DataFrame."""
    return rows.agg(count("*").alias("row_count"))


def mean_price(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unit-weighted mean of finite prices as `average_price`, or null if there are none."""
    return purchases.groupBy(*by).agg(money.mean_price().alias("average_price"))


def above_average_products(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return distinct (product, type, price) rows priced strictly above the mean, cheapest first.

    The comparison uses the exact mean, so rounding errors never include a price equal to it.
    """
    above_average = above_average_prices(purchases, by)
    return above_average.orderBy(*by, *ascending("price", "product_id", "item_type"))


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Return one row with the units sold, the mean price and the row count of `above_average_products`."""
    totals = purchases.agg(
        count("*").alias("row_count"), money.mean_price().alias("average_price")
    )
    return totals.withColumn(
        "above_average_count", row_count(above_average_prices(purchases)).scalar()
    )


def top_shops_by_units(
    purchases: DataFrame, n: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` shops by units sold. `total_sales` is a unit count, not revenue."""
    counts = units_by(purchases, [*by, "shop_id"], "total_sales")
    return top_n(counts, highest("total_sales", "shop_id"), n, by)


def top_shops_by_revenue(
    purchases: DataFrame, n: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` shops by rounded revenue, net of refunds."""
    shop_revenue = purchases.groupBy(*by, "shop_id").agg(
        money.revenue().alias("revenue")
    )
    return top_n(shop_revenue, highest("revenue", "shop_id"), n, by)


def above_average_prices(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows of `above_average_products` unordered, avoiding a global sort."""
    priced = purchases.filter(money.is_finite()).select(
        *by, "product_id", "item_type", "price"
    )
    revenue = money.exact_sum()
    units = nullifzero(count("*"))
    with_means = with_group_aggregates(
        priced,
        by,
        takings=revenue,
        units=units,
        rough_mean=money.as_double(revenue, per=units),
        average_price=money.rounded_mean(revenue, units),
    )
    # Compare as doubles unless the price is very close to the mean, to avoid decimal arithmetic on every row.
    price_diff = col("price") - col("rough_mean")
    exceeds_tolerance = F.abs(price_diff) > (F.abs("rough_mean") + 2) * 1e-6
    is_above_exact_mean = money.is_greater_scaled(
        money.amount(), col("units"), "takings", lit(1)
    )
    is_above_mean = when(exceeds_tolerance, price_diff > 0).otherwise(
        is_above_exact_mean
    )
    return (
        with_means.filter(is_above_mean)
        .select(*priced.columns, "average_price")
        .distinct()
    )
