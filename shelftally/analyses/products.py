"""Product analyses: the derived catalog, ABC classification and weekly best-seller rankings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    lit,
    struct,
    when,
)

from shelftally.analyses.sales import units_by
from shelftally.functions import money
from shelftally.functions.dates import week_start
from shelftally.operators.joins import materialize_lookup, union_all
from shelftally.operators.ranking import highest, argmin, with_rank, with_running_totals


def top_item_type() -> Column:
    """Return an aggregate that picks the non-null `item_type` with the most `units`; ties go to the lowest type."""
    return argmin(when(col("item_type").isNotNull(), -col("units")), "item_type")


def product_catalog(purchases: DataFrame) -> DataFrame:
    """Derive a product dimension table from purchases, since the feeds do not provide one.

    Each row has the product's most common type, its number of distinct types (more than one suggests
    a misconfigured point of sale), its price range, its shop count and its first and last sale dates.
    """
    valid_purchases = purchases.filter(col("product_id").isNotNull())
    finite_price = when(money.is_finite(), col("price"))
    type_stats = valid_purchases.groupBy("product_id", "item_type").agg(
        count("*").alias("units"),
        F.min(finite_price).alias("min_price"),
        F.max(finite_price).alias("max_price"),
        F.min("feed_date").alias("first_sold"),
        F.max("feed_date").alias("last_sold"),
    )
    products = type_stats.groupBy("product_id").agg(
        top_item_type().alias("item_type"),
        count("item_type").alias("type_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )
    shop_counts = valid_purchases.groupBy("product_id").agg(
        count_distinct("shop_id").alias("shops")
    )
    return products.join(shop_counts, "product_id").select(
        "product_id",
        "item_type",
        "type_count",
        "min_price",
        "max_price",
        "shops",
        "first_sold",
        "last_sold",
    )


def product_abc_classes(
    purchases: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank products with positive revenue and assign each to class A, B or C.

    A product is in class A if higher-ranked products account for less than `a_share` of total revenue,
    otherwise in class B if they account for less than `b_share`. The classes help prioritise stock control.
    """
    product_revenue = (
        purchases.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(money.to_cents(money.exact_sum()).alias("takings"))
        .select("product_id", "takings.*", money.rounded("takings").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    order = [desc("revenue"), *highest("exact", "product_id")]
    ranked = with_running_totals(
        product_revenue, order, rank=lit(1), held=col("exact"), vast_held=col("vast")
    )
    cumulative_revenue = money.as_total(col("held"), col("vast_held"))
    preceding_revenue = money.subtract(cumulative_revenue, struct("exact", "vast"))
    total_revenue = money.as_total(col("held_total"), col("vast_held_total"))

    def starts_below(share: Decimal) -> Column:
        return money.is_greater_scaled(
            total_revenue, lit(share), preceding_revenue, lit(1)
        )

    return ranked.select(
        "product_id",
        "revenue",
        "rank",
        (money.as_double(cumulative_revenue) / money.as_double(total_revenue)).alias(
            "cumulative_share"
        ),
        when(starts_below(a_share), "A")
        .when(starts_below(b_share), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def weekly_best_seller_moves(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top `n` products with their previous week's rank and units, even if outside the top `n`.

    Weeks start on Monday. The previous rank and units are null if the product had no sales that week.
    """
    valid_purchases = purchases.filter(col("product_id").isNotNull()).withColumn(
        "week_start", week_start("feed_date")
    )
    weekly_units = units_by(valid_purchases, ["week_start", "product_id"])
    ranked = with_rank(weekly_units, highest("units", "product_id"), ["week_start"])
    keys = ["week_start", "product_id"]
    best_sellers = materialize_lookup(ranked.filter(col("rank") <= n))
    shifted_ranks = ranked.select(
        date_add("week_start", 7), "product_id", "rank", "units"
    )
    previous_ranks = shifted_ranks.toDF(*keys, "previous_rank", "previous_units").join(
        best_sellers, keys, "left_semi"
    )
    grouped = union_all([best_sellers, previous_ranks]).groupBy(keys)
    metrics = [
        F.max(name).alias(name)
        for name in ("rank", "units", "previous_rank", "previous_units")
    ]
    return grouped.agg(*metrics).select(
        "week_start", "rank", "product_id", "units", "previous_rank", "previous_units"
    )
