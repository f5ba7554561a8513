"""Shop analyses: scorecards, top products by revenue, sales spikes and assortment similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from shelftally.analyses.sales import units_by
from shelftally.functions import money
from shelftally.functions.payments import paypal_units
from shelftally.operators.ranking import highest, ranked_top_n, with_rank
from shelftally.operators.similarity import exact_neighbours, nearest_neighbours
from shelftally.sinks.scratch import materialize_with_cleanup


def shop_scorecard(purchases: DataFrame) -> DataFrame:
    """Return each shop's units, revenue, distinct product count, PayPal share and ranks by units and revenue."""
    valid_purchases = purchases.filter(col("shop_id").isNotNull())
    metrics = valid_purchases.groupBy("shop_id").agg(
        count("*").alias("units"),
        money.revenue().alias("revenue"),
        (paypal_units() / count("*")).alias("paypal_share"),
    )
    # Count distinct products separately so the large shuffle by shop and product carries only those two ids.
    product_counts = valid_purchases.groupBy("shop_id").agg(
        count_distinct("product_id").alias("products")
    )
    shops = metrics.join(product_counts, "shop_id").select(
        "shop_id", "units", "revenue", "products", "paypal_share"
    )
    ranked_by_units = with_rank(shops, highest("units", "shop_id"), name="units_rank")
    return with_rank(
        ranked_by_units, highest("revenue", "shop_id"), name="revenue_rank"
    )


def top_earners_per_shop(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Return each shop's top `n` products by revenue."""
    product_revenue = (
        purchases.filter(col("shop_id").isNotNull() & col("product_id").isNotNull())
        .groupBy("shop_id", "product_id")
        .agg(count("*").alias("units"), money.revenue().alias("revenue"))
    )
    ranked = ranked_top_n(
        product_revenue, highest("revenue", "product_id"), n, ["shop_id"]
    )
    return ranked.select("shop_id", "rank", "product_id", "units", "revenue")


def shop_sales_spikes(purchases: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return the days on which a shop's units exceed its daily median by more than `threshold` times `spread`.

    `spread` is the median absolute deviation (MAD), so spikes do not inflate the cutoff, and is floored
    at 1 in the comparison. Every loaded day is included, with 0 for days without sales, so each shop's
    array is bounded by the number of loaded days.
    """
    num_days = purchases.agg(count_distinct("feed_date").cast("int")).scalar()
    daily_units = units_by(
        purchases.filter(col("shop_id").isNotNull()), ["shop_id", "feed_date"]
    )
    zero_padding = array_repeat(lit(0).cast("long"), num_days - F.size("days"))
    median = col("median_units")
    shop_stats = (
        daily_units.groupBy("shop_id")
        .agg(collect_list(struct("feed_date", "units")).alias("days"))
        .withColumn("values", sort_array(concat(col("days.units"), zero_padding)))
        .withColumn("median_units", _median_of_sorted("values"))
        .withColumn(
            "distances",
            sort_array(transform("values", lambda units: F.abs(units - median))),
        )
        .withColumn("spread", _median_of_sorted("distances"))
    )
    shop_days = shop_stats.select("shop_id", inline("days"), "median_units", "spread")
    return shop_days.filter(
        col("units") > median + threshold * greatest("spread", lit(1.0))
    )


def similar_shops(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Return up to `n` peers per shop with the most similar product assortment, for benchmarking.

    `similarity` is the exact Jaccard similarity of the two product sets. Peers come from an approximate
    nearest-neighbour search that may miss a slightly better match. It continues until probe shops reach
    at least 85% of the best possible similarity. `similar_shops_accuracy` reports that ratio.
    """
    peers = materialize_with_cleanup(
        purchases.sparkSession,
        lambda: nearest_neighbours(_get_shop_assortments(purchases), n),
    )
    return peers.toDF("shop_id", "rank", "peer_shop_id", "similarity")


def similar_shops_accuracy(
    purchases: DataFrame, peers: DataFrame, n: int = 5, probes: int = 50
) -> DataFrame:
    """Return one row comparing `peers` with the probe shops' exact `n` nearest neighbours among all shops."""
    ground_truth = exact_neighbours(_get_shop_assortments(purchases), n, probes)
    exact_scores = ground_truth.groupBy(col("owner").alias("shop_id")).agg(
        F.sum("similarity").alias("best")
    )
    approx_scores = peers.groupBy("shop_id").agg(F.sum("similarity").alias("found"))
    totals = exact_scores.join(approx_scores, "shop_id", "left").agg(
        count("*").alias("probe_shops"),
        zeroifnull(F.sum("found")).alias("found_similarity"),
        zeroifnull(F.sum("best")).alias("best_similarity"),
    )
    return totals.withColumn(
        "accuracy", try_divide("found_similarity", "best_similarity")
    )


def _get_shop_assortments(purchases: DataFrame) -> DataFrame:
    valid_purchases = purchases.filter(
        col("shop_id").isNotNull() & col("product_id").isNotNull()
    )
    return valid_purchases.select(
        col("shop_id").alias("owner"), col("product_id").alias("item")
    )


def _median_of_sorted(array_col: str) -> Column:
    size = F.size(array_col)
    lower_index = ((size - 1) / 2).cast("int")
    upper_index = (size / 2).cast("int")
    return (get(array_col, lower_index) + get(array_col, upper_index)) / 2
