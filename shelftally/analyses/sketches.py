"""Approximate aggregations using mergeable sketches, for queries whose exact result needs a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from shelftally.analyses.areas import with_area
from shelftally.analyses.sales import units_by
from shelftally.functions import money
from shelftally.functions.dates import week_start
from shelftally.operators.ranking import ascending, with_running_totals

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_DISTINCT_PRECISION = 14
_MERGE_GROUPS = 256
_MAX_TRACKED_ITEMS = 1_000_000


def approx_best_sellers(
    purchases: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least `share` of total units (heavy hitters), in one pass and fixed memory.

    The error is at most `tolerance` times total units, and no product below `share - tolerance` is returned.
    Each task builds a frequent-items sketch whose error is under a third of the tolerance. The
    sketches are merged in two stages so that no single task receives them all.
    """
    sketch_size = math.ceil(10 / tolerance)
    if not tolerance < share or sketch_size > _MAX_TRACKED_ITEMS:
        raise ValueError("the tolerance must be below the share, and at least 0.00001")
    sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), lit(sketch_size)
    )
    partial_sketches = (
        purchases.filter(col("product_id").isNotNull())
        .select(
            "product_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("units"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(sketch_size)
    )
    share_threshold = share - tolerance / 2
    top_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / share_threshold))
    )
    # Group by a constant key so that tasks with no rows emit no sketch. Spark cannot serialise an empty sketch.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("units").alias("units"), top_items.alias("leaders"))
        .select("units", inline("leaders"))
        .filter(col("count") >= col("units") * share_threshold)
        .select(col("item").alias("product_id"), col("count").alias("estimated_units"))
    )


def assortment_sketches(purchases: DataFrame) -> DataFrame:
    """Return units sold and HyperLogLog sketches of the active `products` and `shops` per area and day."""
    return (
        with_area(purchases)
        .groupBy("area", "feed_date")
        .agg(
            count("*").alias("units"),
            hll_sketch_agg("product_id", _DISTINCT_PRECISION).alias("products"),
            hll_sketch_agg("shop_id", _DISTINCT_PRECISION).alias("shops"),
        )
    )


def weekly_assortment(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products and shops per area and week from daily sketches; a null week covers all weeks."""
    return (
        sketches.withColumn("week_start", week_start("feed_date"))
        .groupingSets([["area", "week_start"], ["area"]], "area", "week_start")
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_estimate(hll_union_agg("products")).alias("products"),
            hll_sketch_estimate(hll_union_agg("shops")).alias("shops"),
        )
    )


def approx_price_quantiles(
    purchases: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Return nearest-rank percentiles of the finite prices paid for each item type.

    Uses counts per type and price, which are exact and far smaller than the purchases. They are summed
    across partitions, whereas a single task would have to merge all quantile sketches for a type.
    """
    price_counts = units_by(purchases.filter(money.is_finite()), ["item_type", "price"])
    cumulative = with_running_totals(
        price_counts, ascending("price"), ["item_type"], passed=col("units")
    )

    def contains_percentile(percent: Column) -> Column:
        target_rank = greatest(
            call_function("div", col("passed_total") * percent + 99, lit(100)), lit(1)
        )
        return target_rank.between(col("passed") - col("units") + 1, col("passed"))

    percentile = explode(
        F.filter(lit(list(percents)).cast("array<bigint>"), contains_percentile)
    )
    return cumulative.select(
        "item_type",
        percentile.alias("percent"),
        col("passed_total").alias("priced_units"),
        "price",
    )
