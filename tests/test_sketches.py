"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    floor,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelftally.analyses.areas import with_area
from shelftally.analyses.sketches import approx_best_sellers, approx_price_quantiles
from shelftally.functions import money
from shelftally.functions.dates import week_start
from shelftally.loads.assortment import AssortmentSummaries
from shelftally.sources import tables
from tests.builders import day, collect_rows, make_purchases_df, make_purchase


@pytest.fixture(params=["medium_dir", "odd_dir", "long_tail"])
def purchases(spark, request):
    if request.param != "long_tail":
        return tables.purchases(spark, request.getfixturevalue(request.param))
    # Product cardinality far exceeds the sketch capacity. The long tail comes first, followed by
    # heavy hitters with a range of frequencies around the best-seller threshold.
    row_id, tail_size = col("id"), 240_000
    return spark.range(300_000, numPartitions=5).select(
        when(row_id < tail_size, row_id)
        .otherwise(-floor(sqrt((row_id - tail_size) / 16)) - 1)
        .alias("product_id"),
        (row_id % 2).cast("string").alias("item_type"),
        (xxhash64(row_id) / 1e15).alias("price"),
        when(row_id % 20 < 14, row_id % 30_011).alias("shop_id"),
        struct(lit(0.0).alias("lon")).alias("location"),
        date_add(lit(day(0)), (row_id % 20).cast("int")).alias("feed_date"),
    )


def test_approx_best_sellers_within_error_bounds(purchases, as_if_large):
    exact_counts = dict(collect_rows(purchases.groupBy("product_id").count().dropna()))
    estimates = dict(collect_rows(approx_best_sellers(purchases)))
    total_units = sum(exact_counts.values())
    assert {
        product_id
        for product_id, units in exact_counts.items()
        if units >= 0.005 * total_units
    } <= estimates.keys()
    assert estimates
    for product_id, estimate in estimates.items():
        assert (
            exact_counts[product_id] >= 0.004 * total_units
            and abs(estimate - exact_counts[product_id]) <= 0.001 * total_units
        )


def test_assortment_distinct_counts_within_error_bounds(spark, purchases, tmp_path):
    summaries = AssortmentSummaries(spark, str(tmp_path))
    summaries.add(purchases.filter(col("feed_date") < day(10)))
    summaries.add(purchases, days_per_update=100)
    exact_df = (
        with_area(purchases)
        .rollup("area", week_start("feed_date"))
        .agg(count("*"), count_distinct("product_id"), count_distinct("shop_id"))
        .dropna(subset="area")
    )
    estimates = {row[:3]: row[3:] for row in collect_rows(summaries.read())}
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05) for row in collect_rows(exact_df)
    }


def test_distinct_counts_are_zero_for_all_null_ids(spark, tmp_path):
    summaries = AssortmentSummaries(spark, str(tmp_path))
    summaries.add(make_purchases_df(spark, [make_purchase(None, shop_id=None)]))
    assert set(collect_rows(summaries.read())) == {
        ("Area3", day(0), 1, 0, 0),
        ("Area3", None, 1, 0, 0),
    }


def test_approx_price_quantiles_within_error_bounds(purchases):
    prices_by_type = defaultdict(list)
    for item_type, price in collect_rows(
        purchases.filter(money.is_finite()).select("item_type", "price").sort("price")
    ):
        prices_by_type[item_type].append(price)
    quantiles = collect_rows(approx_price_quantiles(purchases))
    assert len(quantiles) == 6 * len(prices_by_type)
    for item_type, percentile, units, price in quantiles:
        min_rank = bisect_left(prices_by_type[item_type], price) + 1
        max_rank = bisect_right(prices_by_type[item_type], price)
        rank_tolerance = 0.001 * units + 1
        assert units == len(prices_by_type[item_type]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= units * percentile / 100
            <= max_rank + rank_tolerance
        )
