"""Data skew tests: a hot key with a third of all rows is spread across tasks, even with a low broadcast threshold."""

from unittest import mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from shelftally.loads.headlines import compute_daily_headlines
from shelftally.models.recommendations import Recommender
from shelftally.operators import similarity
from shelftally.operators.joins import (
    BROADCAST_BYTES_SETTING,
    LookupTable,
    find_hot_keys,
    join_lookup,
    join_salted,
)
from shelftally.session import changed_settings
from tests.builders import (
    collect_multiset,
    day,
    collect_rows,
    make_purchases_df,
    make_purchase,
)


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_counts = collect_multiset(df.select(spark_partition_id()))
    return max(partition_counts.values()) / partition_counts.total()


@pytest.fixture
def skewed(spark, as_if_large):
    return spark.range(3000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )


@pytest.mark.parametrize("way", ["lookup", "salted", "extend"])
def test_joins_spread_hot_key_across_partitions(spark, skewed, way):
    lookup_df = spark.range(400).selectExpr("id AS key", "string(id) AS name")
    if way == "lookup":
        joined_df = join_lookup(skewed, lookup_df, ["key"])
    elif way == "salted":
        joined_df = join_salted(
            skewed,
            lookup_df,
            ["key"],
            find_hot_keys(skewed.select("key"), 50),
            salt_by="id",
        )
    else:
        joined_df = LookupTable(lookup_df).extend(skewed, "key", "name")
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", "left" if way == "extend" else "inner")
    )
    assert max_partition_share(joined_df.filter("key = 0")) < 0.4


def test_similarity_spreads_hot_key_pairs_across_partitions(spark, skewed):
    slices_df = spark.range(3000).selectExpr(
        "id AS owner", "0L AS slice", "array(1L) AS items"
    )
    pairs_df = skewed.selectExpr(
        "struct(1L AS size, key AS owner) AS a", "struct(1L AS size, id AS owner) AS b"
    )
    joined_dfs = []

    def spy_on_join(*args, **kwargs):
        joined_dfs.append(join_salted(*args, **kwargs))
        return joined_dfs[-1]

    with mock.patch.object(similarity, "join_salted", spy_on_join):
        assert (
            similarity._with_similarity(
                pairs_df.union(pairs_df.select("b", "a")).distinct(), slices_df, 8
            ).count()
            > 5000
        )
    assert (
        max_partition_share(joined_dfs[0].filter("a.owner = 0")) < 0.5
        and max_partition_share(joined_dfs[1].filter("b.owner = 0")) < 0.5
    )


def test_best_sellers_spreads_top_ranked_product_across_partitions(spark, as_if_large):
    model = Recommender.fit(
        make_purchases_df(
            spark, [make_purchase(shop % 300, shop_id=shop) for shop in range(600)]
        )
    )
    low_broadcast_threshold = changed_settings(spark, {BROADCAST_BYTES_SETTING: "600"})
    with low_broadcast_threshold, mock.patch.object(
        Recommender, "_best_unsold"
    ) as mock_best_unsold:
        model.best_sellers()
        assert (
            max_partition_share(mock_best_unsold.call_args.args[0].filter("place = 1"))
            < 0.4
        )


def test_headlines_use_aqe_skew_join_for_product_with_many_quantities(
    spark, as_if_large, capsys
):
    stock_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS product_id", "-id AS quantity"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with changed_settings(spark, low_skew_thresholds):
        headlines_df = compute_daily_headlines(
            make_purchases_df(spark, [make_purchase(1)]),
            stock_df.withColumn("feed_date", lit(day(0))),
        )
        assert collect_rows(headlines_df)[0][-1] == 10_001
    headlines_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
