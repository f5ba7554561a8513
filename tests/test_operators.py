"""Compare ranking, join, sequence and label operators with brute-force results on skewed data."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from shelftally.operators import ranking
from shelftally.operators.joins import (
    BROADCAST_BYTES_SETTING,
    materialize_lookup,
    join_summary,
    with_group_aggregates,
)
from shelftally.operators.labels import with_label
from shelftally.operators.ranking import (
    ascending,
    highest,
    ranked_top_n,
    with_rank,
    with_running_totals,
)
from shelftally.operators.sequences import explode_range, collapse_into_periods
from shelftally.session import changed_settings
from shelftally.sinks.scratch import materialize
from tests.builders import collect_multiset, day, collect_rows, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = random.Random(2)
    groups = rng.choices([None, "hot", *"abcdefgh"], [20, 50, *[1] * 8], k=600)
    weights = rng.choices(range(-2, 9), k=600)
    return make_df(spark, id=range(600), group=groups, weight=weights)


def test_running_totals_carry_across_slice_boundaries(skewed):
    expected = Counter()
    rows = collect_rows(skewed)
    for group in {group for _, group, _ in rows}:
        group_rows = [row for row in rows if row[1] == group]
        running_totals = list(accumulate(weight for _, _, weight in group_rows))
        expected.update(
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        )
    assert (
        collect_multiset(
            with_running_totals(skewed, ascending("id"), ["group"], sum=col("weight"))
        )
        == expected
    )


def test_with_rank_assigns_global_row_numbers(skewed):
    ordered = sorted(collect_rows(skewed), key=lambda row: (-row[2], row[0]))
    expected = Counter((*row, rank) for rank, row in enumerate(ordered, 1))
    assert collect_multiset(with_rank(skewed, highest("weight", "id"))) == expected


def test_duplicate_rows_are_ranked_across_multiple_slices(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    duplicates = spark.range(4000, numPartitions=8).select((col("id") < 0).alias("key"))
    assert collect_multiset(
        with_rank(duplicates, ascending("key")).select("rank")
    ) == Counter((rank,) for rank in range(1, 4001))
    assert max(collect_multiset(materialized[0].select("_slice")).values()) <= 1500


def test_top_n_is_unchanged_above_window_group_limit_threshold(spark, skewed):
    expected = collect_multiset(
        ranked_top_n(skewed, highest("weight", "id"), 20, ["group"])
    )
    with changed_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}
    ):
        assert (
            collect_multiset(
                ranked_top_n(skewed, highest("weight", "id"), 20, ["group"])
            )
            == expected
        )


@pytest.mark.parametrize("limit", [0, 100, 100_000])
def test_join_summary_matches_inner_join(spark, skewed, limit):
    summary = skewed.groupBy("group").agg(count("*").alias("rows"))
    for predicate in (col("group") != "a", col("group") != "hot"):
        with changed_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
            joined = join_summary(
                skewed, summary, ["group"], weight="rows", where=predicate
            )
        assert collect_multiset(joined) == collect_multiset(
            skewed.join(summary.filter(predicate), "group")
        )


def test_join_summary_keeps_hot_key_distributed_across_partitions(spark):
    df = spark.range(3000, numPartitions=8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    )
    joined = join_summary(df, df.groupBy("key").count(), ["key"], weight="count")
    assert max(collect_multiset(joined.select(spark_partition_id())).values()) < 500


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (1000, False)])
def test_lookup_broadcast_depends_on_byte_size_not_row_count(
    spark, skewed, capsys, width, is_broadcast
):
    skewed.join(
        materialize_lookup(make_df(spark, group=["a"], note=["x" * width])), "group"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_group_aggregates_include_null_group(skewed):
    group_sizes = Counter(group for _, group, _ in collect_rows(skewed))
    per_group = with_group_aggregates(skewed, ["group"], count=count("*"))
    assert collect_multiset(per_group) == Counter(
        (*row, group_sizes[row[1]]) for row in collect_rows(skewed)
    )
    assert collect_multiset(
        with_group_aggregates(skewed, [], count=count("*")).select("count")
    ) == {(600,): 600}


def test_explode_range_in_chunks(spark):
    ranges = make_df(spark, first=[1, 5, 9], last=[10, 5, 8])
    exploded = explode_range(ranges, col("first"), col("last"), "number", chunk=3)
    assert collect_multiset(exploded) == Counter(
        [*((1, 10, number) for number in range(1, 11)), (5, 5, 5)]
    )


def test_periods_span_date_gaps(spark):
    daily_df = make_df(
        spark,
        key=[1] * 5,
        day=[day(day_offset) for day_offset in (0, 3, 4, 8, 9)],
        value=[5, 5, 6, 5, 5],
    )
    assert sorted(
        collect_rows(collapse_into_periods(daily_df, "key", "day", "value"))
    ) == [
        (1, day(0), day(4), 5, None),
        (1, day(4), day(8), 6, 5),
        (1, day(8), None, 5, 6),
    ]


def test_label_rule_receives_null_and_nan_as_distinct_values(spark):
    df = make_df(spark, price=[1.5, None, math.nan, 1.5], id=[2**62 + 1, None, 3, 3])
    assert collect_rows(with_label(df, repr, "price", "seen").select("seen")) == [
        ("1.5",),
        ("None",),
        ("nan",),
        ("1.5",),
    ]
    assert collect_rows(with_label(df, repr, "id").select("label"))[:2] == [
        (str(2**62 + 1),),
        ("None",),
    ]


def test_label_rule_accepts_struct_and_can_return_null(spark):
    df = make_df(spark, location=[{"lat": 1.0}, None, {"lat": -1.0}])
    labelled = with_label(
        df,
        lambda location: location and ("north" if location["lat"] > 0 else "south"),
        "location",
    )
    assert collect_rows(labelled.select("label")) == [("north",), (None,), ("south",)]
