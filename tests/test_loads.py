"""Loads produce the same table regardless of input order, reruns or interruptions.

The malformed lines in this module are synthetic test data.
"""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, input_file_name, regexp_extract

from shelftally.loads.current_stock import CurrentStock
from shelftally.loads.days import feed_dates, iter_batches, filter_by_days
from shelftally.loads.headlines import DailyHeadlines
from shelftally.loads.level_history import StockLevelHistory
from shelftally.loads.product_totals import ProductTotals
from shelftally.loads.feed_tables import PurchaseTable
from shelftally.loads.shop_sales import DailyShopSales
from shelftally.loads.validation import (
    check_purchase_lines,
    check_stock_lines,
    write_validated_feed,
)
from shelftally.plans.expected import load_expected_sql
from shelftally.session import changed_settings
from shelftally.sources import tables
from tests.builders import (
    Stopped,
    collect_multiset,
    day,
    write_delivery,
    make_feed_df,
    collect_rows,
    make_json_line,
    make_stock_level,
    make_purchases_df,
    make_purchase,
    make_stock_df,
    fail_after_updates,
)
from tests.comparison import assert_matches_sql

HEADER = "product_id,quantity"
LOADED_PURCHASES = [
    make_purchase(1, on=0),
    make_purchase(2, on=0, price=math.inf),
    make_purchase(None, on=0),
]
LOADED_PURCHASES += [
    make_purchase(1, on=1),
    make_purchase(2, on=1),
    make_purchase(3, on=1),
    make_purchase(None, on=1),
    make_purchase(4, on=2),
]
PURCHASE_DELIVERIES = [
    (3, 1, [make_json_line(2), make_json_line(5), make_json_line(6), "[]"]),
    (1, 2, [make_json_line(1, 2.5), make_json_line(1, 2.5), "", '{"product_id":3']),
    (3, 3, [make_json_line(5, 1.005)]),
    (2, 4, ["not json"]),
]
STOCK_DELIVERIES = [
    (2, 1, [HEADER, "1,10", "4,40", "4,39", "5,n/a"]),
    (2, 2, ["quantity,product_id", "11,1"]),
    (0, 3, [HEADER, "1,0", "2,0", "6,-1"]),
    (1, 4, [HEADER, "3,31"]),
]
# Each scenario lists the indices of the deliveries that arrive before each run.
ARRIVAL_SCENARIOS = {
    "together": [[0, 1, 2, 3]],
    "one_by_one": [[0], [1], [2], [3]],
    "backwards": [[3, 2], [1, 0]],
}


def load_in_stages(table, landing_dir, deliveries, stages):
    for stage in stages:
        for index in stage:
            write_delivery(landing_dir, *deliveries[index])
        table.load(str(landing_dir))
    assert table.load(str(landing_dir)) == []


def check_purchase_table(table):
    expected = [
        (day(0), 1, 10.0),
        (day(0), 2, math.inf),
        (day(0), None, 10.0),
        *[(day(1), 1, 2.5)] * 2,
        (day(3), 5, 1.005),
    ]
    assert collect_multiset(
        table.read().select("feed_date", "product_id", "price")
    ) == Counter(expected)
    assert sorted(collect_rows(table.read_quarantine())) == [
        (day(1), '{"product_id":3'),
        (day(2), "not json"),
    ]


def check_product_totals(table):
    expected = [
        (1, 3, 15.0, day(1)),
        (2, 1, None, day(0)),
        (None, 1, 10.0, day(0)),
        (5, 1, 1.01, day(3)),
    ]
    assert collect_multiset(table.read()) == Counter(expected)


PURCHASE_JOBS = [
    (PurchaseTable, check_purchase_table),
    (ProductTotals, check_product_totals),
]


@pytest.mark.parametrize("arrival", ARRIVAL_SCENARIOS)
@pytest.mark.parametrize(("job", "check"), PURCHASE_JOBS)
def test_redelivered_days_overwrite_earlier_data(spark, tmp_path, job, check, arrival):
    table = job(spark, str(tmp_path / "table"))
    table.start_from(make_purchases_df(spark, LOADED_PURCHASES))
    load_in_stages(
        table, tmp_path / "landing", PURCHASE_DELIVERIES, ARRIVAL_SCENARIOS[arrival]
    )
    table.start_from(make_purchases_df(spark, LOADED_PURCHASES))
    check(table)


@pytest.fixture
def landing(tmp_path):
    return [
        write_delivery(tmp_path / "landing", *delivery)
        for delivery in PURCHASE_DELIVERIES
    ][-1]


def test_interrupted_load_resumes_with_pending_days(spark, tmp_path, landing):
    table = PurchaseTable(spark, str(tmp_path / "table"))
    table.start_from(make_purchases_df(spark, LOADED_PURCHASES))
    with fail_after_updates(1), pytest.raises(Stopped):
        table.load(landing, days_per_update=1)
    assert len(PurchaseTable(spark, str(tmp_path / "table")).load(landing)) == 2
    check_purchase_table(table)


def test_product_totals_recover_from_failure_between_writes(spark, tmp_path, landing):
    table = ProductTotals(spark, str(tmp_path / "table"))
    for step in (
        lambda: table.start_from(make_purchases_df(spark, LOADED_PURCHASES)),
        lambda: table.load(landing),
    ):
        with fail_after_updates(1), pytest.raises(Stopped):
            step()
        step()
    check_product_totals(table)


def test_other_days_are_not_rewritten(spark, tmp_path):
    table = PurchaseTable(spark, str(tmp_path / "table"))
    table.load(write_delivery(tmp_path / "landing", 0, 1, [make_json_line()]))
    files_before = set(table.read().inputFiles())
    table.load(write_delivery(tmp_path / "landing", 1, 1, [make_json_line()]))
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize("arrival", ARRIVAL_SCENARIOS)
def test_current_stock_upserts_latest_levels(spark, tmp_path, arrival):
    table = CurrentStock(spark, str(tmp_path / "table"))
    initial_rows = [
        make_stock_level(1, 1, on=1),
        make_stock_level(2, 21, on=1),
        make_stock_level(2, 20, on=1),
        make_stock_level(3, 30, on=1),
        make_stock_level(4, None, on=9),
    ]
    table.start_from(make_stock_df(spark, initial_rows))
    with fail_after_updates(0), pytest.raises(Stopped):
        table.load(write_delivery(tmp_path / "abandoned", 9, 9, [HEADER, "1,99"]))
    load_in_stages(
        table, tmp_path / "landing", STOCK_DELIVERIES, ARRIVAL_SCENARIOS[arrival]
    )
    assert sorted(collect_rows(table.read())) == [
        (1, 11, day(2), "updated"),
        (2, 20, day(1), "kept"),
        (3, 31, day(1), "updated"),
        (4, 39, day(2), "new"),
        (6, -1, day(0), "new"),
    ]


@pytest.mark.parametrize("writes", [2, 3], ids=["between updates", "within an update"])
def test_shop_sales_load_resumes_and_is_idempotent(spark, odd_dir, tmp_path, writes):
    purchases = tables.purchases(spark, odd_dir)
    summary = DailyShopSales(spark, str(tmp_path))
    with fail_after_updates(writes), pytest.raises(Stopped):
        summary.add(purchases, days_per_update=10)
    assert (
        summary.add(purchases, days_per_update=10) == sorted(feed_dates(purchases))[10:]
    )
    assert summary.add(purchases) == []
    assert_matches_sql(summary.read(), load_expected_sql("daily_shop_sales"), odd_dir)


def test_level_history_merges_out_of_order_snapshots(spark, odd_dir, tmp_path):
    stock = tables.stock(spark, odd_dir)
    history = StockLevelHistory(spark, str(tmp_path))
    days = sorted(feed_dates(stock))
    random.Random(8).shuffle(days)
    history.merge(stock.filter(col("quantity") == 40))
    first_batch, second_batch, third_batch = iter_batches(days[1:], 10)
    history.merge(filter_by_days(stock, first_batch))
    with fail_after_updates(1), pytest.raises(Stopped):
        history.merge(filter_by_days(stock, second_batch))
    history.merge(filter_by_days(stock, days[:1]))
    history.merge(filter_by_days(stock, third_batch + first_batch))
    assert_matches_sql(
        history.read(), load_expected_sql("stock_level_history"), odd_dir
    )


def test_late_snapshot_splits_period_and_lower_quantity_merges_periods(spark, tmp_path):
    history = StockLevelHistory(spark, str(tmp_path))
    constant_levels = [make_stock_level(1, 5, day_offset) for day_offset in (0, 10, 20)]
    changing_levels = [
        make_stock_level(2, 5, 0),
        make_stock_level(2, 6, 14),
        make_stock_level(2, 5, 20),
    ]
    history.add(make_stock_df(spark, constant_levels + changing_levels))
    history.merge(
        make_stock_df(
            spark, [make_stock_level(1, 7, on=15), make_stock_level(2, 5, on=14)]
        )
    )
    assert sorted(collect_rows(history.read())) == [
        (1, day(0), day(15), 5, False),
        (1, day(15), day(20), 7, False),
        (1, day(20), None, 5, True),
        (2, day(0), None, 5, True),
    ]


def test_headlines_resume_and_reprocess_selected_days(spark, tmp_path):
    purchases = make_purchases_df(spark, [make_purchase(i, i) for i in range(3)])
    stock = make_stock_df(
        spark, [make_stock_level(0, 0, on=0), make_stock_level(1, 5, on=1)]
    )
    headlines = DailyHeadlines(spark, str(tmp_path))
    with fail_after_updates(1), pytest.raises(Stopped):
        headlines.add(purchases, stock, days_per_update=2)
    assert headlines.add(purchases, stock) == [str(day(2))]
    assert headlines.add(purchases.union(purchases), stock, redo=[str(day(1))]) == [
        str(day(1))
    ]
    assert sorted(collect_rows(headlines.read())) == [
        (day(0), 1, 0, 1, 1, None, "Area3", 1),
        (day(1), 2, 1, 1, 1, None, "Area3", 0),
        (day(2), 1, 2, 1, 1, None, "Area3", None),
    ]


def test_every_purchase_line_is_accepted_or_quarantined(spark, tmp_path):
    reason_by_invalid_line = {
        "{": "broken_json",
        make_json_line("7", None): "wrong_type",
        make_json_line(item_type=7): "wrong_type",
        make_json_line(None, location={"lon": 181}): "missing_field",
        make_json_line(location={"lon": 181}): "bad_longitude",
    }
    valid_lines = [
        make_json_line(item_type="7", payment_type=None, purchased_at="noon"),
        make_json_line(location={"lon": 180}),
    ]
    feed = make_feed_df(
        spark,
        [(0, 1, [*reason_by_invalid_line, " ", valid_lines[0]]), (0, 1, valid_lines)],
    )
    validated = write_validated_feed(check_purchase_lines(feed), str(tmp_path / "out"))
    assert (
        dict(collect_rows(validated.quarantined.select("line", "reason")))
        == reason_by_invalid_line
    )
    assert collect_multiset(validated.accepted.select("product_id", "price")) == {
        (1, 10.0): 3
    }
    assert sorted(collect_rows(validated.counts_per_file)) == [(1, 1, 5), (2, 2, 0)]
    assert {path.name for path in tmp_path.glob("out/lines/status=*")} == {
        "status=accepted",
        "status=quarantined",
    }


def test_product_is_duplicate_only_after_valid_line_in_same_delivery(spark, tmp_path):
    files = [
        (0, 1, [HEADER, "1,-1", "1,5", "x,5", "2,5,5"]),
        (0, 1, ["quantity,product_id", "6,1", "6,2"]),
        (0, 2, [HEADER, "1,7"]),
    ]
    validated = write_validated_feed(
        check_stock_lines(make_feed_df(spark, files)), str(tmp_path / "out")
    )
    assert sorted(
        collect_rows(validated.accepted.select("product_id", "quantity"))
    ) == [(1, 5), (1, 7), (2, 6)]
    assert dict(collect_rows(validated.quarantined.select("line", "reason"))) == {
        "1,-1": "bad_quantity",
        "x,5": "bad_product_id",
        "2,5,5": "field_count",
        "quantity,product_id": "unexpected_header",
        "6,1": "repeated_product",
    }


def test_initial_load_distributes_single_input_split_across_tasks(spark, tmp_path):
    single_partition_df = make_purchases_df(
        spark, [make_purchase(i, on=i % 20) for i in range(4000)]
    ).coalesce(1)
    table = PurchaseTable(spark, str(tmp_path))
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with changed_settings(spark, small_partition_conf):
        table.start_from(single_partition_df)
    rows_by_task = collect_multiset(
        table.read().select(regexp_extract(input_file_name(), r"/part-(\d+)", 1))
    )
    assert max(rows_by_task.values()) < 2000
    assert (
        table.read()
        .select(single_partition_df.columns)
        .exceptAll(single_partition_df)
        .isEmpty()
        and rows_by_task.total() == 4000
    )
