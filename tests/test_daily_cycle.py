"""End-to-end tests for both feeds, from landing files to query results, including redelivery of a feed date."""

from itertools import count

import pytest

from shelftally.cli import main
from shelftally.loads.feed_tables import PurchaseTable, StockTable
from shelftally.loads.shop_sales import DailyShopSales
from shelftally.sources import tables
from tests.builders import (
    Stopped,
    collect_multiset,
    day,
    write_delivery,
    collect_rows,
    make_json_line,
    make_stock_level,
    make_purchases_df,
    make_purchase,
    make_stock_df,
    fail_after_updates,
)

HEADER = "product_id,quantity"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its sorted output rows."""
    output_paths = (str(tmp_path / f"output{index}") for index in count())

    def run_command(*args):
        main([*map(str, args), "--output", output_path := next(output_paths)])
        return sorted(collect_rows(spark.read.parquet(output_path)), key=repr)

    return run_command


def test_queries_and_summaries_use_only_latest_delivery(spark, run, tmp_path):
    purchases_dir = tmp_path / "sold"
    stock_dir = tmp_path / "held"
    data_args = ["--data", str(tmp_path / "data")]

    def run_summary(job):
        main(["summarise", job, *data_args, "--table", str(tmp_path / job)])
        return run("show", job, "--table", tmp_path / job)

    # The truncated line is synthetic test data.
    late_line = make_json_line(2, 4.0, purchased_at="2025-03-03T09:00:00Z")
    write_delivery(
        purchases_dir,
        1,
        1,
        [make_json_line(1), make_json_line(1), late_line, '{"price":1'],
    )
    write_delivery(stock_dir, 1, 1, [HEADER, "1,1", "2,9"])
    assert (day(1), "insufficient_stock", 1, None, None, None, 2.0, 1.0) in run(
        "daily", purchases_dir, stock_dir, *data_args
    )
    assert run_summary("shop-sales") == [
        (day(0), 1, None, 1, 4.0),
        (day(1), 1, None, 2, 20.0),
    ]
    assert run_summary("headlines") == [(day(1), 3, 1, 1, 1, None, "Area6", 1)]
    assert [row[3] for row in run_summary("stock-history")] == [1, 9]

    write_delivery(
        purchases_dir,
        1,
        2,
        [
            make_json_line(1),
            make_json_line(2, 3.0),
            make_json_line(2, 3.0),
            make_json_line(2, 3.0),
        ],
    )
    write_delivery(stock_dir, 1, 2, ["quantity,product_id", "5,1", "2,2"])
    for name, landing_dir in (("purchases", purchases_dir), ("stock", stock_dir)):
        main(
            [
                "load",
                name,
                "--landing",
                str(landing_dir),
                "--table",
                tables.table_path(data_args[1], name),
            ]
        )
    assert run("query", "top_products", *data_args) == [(1, 1), (2, 3)]
    assert run("question", "insufficient_stock", *data_args) == [(day(1), 2, 2, 3)]
    assert run_summary("shop-sales") == [(day(1), 1, None, 4, 19.0)]
    assert run_summary("headlines") == [(day(1), 4, 2, 1, 1, None, "Area6", 1)]
    assert [row[3] for row in run_summary("stock-history")] == [5, 2]

    from_clause = "purchases_with_area join stock using (product_id)"
    query = f"select area, count(1) as units, sum(quantity) as held from {from_clause} group by all"
    assert (
        run("sql", query, *data_args)
        == run("sql-files", purchases_dir, stock_dir, query)
        == [("Area6", 4, 11)]
    )
    assert run("sql-files", purchases_dir, stock_dir, query, "--infer") == [
        ("Area6", 4, 11)
    ]
    with pytest.raises(ValueError, match="kept by a load"):
        tables.read_table_stream(spark, data_args[1], "purchases")


def test_redelivered_snapshot_overwrites_its_date_even_when_empty(spark, tmp_path):
    table = StockTable(spark, str(tmp_path / "table"))
    landing_dir = tmp_path / "landing"
    table.start_from(
        make_stock_df(spark, [make_stock_level(1, 1), make_stock_level(1, 2, on=1)])
    )
    write_delivery(landing_dir, 1, 1, [HEADER])
    write_delivery(landing_dir, 2, 1, [HEADER, "1,-3", "1,-3", HEADER, "x,4", "n/a"])
    with fail_after_updates(1), pytest.raises(Stopped):
        table.load(str(landing_dir), days_per_update=1)
    assert [len(table.load(str(landing_dir))) for _ in range(2)] == [1, 0]
    assert collect_multiset(table.read()) == {
        (1, 1, day(0)): 1,
        (1, -3, day(2)): 2,
        (None, 4, day(2)): 1,
    }
    assert collect_multiset(table.read_quarantine()) == {
        (day(2), HEADER): 1,
        (day(2), "n/a"): 1,
    }


def test_restatements_are_preserved_after_failure_and_retry(spark, run, tmp_path):
    summary = DailyShopSales(spark, str(tmp_path / "table"))
    summary.start_from(
        make_purchases_df(spark, [make_purchase(shop_id=shop) for shop in (1, 2, 3)])
    )
    lines = [
        make_json_line(price=price, shop_id=shop, item_type="shoe")
        for shop, price in [(1, 10.0), (2, None), (4, 1.0)]
    ]
    landing_dir = write_delivery(tmp_path / "landing", 0, 1, lines)
    with fail_after_updates(1), pytest.raises(Stopped):
        summary.load(landing_dir)
    assert [len(summary.load(landing_dir)) for _ in range(2)] == [1, 0]
    assert run("restatements", "--table", tmp_path / "table") == [
        (day(0), 2, "shoe", "changed", 1, 10.0, 1, None),
        (day(0), 3, "shoe", "removed", 1, 10.0, 0, None),
        (day(0), 4, "shoe", "added", 0, None, 1, 1.0),
    ]


def test_feed_table_rejects_existing_plain_parquet_path(spark, tmp_path):
    make_purchases_df(spark, [make_purchase()]).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileExistsError, match="plain Parquet"):
        PurchaseTable(spark, str(tmp_path / "plain"))


def test_queries_read_cleaned_table(spark, run, tmp_path):
    rows = [make_purchase(payment_type=" PayPal", lon=200.0)] * 2 + [
        make_purchase(payment_type="paypal", lon=50.0)
    ]
    make_purchases_df(spark, rows).write.parquet(str(tmp_path / "purchases.parquet"))
    main(
        [
            "clean",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "clean" / "purchases.parquet"),
        ]
    )
    assert run("query", "top_areas_by_payment", "--data", tmp_path / "clean") == [
        ("Area1", 2)
    ]
