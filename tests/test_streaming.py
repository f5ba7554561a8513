"""Tests that streaming results match batch results regardless of row order, batching or restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelftally.plans.expected import load_expected_sql
from shelftally.sources import tables
from shelftally.streaming.area_windows import HourlyAreaRevenue, PaypalShare
from shelftally.streaming.best_sellers import DailyBestSellers
from shelftally.streaming.ingest import PurchaseIngest
from shelftally.streaming.sessions import ShopSessions
from shelftally.streaming.stock import AvailableStock, StockAlerts
from tests.builders import (
    day,
    write_delivery,
    hour,
    collect_rows,
    make_json_line,
    make_stock_level,
    make_purchases_df,
    make_purchase,
    make_stock_df,
    fail_after_updates,
    write_lines,
)
from tests.comparison import assert_matches_sql

JOBS = {
    "stream_daily_best_sellers": DailyBestSellers,
    "stream_hourly_area_revenue": HourlyAreaRevenue,
    "stream_paypal_share": PaypalShare,
    "stream_shop_sessions": ShopSessions,
    "stream_stock_alerts": StockAlerts,
    "stream_available_stock": AvailableStock,
}


def uncommit_last_batch(job_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = job_dir / "checkpoint" / "commits"
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in commits_dir.glob(f"*{latest_commit.name}*"):
        path.unlink()


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends source rows, runs a job on all available data and returns its sorted result."""

    def append_and_run(job_cls, purchases=(), stock=(), **options):
        make_purchases_df(spark, list(purchases)).write.mode("append").parquet(
            str(tmp_path / "purchases.parquet")
        )
        make_stock_df(spark, list(stock)).write.mode("append").parquet(
            str(tmp_path / "stock.parquet")
        )
        streams = [
            tables.read_table_stream(spark, str(tmp_path), table_name)
            for table_name in job_cls.inputs
        ]
        return sorted(
            collect_rows(
                job_cls(spark, str(tmp_path / "job"), **options).catch_up(*streams)
            )
        )

    return append_and_run


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_after_failure_and_replay(
    spark, odd_dir, tmp_path, name
):
    def run_job():
        job = JOBS[name](spark, str(tmp_path))
        return job.catch_up(
            *[
                tables.read_table_stream(spark, odd_dir, table_name, files_per_batch=1)
                for table_name in job.inputs
            ]
        )

    with fail_after_updates(1), pytest.raises(StreamingQueryException, match="Stopped"):
        run_job()
    run_job()
    uncommit_last_batch(tmp_path)
    assert_matches_sql(run_job(), load_expected_sql(name), odd_dir)


def test_late_row_merges_sessions_across_week_boundary(arrive):
    def make_purchases_at(*hour_offsets):
        return [make_purchase(purchased_at=hour(offset)) for offset in hour_offsets]

    old_session = (1, hour(-400), hour(-400), 1, 10.0)
    separate_sessions = [
        old_session,
        (1, hour(-3), hour(-1), 2, 20.0),
        (1, hour(3), hour(3), 1, 10.0),
    ]
    assert arrive(ShopSessions, make_purchases_at(-400, -3, -1, 3)) == separate_sessions
    merged_sessions = [
        old_session,
        (1, hour(-3), hour(3), 4, 40.0),
        (1, hour(5.000001), hour(5.000001), 1, 10.0),
    ]
    assert arrive(ShopSessions, make_purchases_at(1, 5.000001)) == merged_sessions


@pytest.mark.parametrize(
    "job", [DailyBestSellers, ShopSessions, StockAlerts, AvailableStock]
)
def test_late_row_or_small_batch_writes_only_changed_rows(arrive, tmp_path, job):
    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "job" / "table").rglob("*.parquet")
        )

    arrive(
        job,
        [
            make_purchase(i, on=7 * week, shop_id=i)
            for week in range(30)
            for i in range(100)
        ],
    )
    assert count_written_rows() == 3000
    arrive(job, [make_purchase(500, shop_id=500)])
    assert count_written_rows() == 3000 + 1
    arrive(job, [make_purchase(i, shop_id=i) for i in range(40)])
    assert count_written_rows() == 3000 + 1 + 41


def test_compaction_limits_run_count(arrive, spark, tmp_path):
    for _ in range(5):
        result = arrive(AvailableStock, [make_purchase()], [make_stock_level(1, 9)])
    run_dirs = {
        file.rpartition("/")[0]
        for file in AvailableStock(spark, str(tmp_path / "job")).read().inputFiles()
    }
    assert (result, len(run_dirs)) == ([(1, day(0), 9, 5, 4)], 2)


@pytest.mark.parametrize("batches", [1, 2])
def test_rejects_checkpoint_older_than_table(arrive, tmp_path, batches):
    for _ in range(batches):
        arrive(AvailableStock, [make_purchase()])
    (tmp_path / "job" / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="older than the table"):
        arrive(AvailableStock, [make_purchase()])


def test_max_delay_drops_late_rows_for_closed_windows(arrive):
    arrive(
        HourlyAreaRevenue,
        [make_purchase(on=0), make_purchase(on=9), make_purchase(on=10)],
        max_delay="3 days",
    )
    hourly_rows = arrive(
        HourlyAreaRevenue,
        [make_purchase(on=0), make_purchase(on=9)],
        max_delay="3 days",
    )
    assert [units for _, _, units, _ in hourly_rows] == [1, 2, 1]


def test_stock_alerts_require_both_feeds_and_are_upserted(arrive):
    assert arrive(StockAlerts, [make_purchase(1)] * 2, [make_stock_level(2, 0)]) == []
    assert arrive(StockAlerts, [make_purchase(2)], [make_stock_level(1, 1)]) == [
        (day(0), 1, 1, 2, 1),
        (day(0), 2, 0, 1, 1),
    ]
    assert arrive(StockAlerts, [make_purchase(1)], [make_stock_level(1, -4)]) == [
        (day(0), 1, -4, 3, 3),
        (day(0), 2, 0, 1, 1),
    ]


def test_stale_snapshot_does_not_overwrite_newer_snapshot(arrive):
    assert (
        arrive(
            AvailableStock, [make_purchase(1, day_offset) for day_offset in (1, 2, 3)]
        )
        == []
    )
    assert arrive(AvailableStock, stock=[make_stock_level(1, 1, on=2)]) == [
        (1, day(2), 1, 2, -1)
    ]
    assert arrive(
        AvailableStock, [make_purchase(1, on=0)], [make_stock_level(1, 50, on=1)]
    ) == [(1, day(2), 1, 2, -1)]


def test_ingest_appends_each_line_exactly_once(spark, tmp_path):
    ingest = PurchaseIngest(spark, str(tmp_path / "job"))
    # The truncated line is synthetic test data.
    landing_dir = write_delivery(
        tmp_path / "landing",
        0,
        1,
        [make_json_line(1, location={"lon": 40})] * 2 + ["", '{"price":1'],
        1,
    )
    ingest.catch_up(landing_dir)
    uncommit_last_batch(tmp_path / "job")
    write_delivery(tmp_path / "landing", 0, 2, [make_json_line(2, "12,50")], file_id=2)
    write_delivery(tmp_path / "landing", 1, 3, ["0"], file_id=3)
    ingest.catch_up(landing_dir, files_per_batch=1)
    assert sorted(collect_rows(ingest.counts_per_file())) == [
        (1, 2, 1, 20.0),
        (2, 1, 0, None),
        (3, 0, 1, None),
    ]
    assert sorted(collect_rows(ingest.read().select("product_id", "area"))) == [
        (1, "Area4"),
        (1, "Area4"),
        (2, "Area6"),
    ]
    assert sorted(collect_rows(ingest.read_quarantine())) == [
        (day(0), 1, 1, '{"price":1'),
        (day(1), 3, 3, "0"),
    ]


def test_ingest_reads_partitioned_and_unpartitioned_paths(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    mtime = hour(30).timestamp()
    os.utime(
        write_lines(input_dir / "sold.json", [make_json_line(1)] * 2), (mtime, mtime)
    )
    write_lines(
        input_dir / f"feed_date={day(5)}" / "received_at=7" / "sold.json",
        [make_json_line(2)],
    )
    ingest = PurchaseIngest(spark, str(tmp_path / "job"))
    ingest.catch_up(str(input_dir))
    assert sorted(collect_rows(ingest.read().select("product_id", "feed_date"))) == [
        (1, day(1)),
        (1, day(1)),
        (2, day(5)),
    ]
    assert sorted(row[1:] for row in collect_rows(ingest.counts_per_file())) == [
        (1, 0, 10.0),
        (2, 0, 20.0),
    ]
