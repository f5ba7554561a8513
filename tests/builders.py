"""Test helpers: row builders with sensible defaults, landing folder setup and fault injection."""

import json
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelftally.sinks.folders import Folder

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
PURCHASES_ARROW_SCHEMA = pa.schema(
    {
        "product_id": pa.int64(),
        "item_type": pa.string(),
        "price": pa.float64(),
        "shop_id": pa.int64(),
        "payment_type": pa.string(),
        "location": pa.struct({"lat": pa.float64(), "lon": pa.float64()}),
        "purchased_at": UTC_TIMESTAMP,
        "feed_date": pa.date32(),
    }
)
STOCK_ARROW_SCHEMA = pa.schema(
    {"product_id": pa.int64(), "quantity": pa.int64(), "feed_date": pa.date32()}
)
FEED_ARROW_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_id": pa.int64(),
        "feed_date": pa.date32(),
        "received_at": UTC_TIMESTAMP,
        "line": "string",
    }
)


def day(offset: int) -> date:
    """Return the date `offset` days after day 0, which is a Monday."""
    return date(2025, 3, 3) + timedelta(offset)


def hour(offset: float) -> datetime:
    """Return the UTC timestamp `offset` hours after the start of day 0."""
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(hours=offset)


def make_purchase(product_id=1, on=0, lat=0.0, lon=0.0, **overrides) -> dict:
    defaults = {
        "item_type": "shoe",
        "price": 10.0,
        "shop_id": 1,
        "payment_type": "card",
    }
    time_fields = {"purchased_at": hour(24 * on + 12), "feed_date": day(on)}
    return {
        "product_id": product_id,
        **defaults,
        "location": {"lat": lat, "lon": lon},
        **time_fields,
        **overrides,
    }


def make_stock_level(product_id, quantity, on=0) -> dict:
    return {"product_id": product_id, "quantity": quantity, "feed_date": day(on)}


def make_purchases_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, PURCHASES_ARROW_SCHEMA))


def make_stock_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, STOCK_ARROW_SCHEMA))


def make_df(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_feed_rows(files: list[tuple[int, float, list[str]]]) -> list[dict]:
    """Build feed archive rows from (day offset, arrival hour, lines) tuples, one tuple per file."""
    rows = [
        {
            "file_id": file_id,
            "feed_date": day(day_offset),
            "received_at": hour(arrival_hour),
            "line": line,
        }
        for file_id, (day_offset, arrival_hour, lines) in enumerate(files, 1)
        for line in lines
    ]
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows, 1)]


def make_feed_df(
    spark: SparkSession, files: list[tuple[int, float, list[str]]]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(make_feed_rows(files), FEED_ARROW_SCHEMA)
    )


def make_json_line(product_id=1, price=10.0, **overrides) -> str:
    return json.dumps(
        {"product_id": product_id, "price": price, "shop_id": 1, **overrides}
    )


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_delivery(
    landing: Path, on: int, received_at: int, lines: list[str], file_id: int = 1
) -> str:
    """Write one file to a landing folder and return the folder's path."""
    write_lines(
        landing
        / f"feed_date={day(on)}/received_at={received_at}/file_id={file_id}/lines.txt",
        lines,
    )
    return str(landing)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_rows(df))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_after_updates(num_updates: int):
    """Allow `num_updates` table updates, then fail the next one between writing its rows and committing."""
    original_publish = Folder.publish_text
    remaining_updates = iter(range(num_updates))

    def publish_or_fail(folder, name, text):
        if next(remaining_updates, None) is None:
            raise Stopped
        original_publish(folder, name, text)

    return mock.patch.object(Folder, "publish_text", publish_or_fail)
