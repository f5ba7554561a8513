"""Readers for the Parquet tables in a data directory, each stored as `<name>.parquet`.

`purchases` and `stock` hold the loaded daily data. `purchase_feed` and `stock_feed` archive the raw
files, one row per line. Explicit schemas avoid a schema inference job on every read. A table is either
plain Parquet or a versioned table managed by a load job, in which case only current, accepted rows are read.
"""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftally.sinks import quarantine
from shelftally.sinks.folders import Folder
from shelftally.sinks.stored_table import VersionedTable, is_versioned_table
from shelftally.sources.landing import FILES_PER_BATCH

PURCHASES_SCHEMA = (
    "product_id bigint, item_type string, price double, shop_id bigint, payment_type string, "
    "location struct<lat: double, lon: double>, purchased_at timestamp, feed_date date"
)
STOCK_SCHEMA = "product_id bigint, quantity bigint, feed_date date"
FEED_SCHEMA = (
    "line_id bigint, file_id bigint, feed_date date, received_at timestamp, line string"
)

_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "stock": STOCK_SCHEMA,
    "purchase_feed": FEED_SCHEMA,
    "stock_feed": FEED_SCHEMA,
}


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchases table, with one row per unit sold."""
    return _read(spark, data_dir, "purchases")


def stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stock table: units on hand per product at the start of each day."""
    return _read(spark, data_dir, "stock")


def read_purchases_and_stock(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the purchases and stock tables."""
    return purchases(spark, data_dir), stock(spark, data_dir)


def purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the received purchase files."""
    return _read(spark, data_dir, "purchase_feed")


def stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the received stock files."""
    return _read(spark, data_dir, "stock_feed")


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a plain Parquet table as a file stream, starting with its existing files."""
    if is_versioned_table(spark, table_path(data_dir, table_name)):
        raise ValueError(
            f"{table_name} is kept by a load, which replaces rows; a stream needs a table that only grows"
        )
    reader = spark.readStream.schema(_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    folder = Folder(spark, data_dir)
    entry = f"{table_name}.parquet"
    # Spark's file source needs a directory or glob, so use a glob for a single-file table.
    return reader.parquet(
        folder.child(f"{{{entry}}}" if folder.has_file(entry) else entry)
    )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def open_versioned_table(
    spark: SparkSession, path: str, table_name: str
) -> VersionedTable:
    """Open the versioned `purchases` or `stock` table, partitioned by feed date and quarantine status."""
    return VersionedTable(
        spark,
        path,
        f"{_SCHEMAS[table_name]}, {quarantine.COLUMNS_DDL}",
        "feed_date",
        [quarantine.STATUS_COLUMN],
    )


def get_latest_arrivals(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, int]:
    """Return the latest arrival time per feed date across the given tables, as recorded by load jobs."""
    arrivals = (
        open_versioned_table(spark, table_path(data_dir, name), name).progress().items()
        for name in table_names
    )
    return dict(sorted(chain.from_iterable(arrivals)))


def flatten_location(df: DataFrame) -> DataFrame:
    """Replace the `location` struct with `lat` and `lon` columns, for consumers that need a flat schema."""
    return df.select(
        [
            col("location.*" if name == "location" else f"`{name}`")
            for name in df.columns
        ]
    )


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = table_path(data_dir, table_name)
    if is_versioned_table(spark, path):
        return quarantine.accepted(open_versioned_table(spark, path, table_name).read())
    return spark.read.schema(_SCHEMAS[table_name]).parquet(path)
