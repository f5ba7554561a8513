"""The stored `purchases` and `stock` tables and their daily ingestion jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelftally.loads.days import DAYS_PER_UPDATE, iter_batches
from shelftally.sinks import quarantine
from shelftally.sinks.folders import Folder
from shelftally.sources import tables
from shelftally.sources.landing import (
    Delivery,
    get_arrival_times,
    list_latest_deliveries,
    get_delivery_paths,
    read_lines,
)
from shelftally.sources.purchase_files import parse_purchases
from shelftally.sources.stock_files import parse_stock, read_with_headers


class FeedTable(ABC):
    """A table of typed rows partitioned by `feed_date`, with each day loaded from its latest delivery.

    Each partition directory holds the accepted rows alongside a quarantine directory for malformed lines.
    When stored as `<name>.parquet` in a data directory, the table backs all queries on that directory.
    """

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str):
        if any(Folder(spark, path).find("{*.parquet,feed_date=*}")):
            raise FileExistsError(
                f"{path} holds plain Parquet; start a table in a new folder from it"
            )
        self._spark = spark
        self._table = tables.open_versioned_table(spark, path, self.name)

    def start_from(self, df: DataFrame) -> None:
        """Bootstrap a new table from already typed rows. Does nothing if the table exists.

        The input may be in any order. It is rebalanced by day into evenly sized partitions, so that no task
        has to sort a whole split of compressed input in memory, or write a file for every day.
        """
        if not self._table.exists():
            df = quarantine.with_quarantine_status(
                df.withColumn("line", lit(None)), is_faulty=lit(False)
            )
            self._table.replace(df)

    def load(
        self, landing_dir: str, days_per_update: int = DAYS_PER_UPDATE
    ) -> list[Delivery]:
        """Add partitions for new days and overwrite redelivered ones; return the loaded deliveries.

        A delivery is skipped if the table holds the same or a later one for its day. Lines are
        parsed and written without a shuffle, and other partitions are not touched.
        """
        pending = list_latest_deliveries(
            self._spark, landing_dir, newer_than=self._table.progress()
        )
        for batch in iter_batches(pending, days_per_update):
            df = self._routed(get_delivery_paths(batch), landing_dir)
            arrivals = get_arrival_times(batch)
            self._table.replace(
                df, partitions=arrivals.keys(), progress=arrivals, rebalance=False
            )
        return pending

    def read(self) -> DataFrame:
        """Return the accepted rows."""
        return quarantine.accepted(self._table.read())

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined lines of the deliveries currently in the table."""
        return quarantine.quarantined(self._table.read()).select("feed_date", "line")

    @abstractmethod
    def _routed(self, paths: list[str], landing_dir: str) -> DataFrame:
        """Parse the deliveries at `paths` and mark each line as accepted or quarantined."""


class PurchaseTable(FeedTable):
    """One row per unit sold. A line that is not a JSON object is quarantined."""

    name = "purchases"

    def _routed(self, paths: list[str], landing_dir: str) -> DataFrame:
        parsed = parse_purchases(read_lines(self._spark, paths, landing_dir))
        return quarantine.with_quarantine_status(parsed, is_faulty=~col("is_object"))


class StockTable(FeedTable):
    """One row per line of a snapshot. A line with neither a product nor a quantity is quarantined."""

    name = "stock"

    def _routed(self, paths: list[str], landing_dir: str) -> DataFrame:
        parsed = parse_stock(
            read_with_headers(self._spark, paths, landing_dir).filter(~col("is_header"))
        )
        return quarantine.with_quarantine_status(
            parsed, is_faulty=col("product_id").isNull() & col("quantity").isNull()
        )


def load_feeds(
    spark: SparkSession,
    data_dir: str,
    purchase_landing: str,
    stock_landing: str,
    bootstrap_dir: str | None = None,
) -> None:
    """Load new deliveries into both tables in `data_dir`. New tables are seeded from `bootstrap_dir`, if given."""
    feeds = (PurchaseTable, purchase_landing, tables.purchases), (
        StockTable,
        stock_landing,
        tables.stock,
    )
    for table_cls, landing_dir, read_table in feeds:
        table = table_cls(spark, tables.table_path(data_dir, table_cls.name))
        if bootstrap_dir:
            table.start_from(read_table(spark, bootstrap_dir))
        table.load(landing_dir)
