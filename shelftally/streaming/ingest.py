"""Streaming ingestion of purchase files into a typed, append-only table."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from shelftally.analyses.areas import with_area
from shelftally.functions import money
from shelftally.sinks import quarantine
from shelftally.sources.landing import FILES_PER_BATCH, stream_lines
from shelftally.sources.purchase_files import parse_purchases
from shelftally.sources.tables import PURCHASES_SCHEMA

_SCHEMA = f"{PURCHASES_SCHEMA}, received_at bigint, file_id bigint, file_path string, area string, {quarantine.COLUMNS_DDL}"


class PurchaseIngest:
    """Appends each line of each file exactly once, including redeliveries of a feed date.

    JSON objects go to `lines/status=accepted` as typed rows with their area and file metadata. Other
    lines go to `lines/status=quarantined` as raw text. Spark's file sink log tracks committed files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(
        self, landing: str, files_per_batch: int = FILES_PER_BATCH, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume ingestion from a landing folder (or any directory) with the given `trigger` options."""
        parsed_df = with_area(
            parse_purchases(stream_lines(self._spark, landing, files_per_batch))
        )
        output_df = quarantine.with_quarantine_status(
            parsed_df, is_faulty=~col("is_object")
        ).drop("is_object", "has_mismatch")
        writer = output_df.writeStream.format("parquet").partitionBy(
            quarantine.STATUS_COLUMN
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint").start(
            f"{self._folder}/lines"
        )

    def catch_up(self, landing: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Ingest all available files, then stop."""
        self.start(landing, files_per_batch, availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Read the accepted purchases."""
        return quarantine.accepted(self._lines())

    def read_quarantine(self) -> DataFrame:
        """Read the lines quarantined for not being JSON objects."""
        return quarantine.quarantined(self._lines()).select(
            "feed_date", "received_at", "file_id", "line"
        )

    def counts_per_file(self) -> DataFrame:
        """Return `stored_rows`, `quarantined_lines` and `revenue` per file, for reconciliation with the sender."""
        per_file = self._lines().groupBy("file_id")
        return per_file.agg(
            count_if(col("line").isNull()).alias("stored_rows"),
            count("line").alias("quarantined_lines"),
            money.revenue().alias("revenue"),
        )

    def _lines(self) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(f"{self._folder}/lines")
