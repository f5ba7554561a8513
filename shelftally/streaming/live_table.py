"""Base classes for streaming jobs: checkpointing, versioned storage and exactly-once updates."""

import json
from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelftally.sinks.folders import Folder
from shelftally.sinks.stored_table import VersionedTable


class LiveTable(ABC):
    """A table maintained incrementally by a stream, at a cost that scales with batch size.

    Each micro-batch is aggregated into changes, which are appended to their `period` as a new run.
    As in an LSM tree, a new run is compacted with earlier runs that are not much larger, so a period
    has few runs and write amplification is logarithmic. The query ID and batch ID are committed with
    the rows, which makes batch replays after a restart idempotent. State that grows with the number
    of products or shops is stored in the table, where old periods add no processing cost, rather
    than in the executors' state store, where it could never be evicted.

    `folder` holds the table and the stream's checkpoint, and must be accessible to all executors.
    """

    inputs: ClassVar[tuple[str, ...]] = ("purchases",)
    schema: ClassVar[str]
    # SQL expression that assigns each row to a logical partition of the table.
    period: ClassVar[str] = "'all'"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query over the streams listed in `inputs`, with the given `trigger` options."""
        writer = (
            self._follow(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint").start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self._present(self._combine(self._table(self._spark).read()))

    @abstractmethod
    def _follow(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch from `_follow` into rows matching `schema`."""
        return self._combine(batch_df)

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates from multiple batches. The result must not depend on row order."""

    def _present(self, df: DataFrame) -> DataFrame:
        """Compute the final result from the merged rows of entire periods."""
        return df

    def _table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(
            spark, f"{self._folder}/table", f"{self.schema}, run string", "run"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_df.sparkSession)
        query_id = json.loads(
            Folder(batch_df.sparkSession, self._folder).read_text("checkpoint/metadata")
        )["id"]
        last_progress = {"stream": query_id, "batch": -1, "runs": {}} | table.progress()
        if query_id != last_progress["stream"] or batch_id < last_progress["batch"]:
            raise RuntimeError(
                f"the checkpoint in {self._folder} is a new one, or older than the table beside it"
            )
        changes_df = self._summarise(batch_df).persist()
        try:
            # Run this action for replayed batches too: Spark only commits its state when a batch is consumed.
            period_counts = dict(
                changes_df.groupBy(expr(f"string({self.period})")).count().collect()
            )
            if period_counts and batch_id > last_progress["batch"]:
                runs = last_progress["runs"]
                runs_to_compact = [
                    name
                    for period, size in period_counts.items()
                    for name in _register_run(runs, period, size, batch_id)
                ]
                output_df = (
                    self._combine(
                        table.read(runs_to_compact).drop("run").unionByName(changes_df)
                    )
                    if runs_to_compact
                    else changes_df
                )
                progress = {
                    "stream": query_id,
                    "batch": batch_id,
                    "runs": runs,
                    "affected": sorted(period_counts),
                }
                run_name = expr(f"concat({self.period}, '_{batch_id}')")
                table.replace(
                    output_df.withColumn("run", run_name), runs_to_compact, progress
                )
        finally:
            changes_df.unpersist()


class LiveReport(LiveTable):
    """A `LiveTable` that also materialises its result, which is much smaller than the underlying table.

    `period` must be a result column. Each batch recomputes the results for the periods it affects.
    """

    report_schema: ClassVar[str]

    def read(self) -> DataFrame:
        """Read the materialised result as of the last committed batch."""
        return self._report(self._spark).read()

    def _report(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(
            spark, f"{self._folder}/report", self.report_schema, self.period
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._apply(batch_df, batch_id)
        table = self._table(batch_df.sparkSession)
        report = self._report(batch_df.sparkSession)
        progress = table.progress()
        if progress.get("batch") != report.progress().get("batch"):
            affected_df = table.read(
                name
                for period in progress["affected"]
                for name, _ in progress["runs"][period]
            )
            report.replace(
                self._present(self._combine(affected_df)),
                progress["affected"],
                progress={"batch": progress["batch"]},
            )


def _register_run(
    runs: dict[str, list], period: str, size: int, batch_id: int
) -> list[str]:
    """Add a run of `size` rows to its period's (name, size) list and return the runs to compact into it."""
    period_runs = runs.setdefault(period, [])
    runs_to_compact = []
    while period_runs and period_runs[-1][1] < 2 * size:
        name, previous_size = period_runs.pop()
        runs_to_compact.append(name)
        size += previous_size
    period_runs.append((f"{period}_{batch_id}", size))
    return runs_to_compact
