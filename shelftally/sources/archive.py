"""Read received files as numbered lines, the input format for feed validations and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
)

from shelftally.operators.joins import join_summary
from shelftally.operators.ranking import ascending, with_rank
from shelftally.sinks.scratch import materialize
from shelftally.sources.landing import read_lines


def _read_lines_with_ids(spark: SparkSession, landing: str) -> DataFrame:
    """Read lines with their `file_path` and a `line_id` struct that increases monotonically within each file.

    Large files are read in parallel splits. The IDs depend on those splits, so the lines are
    materialized to keep the IDs stable downstream.
    """
    split_start = col("_metadata.file_block_start").alias("split")
    line_id = struct(split_start, monotonically_increasing_id().alias("row")).alias(
        "line_id"
    )
    return materialize(
        read_lines(spark, landing, landing, keep_blank=True).select(
            "*", "_metadata.file_path", line_id
        )
    )


def read_archive(spark: SparkSession, landing: str) -> DataFrame:
    """Read every line in a landing folder into the schema of a feed table, such as `purchase_feed`.

    Files are numbered from 1 in order of arrival and name, and lines from 1 in order of file and position.
    """
    lines_df = _read_lines_with_ids(spark, landing).drop("file_id")
    files_df = lines_df.groupBy("received_at", "file_path").agg(
        count("*").alias("lines")
    )
    numbered_files_df = with_rank(
        files_df, ascending("received_at", "file_path"), name="file_id"
    )
    joined_df = join_summary(
        lines_df, numbered_files_df, ["received_at", "file_path"], weight="lines"
    ).select(
        col("line_id").alias("position"),
        "file_id",
        "feed_date",
        timestamp_micros("received_at").alias("received_at"),
        "line",
    )
    numbered_lines_df = with_rank(
        joined_df, ascending("file_id", "position"), name="line_id"
    )
    return numbered_lines_df.select(
        "line_id", "file_id", "feed_date", "received_at", "line"
    )
