"""Operators that collapse rows into validity periods and expand ranges into rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, lag, lead, least, lit, sequence

from shelftally.operators.joins import repartition_across_tasks

_DEFAULT_CHUNK_SIZE = 100_000


def collapse_into_periods(
    daily_df: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Collapse one row per key and date into SCD Type 2 periods with a constant, non-null value.

    Missing dates do not end a period. `valid_to` is the start of the next period, or null for the
    latest one; `previous` is the prior period's value. Window size is bounded by the number of dates.
    """
    window = Window.partitionBy(key_col).orderBy(date_col)
    changes = daily_df.withColumn("previous", lag(value_col).over(window)).filter(
        ~col(value_col).eqNullSafe(col("previous"))
    )
    return changes.select(
        key_col,
        col(date_col).alias("valid_from"),
        lead(date_col).over(window).alias("valid_to"),
        value_col,
        "previous",
    )


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    chunk: int = _DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, stored in `output_col`.

    Ranges are split into chunks and repartitioned, so a very long range does not produce an
    oversized array or a skewed task.
    """
    chunks = df.filter(start <= end).withColumn(
        "_start", explode(sequence(start, end, lit(chunk)))
    )
    chunk_values = sequence(col("_start"), least(col("_start") + (chunk - 1), end))
    return (
        repartition_across_tasks(chunks, *chunks.columns)
        .withColumn(output_col, explode(chunk_values))
        .drop("_start")
    )
