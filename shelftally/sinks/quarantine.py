"""Route valid and invalid lines to separate folders in a single write.

Partitioning the write by `status` means that each line is parsed once, and that the two folders
always reflect the same processed input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

STATUS_COLUMN = "status"
COLUMNS_DDL = f"line string, {STATUS_COLUMN} string"


def with_quarantine_status(lines_df: DataFrame, is_faulty: Column) -> DataFrame:
    """Add the `status` partition column. Only invalid rows keep their raw `line`."""
    status = when(is_faulty, "quarantined").otherwise("accepted")
    return lines_df.withColumns(
        {"line": when(is_faulty, col("line")), STATUS_COLUMN: status}
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows. Partition pruning skips the quarantine folders."""
    return df.filter(col(STATUS_COLUMN) == "accepted").drop("line", STATUS_COLUMN)


def quarantined(df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw `line`."""
    return df.filter(col(STATUS_COLUMN) == "quarantined").drop(STATUS_COLUMN)
