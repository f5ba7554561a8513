"""List and read the deliveries in a feed's landing folder.

Each delivery has a subfolder `feed_date=<day>/received_at=<epoch microseconds>`, which the
sender moves into place once it is complete. Files may be stored directly in it or in `file_id=<n>`
folders. Selecting deliveries only requires a listing, so superseded files are never opened.
"""

from collections.abc import Iterable, Mapping, Sequence
from os import PathLike
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    substring_index,
    unix_micros,
    xxhash64,
)

from shelftally.functions.dates import utc_date
from shelftally.functions.text import is_blank
from shelftally.sinks.folders import Folder

Paths = str | PathLike | Sequence[str | PathLike]

# Partition columns derived from folder names, with their types.
FOLDER_COLUMNS = {"feed_date": "date", "received_at": "bigint", "file_id": "bigint"}
# Maximum files per micro-batch, so that little work is lost if a stream stops during a large backlog.
FILES_PER_BATCH = 10_000


class Delivery(NamedTuple):
    """The files that were sent together for one day."""

    feed_date: str
    received_at: int
    path: str

    @property
    def name(self) -> str:
        """The delivery's identifier within its feed, independent of the landing folder's location."""
        return f"{self.feed_date}_{self.received_at}"


def list_deliveries(spark: SparkSession, landing: str) -> list[Delivery]:
    """List all deliveries in a landing folder, sorted by feed date and arrival time."""
    folder = Folder(spark, landing)
    deliveries = []
    for relative_path in folder.find("feed_date=*/received_at=*"):
        feed_date, received_at = (
            part.partition("=")[2] for part in relative_path.split("/")
        )
        deliveries.append(
            Delivery(feed_date, int(received_at), folder.child(relative_path))
        )
    return sorted(deliveries)


def list_latest_deliveries(
    spark: SparkSession, landing: str, newer_than: Mapping[str, int] | None = None
) -> list[Delivery]:
    """List each day's latest delivery, unless it arrived at or before that day's watermark in `newer_than`."""
    watermarks = newer_than or {}
    latest = {
        delivery.feed_date: delivery for delivery in list_deliveries(spark, landing)
    }
    return [
        delivery
        for day, delivery in latest.items()
        if day not in watermarks or delivery.received_at > watermarks[day]
    ]


def get_delivery_paths(deliveries: Iterable[Delivery]) -> list[str]:
    """Return the folder path of each delivery."""
    return [delivery.path for delivery in deliveries]


def get_arrival_times(deliveries: Iterable[Delivery]) -> dict[str, int]:
    """Map each feed date to its arrival time, for use as `newer_than` in `list_latest_deliveries`."""
    return {delivery.feed_date: delivery.received_at for delivery in deliveries}


def as_path_list(paths: Paths) -> list[str]:
    """Normalize one or more folders, files or glob patterns to a list of strings."""
    return (
        [str(paths)]
        if isinstance(paths, (str, PathLike))
        else [str(path) for path in paths]
    )


def read_lines(
    spark: SparkSession,
    paths: Paths,
    landing: str | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """Read text files into a `line` column plus any partition columns, dropping blank lines by default.

    Lines from a `landing` folder have all `FOLDER_COLUMNS`, with nulls for missing partition levels.
    """
    # basePath preserves the partition columns even when only some subfolders are read.
    reader = spark.read.option("basePath", str(landing)) if landing else spark.read
    raw_df = reader.text(as_path_list(paths)).withColumnRenamed("value", "line")
    partition_columns = {
        name: (col(name) if name in raw_df.columns else lit(None)).cast(data_type)
        for name, data_type in FOLDER_COLUMNS.items()
        if landing or name in raw_df.columns
    }
    lines_df = raw_df.withColumns(partition_columns)
    return lines_df if keep_blank else lines_df.filter(~is_blank("line"))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from files that arrive anywhere under a folder, with their `file_path` and `FOLDER_COLUMNS`.

    Those columns are parsed from the path. If a partition level is missing, `feed_date` and `received_at`
    default to the file's modification time in UTC, and `file_id` to a hash of its path.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "recursiveFileLookup", True
    )
    path = col("_metadata.file_path")
    mtime = col("_metadata.file_modification_time")
    defaults = {
        "feed_date": utc_date(mtime),
        "received_at": unix_micros(mtime),
        "file_id": xxhash64(path),
    }
    partition_columns = [
        coalesce(
            _extract_partition_value(path, name).try_cast(data_type), defaults[name]
        ).alias(name)
        for name, data_type in FOLDER_COLUMNS.items()
    ]
    return (
        reader.text(str(folder))
        .select(col("value").alias("line"), *partition_columns, path)
        .filter(~is_blank("line"))
    )


def _extract_partition_value(path: Column, name: str) -> Column:
    return substring_index(substring_index(path, f"/{name}=", -1), "/", 1)
