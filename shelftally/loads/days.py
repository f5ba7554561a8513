"""Process a table incrementally in batches of days, so that an interrupted run loses little work."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftally.functions.dates import is_in_dates
from shelftally.sinks.stored_table import VersionedTable

DAYS_PER_UPDATE = 28
# Sentinel for days with no recorded arrival time; it sorts before any delivery.
MIN_ARRIVAL_TIME = -(2**63)

Item = TypeVar("Item")


def feed_dates(df: DataFrame) -> set[str]:
    """Return the distinct `feed_date` values as ISO date strings."""
    days = df.select("feed_date").distinct().select(col("feed_date").cast("string"))
    return {day for (day,) in days.collect()}


def find_stale_days(
    df: DataFrame,
    arrivals: Mapping[str, int] | None,
    processed: Mapping[str, int],
    redo: Iterable[str] = (),
) -> dict[str, int]:
    """Map each day that is unprocessed, redelivered or in `redo` to its arrival time, in date order."""
    redo = set(map(str, redo))
    latest = dict.fromkeys(feed_dates(df) | redo, MIN_ARRIVAL_TIME) | dict(
        arrivals or {}
    )
    return {
        day: latest[day]
        for day in sorted(latest)
        if day in redo or day not in processed or latest[day] > processed[day]
    }


def iter_batches(items: Sequence[Item], batch_size: int) -> Iterator[list[Item]]:
    """Yield the items in order, in batches of at most `batch_size`."""
    return (
        list(items[start : start + batch_size])
        for start in range(0, len(items), batch_size)
    )


def filter_by_days(df: DataFrame, days: Iterable[str]) -> DataFrame:
    """Filter to the given feed dates. The predicate is pushed down to the scan, skipping other days' files."""
    return df.filter(is_in_dates("feed_date", days))


class DatePartitionedTable:
    """A table partitioned by `feed_date`, where each partition depends only on that day's input."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = VersionedTable(spark, path, schema, "feed_date")

    def fill(
        self,
        source: DataFrame,
        compute: Callable[[list[str]], DataFrame],
        redo: Iterable[str] = (),
        days_per_update: int = DAYS_PER_UPDATE,
        arrivals: Mapping[str, int] | None = None,
    ) -> list[str]:
        """Write `compute(days)` for the stale days of `source` (see `find_stale_days`) and return those days."""
        pending = find_stale_days(source, arrivals, self._table.progress(), redo)
        for days in iter_batches(list(pending), days_per_update):
            self._table.replace(
                compute(days),
                partitions=days,
                progress={day: pending[day] for day in days},
            )
        return list(pending)

    def read(self) -> DataFrame:
        """Return the rows of all committed partitions."""
        return self._table.read()
