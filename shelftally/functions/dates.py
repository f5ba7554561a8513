"""Date expressions that are independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def is_in_dates(date_col: str, iso_dates: Iterable[str]) -> Column:
    """Check whether a date is one of the given ISO dates."""
    return col(date_col).isin([lit(iso_date).cast("date") for iso_date in iso_dates])
