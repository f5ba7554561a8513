"""Date-based train/test splits."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


class Period(NamedTuple):
    """An inclusive range of feed dates."""

    first: date
    last: date

    def holds_row(self) -> Column:
        """Return whether a row's `feed_date` is within the period."""
        return col("feed_date").between(self.first, self.last)

    def follows_row(self) -> Column:
        """Return whether a row's `feed_date` is before the period."""
        return col("feed_date") < self.first


def get_trailing_period(purchases: DataFrame, days: int = 7) -> Period:
    """Return the `days` calendar days ending on the latest feed date, or on 1970-01-01 if there is none."""
    (latest_date,) = purchases.agg(F.max("feed_date")).first()
    latest_date = latest_date or date(1970, 1, 1)
    return Period(latest_date - timedelta(days - 1), latest_date)
