"""Collapse daily stock snapshots into periods of unchanged quantity (SCD Type 2)."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelftally.analyses.daily import PRODUCT_DAY, daily_levels
from shelftally.functions.dates import is_in_dates, week_start
from shelftally.loads.days import (
    MIN_ARRIVAL_TIME,
    DAYS_PER_UPDATE,
    feed_dates,
    iter_batches,
    filter_by_days,
    find_stale_days,
)
from shelftally.operators.joins import union_all
from shelftally.operators.sequences import collapse_into_periods
from shelftally.sinks.stored_table import VersionedTable

_LEVELS_SCHEMA = "product_id bigint, feed_date date, quantity bigint, week date"
_PERIODS_SCHEMA = (
    "product_id bigint, valid_from date, valid_to date, quantity bigint, closed_in date"
)
_OPEN_END_DATE = "9999-12-31"


class StockLevelHistory:
    """One row per product and period of unchanged stock level. A day without a level does not end a period.

    Periods are partitioned by the week in which they closed, and a merge recomputes them only from the
    week of its oldest snapshot onwards. The daily levels are also stored: when a late-arriving snapshot
    splits a period, they are needed to find the day on which the previous level was next observed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._levels = VersionedTable(spark, f"{path}/levels", _LEVELS_SCHEMA, "week")
        self._periods = VersionedTable(
            spark, f"{path}/periods", _PERIODS_SCHEMA, "closed_in"
        )

    def add(
        self,
        stock: DataFrame,
        days_per_update: int = DAYS_PER_UPDATE,
        arrivals: Mapping[str, int] | None = None,
    ) -> list[str]:
        """Load new days from `stock`, overwrite those with newer `arrivals`, and return the processed days."""
        self._refold()
        pending = find_stale_days(stock, arrivals, self._levels.progress())
        for days in iter_batches(list(pending), days_per_update):
            self._merge(
                filter_by_days(stock, days),
                {day: pending[day] for day in days},
                replaced=days,
            )
        return list(pending)

    def merge(self, stock: DataFrame) -> None:
        """Merge snapshot rows for new or already loaded days. The merge is idempotent."""
        self._refold()
        processed = self._levels.progress()
        if days := sorted(feed_dates(stock)):
            self._merge(
                stock, {day: processed.get(day, MIN_ARRIVAL_TIME) for day in days}
            )

    def read(self) -> DataFrame:
        """Return the validity periods. `valid_to` is exclusive, and null where `is_current` is true."""
        return (
            self._periods.read()
            .drop("closed_in")
            .withColumn("is_current", col("valid_to").isNull())
        )

    def _merge(
        self,
        stock: DataFrame,
        arrivals: Mapping[str, int],
        replaced: Sequence[str] = (),
    ) -> None:
        weeks = [
            str(day - timedelta(day.weekday()))
            for day in map(date.fromisoformat, arrivals)
        ]
        levels = daily_levels(
            union_all(
                [
                    self._levels.read(weeks).filter(
                        ~is_in_dates("feed_date", replaced)
                    ),
                    stock,
                ]
            )
        )
        last_merge = {
            "number": self._periods.progress().get("number", 0) + 1,
            "since": weeks[0],
        }
        progress = {**arrivals, "last_merge": last_merge}
        self._levels.replace(
            levels.withColumn("week", week_start("feed_date")), weeks, progress
        )
        self._refold()

    def _refold(self) -> None:
        """Recompute the periods if they lag behind the last merge of levels, including after an interrupted run."""
        last_merge = self._levels.progress().get("last_merge", {})
        if last_merge == self._periods.progress():
            return
        start_week = last_merge["since"]
        affected_weeks = [
            week for week in self._periods.partitions() if week >= start_week
        ]
        carryover = self._periods.read(affected_weeks).filter(
            col("valid_from") < lit(start_week).cast("date")
        )
        levels = self._levels.read(
            week for week in self._levels.partitions() if week >= start_week
        )
        snapshots = levels.select(*PRODUCT_DAY, "quantity").union(
            carryover.select("product_id", "valid_from", "quantity")
        )
        periods = collapse_into_periods(
            snapshots, "product_id", "feed_date", "quantity"
        )
        closed_in = coalesce(week_start("valid_to"), lit(_OPEN_END_DATE).cast("date"))
        self._periods.replace(
            periods.withColumn("closed_in", closed_in),
            affected_weeks,
            progress=last_merge,
        )
