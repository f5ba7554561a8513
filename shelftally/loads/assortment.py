"""Persisted daily sketches of active products and shops, which can be merged to cover any period."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses.sketches import assortment_sketches, weekly_assortment
from shelftally.loads.days import DAYS_PER_UPDATE, DatePartitionedTable, filter_by_days

_SCHEMA = "area string, feed_date date, units bigint, products binary, shops binary"


class AssortmentSummaries:
    """Persisted output of `assortment_sketches`: a few kilobytes per area and day, regardless of sales volume."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(spark, path, _SCHEMA)

    def add(
        self,
        purchases: DataFrame,
        redo: Iterable[str] = (),
        days_per_update: int = DAYS_PER_UPDATE,
        arrivals: Mapping[str, int] | None = None,
    ) -> list[str]:
        """Build sketches for days that are missing, have newer `arrivals` or are in `redo`; return those days."""

        def compute(days: list[str]) -> DataFrame:
            return assortment_sketches(filter_by_days(purchases, days))

        return self._table.fill(purchases, compute, redo, days_per_update, arrivals)

    def read(self) -> DataFrame:
        """Return estimates per area and week, and per area over all days, using only the sketches."""
        return weekly_assortment(self._table.read())
