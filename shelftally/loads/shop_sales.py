"""Summarise sales by sale date, shop and item type, assigning late-arriving rows to their actual sale date."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, str_to_map, when

from shelftally.functions import money
from shelftally.functions.dates import is_in_dates, utc_date, week_start
from shelftally.loads.days import (
    DAYS_PER_UPDATE,
    iter_batches,
    filter_by_days,
    find_stale_days,
)
from shelftally.operators.joins import union_all
from shelftally.sinks.stored_table import VersionedTable
from shelftally.sources.landing import (
    Delivery,
    get_arrival_times,
    list_latest_deliveries,
    get_delivery_paths,
    read_lines,
)
from shelftally.sources.purchase_files import parse_purchases

_KEY_COLUMNS = ("sale_date", "shop_id", "item_type")
_SALES_SCHEMA = f"sale_date date, shop_id bigint, item_type string, units bigint, takings {money.TOTAL_TYPE}, week date"


class DailyShopSales:
    """Units and exact revenue, partitioned by sale week and stored alongside each delivery's contribution.

    The sale date is the UTC date of `purchased_at`, falling back to the feed date when it is missing.
    Contributions are written first and are immutable. An update then re-aggregates only the weeks
    affected by a new or replaced delivery and records which deliveries are active, so a failure between
    the two writes cannot cause double counting.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._summary = VersionedTable(spark, f"{path}/summary", _SALES_SCHEMA, "week")
        self._contributions = VersionedTable(
            spark,
            f"{path}/contributions",
            f"{_SALES_SCHEMA}, delivery string",
            "delivery",
        )

    def add(
        self,
        purchases: DataFrame,
        days_per_update: int = DAYS_PER_UPDATE,
        arrivals: Mapping[str, int] | None = None,
    ) -> list[str]:
        """Aggregate the feed dates that are new or have newer `arrivals`, and return them. Each must be complete."""
        pending = find_stale_days(purchases, arrivals, self._in_force())
        for days in iter_batches(list(pending), days_per_update):
            self._update(
                filter_by_days(purchases, days), {day: pending[day] for day in days}
            )
        return list(pending)

    def start_from(self, purchases: DataFrame) -> None:
        """Bootstrap from loaded purchases, treated as older than any delivery for the same day."""
        self.add(purchases)

    def load(self, landing_dir: str) -> list[Delivery]:
        """Load each day's latest delivery in one update, unless already processed; return the loaded deliveries."""
        pending = list_latest_deliveries(
            self._spark, landing_dir, newer_than=self._in_force()
        )
        if pending:
            parsed = parse_purchases(
                read_lines(self._spark, get_delivery_paths(pending), landing_dir)
            )
            self._update(
                parsed.filter("is_object"), get_arrival_times(pending), is_load=True
            )
        return pending

    def read(self) -> DataFrame:
        """Return units and revenue per sale date, shop and item type."""
        return _with_revenue(self._summary.read())

    def restatements(self) -> DataFrame:
        """Return the rows changed by the last `load`, with old and new values and a `change_type`."""
        last_load = self._summary.progress().get(
            "last_load", {"old": {}, "new": {}, "weeks": []}
        )
        versions = [
            _with_revenue(self._added_up(last_load[version], last_load["weeks"])).toDF(
                *_KEY_COLUMNS, f"{version}_units", f"{version}_revenue"
            )
            for version in ("old", "new")
        ]
        metrics = [
            F.max(name).alias(name)
            for df in versions
            for name in df.columns[len(_KEY_COLUMNS) :]
        ]
        change_type = (
            when(col("old_units").isNull(), "added")
            .when(col("new_units").isNull(), "removed")
            .when(
                expr(
                    "old_units != new_units OR old_revenue IS DISTINCT FROM new_revenue"
                ),
                "changed",
            )
        )
        paired = union_all(versions).groupBy(*_KEY_COLUMNS).agg(*metrics)
        changes = paired.select(
            *_KEY_COLUMNS,
            change_type.alias("change_type"),
            *paired.columns[len(_KEY_COLUMNS) :],
        )
        return changes.filter(col("change_type").isNotNull()).fillna(
            0, ["old_units", "new_units"]
        )

    def _in_force(self) -> dict[str, int]:
        return self._summary.progress().get("in_force", {})

    def _update(
        self, purchases: DataFrame, arrivals: dict[str, int], is_load: bool = False
    ) -> None:
        sale_date = coalesce(utc_date("purchased_at"), "feed_date")
        grouped_sales = purchases.withColumn("sale_date", sale_date).groupBy(
            "feed_date", *_KEY_COLUMNS
        )
        delivery_by_day = str_to_map(
            lit(",".join(map("{}:{}".format, arrivals, _delivery_names(arrivals))))
        )
        self._contributions.replace(
            grouped_sales.agg(
                count("*").alias("units"), money.exact_sum().alias("takings")
            ).withColumns(
                {
                    "week": week_start("sale_date"),
                    "delivery": delivery_by_day[col("feed_date").cast("string")],
                }
            )
        )

        old_active = self._in_force()
        new_active = old_active | arrivals
        replaced = {day: old_active[day] for day in arrivals if day in old_active}
        changed = self._contributions.read(
            [*_delivery_names(arrivals), *_delivery_names(replaced)]
        )
        weeks = self._summary.partitions_of(changed)
        load_metadata = (
            {"last_load": {"old": old_active, "new": new_active, "weeks": weeks}}
            if is_load
            else {}
        )
        self._summary.replace(
            self._added_up(new_active, weeks),
            weeks,
            progress={"in_force": new_active, **load_metadata},
        )

    def _added_up(self, arrivals: Mapping[str, int], weeks: Iterable[str]) -> DataFrame:
        """Aggregate the given deliveries' contributions for `weeks`. Parquet statistics prune other weeks' files."""
        contributions = self._contributions.read(_delivery_names(arrivals)).filter(
            is_in_dates("week", weeks)
        )
        sums = F.sum("units").alias("units"), money.sum_totals("takings").alias(
            "takings"
        )
        return contributions.groupBy(*_KEY_COLUMNS, "week").agg(*sums)


def _delivery_names(arrivals: Mapping[str, int]) -> list[str]:
    return [f"{day}_{received_at}" for day, received_at in arrivals.items()]


def _with_revenue(summary: DataFrame) -> DataFrame:
    return summary.select(
        *_KEY_COLUMNS, "units", money.rounded("takings").alias("revenue")
    )
