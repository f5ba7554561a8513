"""Maintain running units and revenue per product incrementally, without rescanning processed days."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from shelftally.functions import money
from shelftally.loads.days import MIN_ARRIVAL_TIME, feed_dates
from shelftally.operators.joins import union_all
from shelftally.sinks.scratch import materialize
from shelftally.sinks.stored_table import VersionedTable
from shelftally.sources.landing import (
    Delivery,
    get_arrival_times,
    list_latest_deliveries,
    get_delivery_paths,
    read_lines,
)
from shelftally.sources.purchase_files import parse_purchases

_TOTALS_SCHEMA = f"product_id bigint, units bigint, priced_units bigint, takings {money.TOTAL_TYPE}, last_sold date"
_COUNT_COLUMNS = ("units", "priced_units")


class ProductTotals:
    """Totals per product, stored alongside each delivery's contribution to them.

    When a day is redelivered, its previous contribution is retracted and the new one added.
    Contributions are written first and are immutable. The update of the totals then records which of
    them are active, so a failure between the two writes cannot cause double counting.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._totals = VersionedTable(spark, f"{path}/totals", _TOTALS_SCHEMA)
        self._contributions = VersionedTable(
            spark,
            f"{path}/contributions",
            f"{_TOTALS_SCHEMA}, delivery string",
            "delivery",
        )

    def start_from(self, purchases: DataFrame) -> None:
        """Bootstrap a new table from loaded purchases. Does nothing if the table exists."""
        if not self._totals.exists():
            arrivals = dict.fromkeys(feed_dates(purchases), MIN_ARRIVAL_TIME)
            self._store_contributions(
                purchases.withColumn("received_at", lit(MIN_ARRIVAL_TIME))
            )
            self._totals.replace(
                _aggregate_by_product(self._contributed_by(arrivals)), progress=arrivals
            )

    def load(self, landing_dir: str) -> list[Delivery]:
        """Load each day's latest delivery unless already processed; return the loaded deliveries."""
        processed = self._totals.progress()
        pending = list_latest_deliveries(self._spark, landing_dir, newer_than=processed)
        if pending:
            parsed = parse_purchases(
                read_lines(self._spark, get_delivery_paths(pending), landing_dir)
            )
            self._store_contributions(parsed.filter("is_object"))
            arrivals = get_arrival_times(pending)
            self._totals.replace(
                self._updated_totals(processed, arrivals), progress=arrivals
            )
        return pending

    def read(self) -> DataFrame:
        """Return `units`, `revenue` (null if no sale has a price) and the `last_sold` date per product."""
        revenue = when(col("priced_units") > 0, money.rounded("takings"))
        return self._totals.read().select(
            "product_id", "units", revenue.alias("revenue"), "last_sold"
        )

    def _store_contributions(self, purchases: DataFrame) -> None:
        per_product = purchases.groupBy("feed_date", "received_at", "product_id").agg(
            count("*").alias("units"),
            count_if(money.is_finite()).alias("priced_units"),
            money.exact_sum().alias("takings"),
        )
        delivery = concat_ws("_", "feed_date", "received_at")
        self._contributions.replace(
            per_product.withColumns(
                {"last_sold": col("feed_date"), "delivery": delivery}
            )
        )

    def _contributed_by(self, arrivals: Mapping[str, int]) -> DataFrame:
        return self._contributions.read(
            f"{day}_{received_at}" for day, received_at in arrivals.items()
        )

    def _updated_totals(
        self, processed: Mapping[str, int], arrivals: Mapping[str, int]
    ) -> DataFrame:
        last_sold = col("last_sold")
        added = self._contributed_by(arrivals).withColumn("added_on", last_sold)
        replaced = self._contributed_by(
            {day: processed[day] for day in arrivals if day in processed}
        )
        negated_columns = {
            "takings": money.negate("takings"),
            **{name: -col(name) for name in _COUNT_COLUMNS},
        }
        retracted = replaced.withColumns(
            {"taken_back_on": last_sold, **negated_columns}
        )
        # A max cannot be undone by subtraction: recompute if the `last_sold` day was retracted and not re-added.
        needs_recompute = F.max("taken_back_on").eqNullSafe(F.max(last_sold)) & ~F.max(
            "added_on"
        ).eqNullSafe(F.max(last_sold))
        # Very large prices are summed as doubles, so they cannot be subtracted exactly either.
        needs_recompute |= (
            count_if(col("taken_back_on").isNotNull() & (col("takings.vast") != 0)) > 0
        )
        merged = _aggregate_by_product(
            union_all([self._totals.read(), added, retracted]),
            needs_recompute.alias("is_lost"),
        )
        totals = materialize(merged.filter(col("units") > 0))
        stale_ids = totals.filter("is_lost").select(col("product_id").alias("lost_id"))
        if stale_ids.isEmpty():
            return totals
        active = self._contributed_by({**processed, **arrivals})
        recomputed = _aggregate_by_product(
            active.join(
                stale_ids, col("product_id").eqNullSafe(col("lost_id")), "left_semi"
            )
        )
        return union_all([totals.filter(~col("is_lost")), recomputed])


def _aggregate_by_product(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = [
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        money.sum_totals("takings").alias("takings"),
    ]
    return partial_totals.groupBy("product_id").agg(
        *sums, F.max("last_sold").alias("last_sold"), *extra_aggs
    )
