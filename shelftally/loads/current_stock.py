"""Maintain the current quantity of each product from stock deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from shelftally.analyses.daily import counted_stock
from shelftally.sinks.stored_table import VersionedTable
from shelftally.sources.landing import Delivery, list_deliveries, get_delivery_paths
from shelftally.sources.stock_files import read_stock

_SCHEMA = "product_id bigint, quantity bigint, feed_date date, received_at bigint, known_at_start boolean"


class CurrentStock:
    """The latest stock count per product, chosen by latest day, then latest delivery, then lowest quantity.

    The result depends only on that ordering, so late, duplicate and out-of-order deliveries are safe.
    A product missing from newer snapshots keeps its last count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = VersionedTable(spark, path, _SCHEMA)

    def start_from(self, stock: DataFrame) -> None:
        """Bootstrap a new table from loaded snapshots, treated as older than any delivery for the same day."""
        if not self._table.exists():
            origin_columns = {
                "received_at": lit(None).cast("long"),
                "known_at_start": lit(True),
            }
            self._table.replace(_get_latest_counts(stock.withColumns(origin_columns)))

    def load(self, landing_dir: str) -> list[Delivery]:
        """Upsert counts from new deliveries and return those deliveries. Malformed lines are ignored."""
        processed = self._table.progress()
        pending = [
            delivery
            for delivery in list_deliveries(self._spark, landing_dir)
            if delivery.name not in processed
        ]
        if pending:
            incoming = read_stock(
                self._spark,
                get_delivery_paths(pending),
                strict=False,
                landing=landing_dir,
            )
            existing = self._table.read()
            candidates = existing.union(
                incoming.withColumn("known_at_start", lit(False)).select(
                    existing.columns
                )
            )
            self._table.replace(
                _get_latest_counts(candidates),
                progress={delivery.name: True for delivery in pending},
            )
        return pending

    def read(self) -> DataFrame:
        """Return one row per product, with an `origin` of `new`, `updated` or `kept` relative to the bootstrap."""
        origin = (
            when(~col("known_at_start"), "new")
            .when(col("received_at").isNull(), "kept")
            .otherwise("updated")
        )
        return self._table.read().select(
            "product_id", "quantity", "feed_date", origin.alias("origin")
        )


def _get_latest_counts(candidates: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the sort order of quantities and, unlike negation, cannot overflow.
    sort_key = struct(
        "feed_date",
        "received_at",
        bitwise_not("quantity").alias("scarcity"),
        "quantity",
    )
    return (
        counted_stock(candidates)
        .groupBy("product_id")
        .agg(
            F.max(sort_key).alias("winner"),
            F.max("known_at_start").alias("known_at_start"),
        )
        .select("product_id", "winner.*", "known_at_start")
    )
