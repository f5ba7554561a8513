"""Data quality checks for the feeds: previews, profiling, and missing, late or duplicate deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    isnan,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, StructType

from shelftally.functions.dates import MICROS_PER_HOUR, utc_date, utc_midnight
from shelftally.operators.joins import union_all
from shelftally.operators.ranking import ascending, top_n


def leaf_columns(schema: StructType) -> list[str]:
    """Return the dotted paths of all non-struct columns, in schema order."""
    paths = []
    for field in schema:
        name = (
            field.name
            if field.name.isidentifier()
            else "`" + field.name.replace("`", "``") + "`"
        )
        is_struct = isinstance(field.dataType, StructType)
        paths += (
            [f"{name}.{path}" for path in leaf_columns(field.dataType)]
            if is_struct
            else [name]
        )
    return paths


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows by `order_by`, breaking ties on all other columns for a deterministic result."""
    return top_n(
        df, ascending(*dict.fromkeys([*order_by, *leaf_columns(df.schema)])), n
    )


def quality_profile(df: DataFrame, by: str = "feed_date") -> DataFrame:
    """Count rows, missing values (null or NaN) and distinct non-missing values per day and leaf column.

    A sudden change in these metrics is an early sign of a data quality problem. Columns are aggregated
    separately: a columnar table is still read only once, and the narrow grouping keys halve the work.
    """
    profiles = []
    for path in leaf_columns(df.drop(by).schema):
        value_counts = df.groupBy(by, col(path).alias("value")).agg(
            count("*").alias("copies")
        )
        is_missing = col("value").isNull()
        if value_counts.schema["value"].dataType in (DoubleType(), FloatType()):
            is_missing |= isnan("value")
        profiles.append(
            value_counts.groupBy(by).agg(
                lit(path).alias("column_name"),
                F.sum("copies").alias("row_count"),
                F.sum(when(is_missing, col("copies")).otherwise(0)).alias(
                    "missing_count"
                ),
                count_if(~is_missing).alias("distinct_count"),
            )
        )
    return union_all(profiles)


def delivery_audit(
    loaded: DataFrame, feed: DataFrame, feed_name: str, grace_hours: int = 48
) -> DataFrame:
    """Report a feed's delivery `status` for each calendar day, based on its loaded table and raw lines.

    A day is `missing`, `loaded` (no new delivery), `resent` (delivered more than once, or after being
    loaded), `late` (delivered more than `grace_hours` after the day's start in UTC) or `on_time`.
    """
    loaded_counts = loaded.groupBy("feed_date").agg(count("*").alias("rows"))
    deliveries = feed.groupBy("feed_date", "received_at").agg(count("*").alias("lines"))
    daily_stats = (
        union_all([loaded_counts, deliveries])
        .groupBy("feed_date")
        .agg(
            struct(
                F.sum("rows").alias("loaded_rows"),
                count("received_at").alias("deliveries"),
                max_by("lines", "received_at").alias("latest_lines"),
                F.max("received_at").alias("received_at"),
            ).alias("facts")
        )
    )
    # The map holds one entry per day and avoids a second scan to find the date range.
    gap_filled = (
        daily_stats.agg(
            sequence(F.min("feed_date"), F.max("feed_date")).alias("calendar"),
            map_from_entries(collect_list(struct("feed_date", "facts"))).alias("facts"),
        )
        .withColumn("feed_date", explode("calendar"))
        .select("feed_date", col("facts")[col("feed_date")].alias("facts"))
    )
    counts = {
        metric: zeroifnull(f"facts.{metric}")
        for metric in ("loaded_rows", "deliveries", "latest_lines")
    }
    was_loaded = counts["loaded_rows"] > 0
    delay_micros = unix_micros("facts.received_at") - unix_micros(
        utc_midnight("feed_date")
    )
    status = (
        when(counts["deliveries"] == 0, when(was_loaded, "loaded").otherwise("missing"))
        .when(was_loaded | (counts["deliveries"] > 1), "resent")
        .when(delay_micros > grace_hours * MICROS_PER_HOUR, "late")
        .otherwise("on_time")
    )
    audited = gap_filled.withColumns(
        {"feed": lit(feed_name), **counts, "status": status}
    )
    return audited.select("feed", "feed_date", *counts, "status")


def resend_differences(feed: DataFrame) -> DataFrame:
    """Return the lines whose counts differ between the first and latest delivery of each resent day.

    Lines are compared as text regardless of position, so reordering alone produces no differences.
    """
    resent_days = (
        feed.groupBy("feed_date")
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("latest"))
        .filter(col("first") < col("latest"))
    )
    in_first = col("received_at") == col("first")
    in_latest = col("received_at") == col("latest")
    # Safe to broadcast: at most one row per day.
    return (
        feed.join(broadcast(resent_days), "feed_date")
        .filter(in_first | in_latest)
        .groupBy("feed_date", "line")
        .agg(
            count_if(in_first).alias("first_count"),
            count_if(in_latest).alias("latest_count"),
        )
        .filter(col("first_count") != col("latest_count"))
    )


def late_purchase_audit(purchases: DataFrame) -> DataFrame:
    """Count the units per shop that arrived in the feed after their sale date, before it, or with no timestamp.

    Late units suggest a point-of-sale terminal that is often offline; early units suggest clock skew.
    """
    delay_days = datediff("feed_date", utc_date("purchased_at"))
    return purchases.groupBy("shop_id").agg(
        count("*").alias("units"),
        count_if(delay_days > 0).alias("late_units"),
        count_if(delay_days < 0).alias("early_units"),
        count_if(col("purchased_at").isNull()).alias("untimed_units"),
        F.max(delay_days).cast("long").alias("max_delay_days"),
    )
