"""Top-n, ranking and running total operators that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelftally.sinks.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def ascending(*keys: str) -> list[Column]:
    """Return ascending sort expressions for `keys`, with nulls last."""
    return [asc_nulls_last(key) for key in keys]


def highest(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for `measure` descending, then `tie_breakers` ascending, with nulls last."""
    return [desc_nulls_last(measure), *ascending(*tie_breakers)]


def argmin(measure: Column, key: str) -> Column:
    """Aggregate to the key with the lowest measure. Nulls sort last, and ties are broken by ascending key."""
    sort_key = struct(
        measure.isNull(), measure, col(key).isNull(), col(key).alias("key")
    )
    return F.min(sort_key)["key"]


def top_n(
    rows: DataFrame, order_by: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows in the given order, overall or within each `by` group."""
    if by:
        return ranked_top_n(rows, order_by, n, by).drop("rank")
    return rows.orderBy(*order_by).limit(n)


def ranked_top_n(
    rows: DataFrame, order_by: Sequence[Column], n: int, by: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows of each group with a 1-based `rank` column.

    Spark's window group limit reduces each group to `n` rows on the map side, so large groups do not
    cause skew. If `n` exceeds the threshold for that optimisation, fall back to range-partitioned ranking.
    """
    if n > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return with_rank(rows, order_by, by).filter(col("rank") <= n)
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n).withColumn("rank", col("rank").cast("long"))


def with_rank(
    rows: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number, overall or within each group. Scales to groups of any size."""
    return with_running_totals(rows, order_by, by, **{name: lit(1)}).drop(
        f"{name}_total"
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """For each non-null measure, add its running sum as `<name>` and its group total as `<name>_total`.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned evenly
    and summed per partition, with offsets added for groups that span several partitions. The
    partitions are materialized eagerly because their boundaries are sampled and must be identical
    for both downstream reads. The order of rows that tie on `order_by` is nondeterministic.
    """
    # Use the source partition id as the last range key so that many identical rows can still be split.
    repartitioned = rows.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *by, *order_by, "_origin"
    )
    # A struct makes the join null-safe and provides a join key even when `by` is empty.
    group_key = struct(lit(0).alias("_all"), *by)
    staged = materialize(
        repartitioned.drop("_origin").withColumns(
            {"_slice": spark_partition_id(), "_group": group_key}
        )
    )

    # Only a partition's first and last groups can cross its boundaries, leaving at most two rows per partition.
    group_window = Window.partitionBy("_group")
    running_group_window = group_window.orderBy("_slice")
    offsets = (
        staged.groupBy("_group", "_slice")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_group",
            "_slice",
            count("*").over(group_window).alias("_parts"),
            *[
                (F.sum(name).over(running_group_window) - col(name)).alias(
                    f"_{name}_before"
                )
                for name in measures
            ],
            *[
                (F.sum(name).over(group_window) - col(name)).alias(f"_{name}_elsewhere")
                for name in measures
            ],
        )
        .filter(col("_parts") > 1)
    )

    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = []
    for name, measure in measures.items():
        sum_cols.append(
            (F.sum(measure).over(running_window) + zeroifnull(f"_{name}_before")).alias(
                name
            )
        )
        sum_cols.append(
            (
                F.sum(measure).over(total_window) + zeroifnull(f"_{name}_elsewhere")
            ).alias(f"{name}_total")
        )
    return staged.join(broadcast(offsets), ["_group", "_slice"], "left").select(
        *rows.columns, *sum_cols
    )
