"""Join, union and repartitioning helpers that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructType,
)

from shelftally.sinks.scratch import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.shelftally.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_FIELD_BYTES = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the shuffle partition count, so Spark does not coalesce small but expensive partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table, with a broadcast hint if its measured size is within the threshold.

    Larger tables get a sort-merge join hint, which lets Spark split skewed partitions. Either hint
    also stops Spark from broadcasting the other side based on its size estimate, which is far too
    low after an `explode`.
    """
    lookup = LookupTable(rows)
    return broadcast(lookup.rows) if lookup.is_small else lookup.rows.hint("merge")


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    weight: str,
    where: Column | None = None,
) -> DataFrame:
    """Inner-join detail rows to the summary rows matching `where`, handling skewed join keys.

    `summary` must have at most one row per key, with that key's row count in its `weight` column.
    It is materialized and measured. If the filtered summary fits the broadcast threshold, the detail
    rows are not shuffled. If only `k` keys fit, the hot keys are broadcast: those with more than
    `1/k` of all rows, of which there are at most `k`. The remaining shuffle is then balanced.
    """
    on = list(on)
    where = lit(True) if where is None else where
    row_bytes = _estimate_row_bytes(summary)
    threshold = _get_broadcast_threshold(summary)
    summary, metrics = materialize_with_metrics(
        summary,
        wanted_bytes=F.sum(when(where, row_bytes)),
        widest=F.max(row_bytes),
        all_rows=F.sum(weight),
    )
    filtered = summary.filter(where)
    if (metrics["wanted_bytes"] or 0) <= threshold:
        return rows.join(broadcast(filtered), on)

    is_hot = col(weight) / metrics["all_rows"] * (threshold // metrics["widest"]) > 1
    cold_rows = rows.join(broadcast(summary.filter(is_hot).select(on)), on, "left_anti")
    return rows.join(broadcast(filtered.filter(is_hot)), on).unionByName(
        cold_rows.join(filtered.hint("merge"), on)
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join to a lookup table with unique keys, counting rows per key so `join_summary` can handle skew."""
    summary = (
        rows.groupBy(*on)
        .agg(count("*").alias("_uses"))
        .join(lookup.hint("merge"), list(on))
    )
    return join_summary(rows, summary, on, weight="_uses").drop("_uses")


def find_hot_keys(keys: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return a single column's values with more than `rows_per_salt` rows, and their salt counts for `join_salted`."""
    salt_counts = (
        keys.toDF("_key")
        .groupBy("_key")
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
    )
    return materialize_lookup(salt_counts.filter(col("_salts") > 1))


def join_salted(
    rows: DataFrame,
    others: DataFrame,
    on: Sequence[str],
    hot: DataFrame,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join, parallelizing even small but expensive inputs that Spark would not split.

    Rows whose first join key is in `hot` (see `find_hot_keys`) are salted by the hash of `salt_by`,
    and the matching rows in `others` are replicated for each salt.
    """

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot, col(on[0]) == col("_key"), "left").fillna(
            1, ["_salts"]
        )
        return repartition_across_tasks(
            with_salt_counts.select(*df.columns, salt.alias("_salt")), *on, "_salt"
        )

    salted = add_salt(rows, pmod(xxhash64(salt_by), col("_salts")))
    replicated = add_salt(others, explode(sequence(lit(0), col("_salts") - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


class LookupTable:
    """A materialized lookup table whose first column is a unique join key."""

    def __init__(self, rows: DataFrame):
        self.rows, metrics = materialize_with_metrics(
            rows, bytes=F.sum(_estimate_row_bytes(rows))
        )
        self._limit = _get_broadcast_threshold(rows)
        self.is_small = (metrics["bytes"] or 0) <= self._limit

    def extend(self, rows: DataFrame, key: str, *output_cols: str) -> DataFrame:
        """Left-join the table's value columns to `rows` on `key`, as `output_cols`. Unmatched rows get nulls.

        The table is broadcast if its measured size is within the threshold. Otherwise `rows` is
        counted by key and the hot keys are salted.
        """
        lookup = self.rows.toDF(key, *output_cols)
        if self.is_small:
            return rows.join(broadcast(lookup), key, "left")
        hot = find_hot_keys(
            rows.select(key),
            rows_per_salt=self._limit // (_FIELD_BYTES * len(rows.columns)) + 1,
        )
        return join_salted(rows, lookup, [key], hot, struct(*rows.columns), "left")


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without moving a group to one task.

    Null keys form their own group. Without `group_cols`, the aggregates are a single row, attached
    as a scalar subquery. Grouping by a single date column yields few rows, so they are always
    broadcast. For any other grouping, the aggregates are measured first to choose a join strategy.
    """
    agg_struct = struct(*[expr.alias(name) for name, expr in aggregates.items()]).alias(
        "_figures"
    )
    if not group_cols:
        return rows.withColumn("_figures", rows.agg(agg_struct).scalar()).select(
            *rows.columns, "_figures.*"
        )
    keyed = rows.withColumn("_group", struct(*group_cols))
    groups = keyed.groupBy("_group").agg(agg_struct, count("*").alias("_rows"))
    if [rows.schema[name].dataType for name in group_cols] == [DateType()]:
        joined = keyed.join(broadcast(groups), "_group")
    else:
        joined = join_summary(keyed, groups, ["_group"], weight="_rows")
    return joined.select(*rows.columns, "_figures.*")


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size, which the compressed file size does not reflect."""

    def estimate_bytes(value: Column, data_type: DataType) -> Column | int:
        if isinstance(data_type, StructType):
            return _FIELD_BYTES + sum(
                estimate_bytes(value[field.name], field.dataType) for field in data_type
            )
        if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
            return _FIELD_BYTES + zeroifnull(octet_length(value.cast("string")))
        return _FIELD_BYTES

    return lit(
        estimate_bytes(struct(*[f"`{name}`" for name in rows.columns]), rows.schema)
    )
