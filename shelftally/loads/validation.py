"""Validate feed lines and quarantine invalid ones, so they are retained but excluded from results.

The input is a feed's archive: `line_id`, `file_id`, `feed_date`, `received_at` and `line`. Blank
lines are skipped, and an invalid line gets the `reason` of the first check it fails.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    schema_of_variant,
    size,
    when,
)

from shelftally.functions import geo
from shelftally.functions.text import is_blank
from shelftally.operators.joins import join_summary
from shelftally.sinks import quarantine
from shelftally.sinks.scratch import materialize
from shelftally.sources.purchase_files import PURCHASE_FIELDS, parse_purchases
from shelftally.sources.stock_files import (
    EXPECTED_HEADER,
    STOCK_COLUMNS,
    parse_stock,
    split_with_headers,
)

_LINEAGE_COLUMNS = ("line_id", "file_id", "feed_date")
_NON_STRING_JSON_PATTERN = r"^(true|false|[-0-9{\[])"


class ValidatedFeed(NamedTuple):
    """The outputs of `write_validated_feed`, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame
    counts_per_file: DataFrame


def check_purchase_lines(feed: DataFrame) -> DataFrame:
    """Parse purchase lines into typed fields and add a rejection `reason`, null for valid lines.

    The reasons are `broken_json` (not an object), `wrong_type` (a field's JSON type does not match
    the schema), `missing_field` (no product, price or shop) and `bad_longitude` (out of range).
    Extra fields, a missing location and an unparseable time are allowed.
    """
    wrong_type = (
        col("has_mismatch")
        | _is_non_string_json("item_type")
        | _is_non_string_json("payment_type")
    )
    reason = (
        when(~col("is_object"), "broken_json")
        .when(wrong_type, "wrong_type")
        .when(
            col("product_id").isNull()
            | col("price").isNull()
            | col("shop_id").isNull(),
            "missing_field",
        )
        .when(~geo.is_valid_longitude(), "bad_longitude")
    )
    lines = parse_purchases(feed.filter(~is_blank("line")))
    return lines.select(*feed.columns, *PURCHASE_FIELDS, reason.alias("reason"))


def check_stock_lines(feed: DataFrame) -> DataFrame:
    """Parse stock lines into typed fields and add a rejection `reason`, null for valid lines.

    Expected headers are dropped. Any other is flagged as `unexpected_header`, but its data lines
    are still parsed by column name. The reasons for data lines are `field_count`, `bad_product_id`,
    `bad_quantity` (unparseable or negative) and `repeated_product` (duplicates the product of an
    earlier valid line in the same delivery).
    """
    reason = (
        when(col("is_header"), "unexpected_header")
        .when(size("fields") != size("names"), "field_count")
        .when(col("product_id").isNull(), "bad_product_id")
        .when(col("quantity").isNull() | (col("quantity") < 0), "bad_quantity")
    )
    lines = (
        parse_stock(split_with_headers(feed.filter(~is_blank("line")), "file_id"))
        .filter(~col("is_header") | (col("line") != EXPECTED_HEADER))
        .select(*feed.columns, *STOCK_COLUMNS, reason.alias("reason"))
    )
    lines = materialize(lines)
    valid = lines.filter(col("reason").isNull())
    dedup_keys = ["feed_date", "received_at", "product_id"]
    key_stats = valid.groupBy(dedup_keys).agg(
        F.min("line_id").alias("first_id"), count("*").alias("copies")
    )
    duplicate_reason = when(col("line_id") > col("first_id"), "repeated_product")
    flagged = join_summary(valid, key_stats, dedup_keys, weight="copies").withColumn(
        "reason", duplicate_reason
    )
    return lines.filter(col("reason").isNotNull()).unionByName(
        flagged.select(lines.columns)
    )


def write_validated_feed(
    validated: DataFrame, output_dir: str, feed: DataFrame | None = None
) -> ValidatedFeed:
    """Write validated lines and a per-file report to a new directory.

    `lines/status=accepted` holds the typed rows, `lines/status=quarantined` the invalid lines with
    their reasons, and `report` each file's `accepted_lines` and `faulty_lines`. If the full `feed`
    is passed, files containing only a header or blank lines are also reported, with zero counts.
    """
    reader = validated.sparkSession.read
    with_status = quarantine.with_quarantine_status(
        validated, is_faulty=col("reason").isNotNull()
    )
    with_status.write.partitionBy(quarantine.STATUS_COLUMN).parquet(
        f"{output_dir}/lines"
    )
    lines = reader.schema(with_status.schema).parquet(f"{output_dir}/lines")

    report = lines.groupBy("file_id").agg(
        count_if(col("reason").isNull()).alias("accepted_lines"),
        count("reason").alias("faulty_lines"),
    )
    if feed is not None:
        report = (
            feed.select("file_id").distinct().join(report, "file_id", "left").fillna(0)
        )
    report.write.parquet(f"{output_dir}/report")
    return ValidatedFeed(
        accepted=quarantine.accepted(lines).drop("reason"),
        quarantined=quarantine.quarantined(lines).select(
            *_LINEAGE_COLUMNS, "reason", "line"
        ),
        counts_per_file=reader.schema(report.schema).parquet(f"{output_dir}/report"),
    )


def _is_non_string_json(field: str) -> Column:
    """Flag non-string JSON values. The parser coerces them to strings, so ambiguous values are parsed again."""
    json_type = schema_of_variant(from_json("line", f"{field} variant")[field])
    return when(
        col(field).rlike(_NON_STRING_JSON_PATTERN), ~json_type.eqNullSafe("STRING")
    )
