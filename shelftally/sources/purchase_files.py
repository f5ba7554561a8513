"""Read purchases from JSON Lines files."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    when,
)
from pyspark.sql.types import StructType

from shelftally.functions.text import parse_timestamp
from shelftally.sinks.scratch import create_scratch_folder
from shelftally.sources.landing import Paths, read_lines

# The declared schema of a purchase line. The timestamp is read as a string and validated afterwards.
PURCHASE_FIELDS = {
    "product_id": "bigint",
    "item_type": "string",
    "price": "double",
    "shop_id": "bigint",
    "payment_type": "string",
    "location": "struct<lat: double, lon: double>",
    "purchased_at": "string",
}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RECORDS, SEAL = (f"{name}_{secrets.token_hex(8)}" for name in ("records", "seal"))


def wrap_line_in_envelope() -> Column:
    """Wrap `line` in an array under the key `RECORDS`, followed by a sentinel object with the key `SEAL`.

    Spark's parsers stop after the first value and ignore trailing content. The line is exactly one
    value if the sentinel is the second element. Both keys are random, so input lines cannot spoof them.
    """
    return concat(lit(f'{{"{RECORDS}":['), "line", lit(f',{{"{SEAL}":true}}]}}'))


def parse_purchases(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into typed purchase fields, and add the flags `is_object` and `has_mismatch`.

    A missing or wrongly typed field is null and does not affect the others; a wrong type also sets
    `has_mismatch`. All fields are null if the line is not exactly one JSON object. Supports streaming.
    """
    record_type = ", ".join(
        f"{name}: {data_type}" for name, data_type in PURCHASE_FIELDS.items()
    )
    parsed_envelope = from_json(
        wrap_line_in_envelope(),
        f"{RECORDS} array<struct<{record_type}, {SEAL}: boolean>>, mismatch string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "mismatch"},
    )
    # A generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
    parsed_df = lines_df.select("*", inline(array(parsed_envelope)))

    # The parser also tolerates invalid syntax when skipping a type mismatch, so those few lines are reparsed.
    has_mismatch = col("mismatch").isNotNull()
    reparsed = from_json(
        wrap_line_in_envelope(),
        f"{RECORDS} array<struct<{SEAL}: boolean>>",
        STRICT_JSON_OPTIONS,
    )[RECORDS]
    has_sentinel = when(has_mismatch, get(reparsed, 1)[SEAL]).otherwise(
        get(RECORDS, 1)[SEAL]
    )
    fields = [f"record.{name}" for name in PURCHASE_FIELDS]
    return (
        parsed_df.withColumns(
            {
                "record": when(has_sentinel, get(RECORDS, 0)),
                "has_mismatch": has_mismatch,
            }
        )
        .select(
            *lines_df.columns,
            *fields,
            col("record").isNotNull().alias("is_object"),
            "has_mismatch",
        )
        .withColumn("purchased_at", parse_timestamp(col("purchased_at")))
    )


def read_purchases(
    spark: SparkSession,
    paths: Paths,
    *,
    infer: bool = False,
    strict: bool = True,
    landing: str | None = None,
) -> DataFrame:
    """Read purchases from a folder, a glob pattern or a list of JSON Lines files.

    The declared schema takes one pass and ignores extra fields. `infer` takes two more passes to keep
    all fields in the files, including string IDs; only the fields used in every query's calculations
    keep their declared types. If `strict`, a malformed line or a mismatch with a declared type fails
    the job; otherwise the former yields a purchase with all fields null and the latter a null field.
    Pass the `landing` folder when `paths` are a subset of its deliveries.
    """
    purchases_df = parse_purchases(read_lines(spark, paths, landing))
    if strict:
        is_valid = (
            col("is_object") if infer else col("is_object") & ~col("has_mismatch")
        )
        error_message = concat(lit("malformed purchase line: "), "line")
        purchases_df = purchases_df.filter(
            assert_true(is_valid, error_message).isNull()
        )
    return (_with_inferred_fields(purchases_df) if infer else purchases_df).drop(
        "line", "is_object", "has_mismatch"
    )


def _with_inferred_fields(purchases_df: DataFrame) -> DataFrame:
    """Parse the IDs and any extra fields with the schema that Spark's JSON source infers from the valid lines."""
    spark = purchases_df.sparkSession
    valid_lines_path = f"{create_scratch_folder(spark)}/lines"
    purchases_df.filter("is_object").select("line").write.text(valid_lines_path)
    inferred_schema = spark.read.json(valid_lines_path).schema
    reserved_names = {name.lower() for name in purchases_df.columns} - {
        "product_id",
        "shop_id",
    }
    parse_schema = StructType(
        [field for field in inferred_schema if field.name.lower() not in reserved_names]
    )
    parsed_record = from_json(
        when(col("is_object"), col("line")), parse_schema, STRICT_JSON_OPTIONS
    )
    return (
        purchases_df.withColumn("line", parsed_record)
        .withColumns({name: col("line")[name] for name in parse_schema.names})
        .drop(*PURCHASE_FIELDS.keys() - set(inferred_schema.names))
    )
