"""Schema inference for received files, to detect schema drift (new fields, changed types) before a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelftally.operators.joins import materialize_lookup, union_all
from shelftally.session import changed_settings
from shelftally.sinks.scratch import materialize
from shelftally.sources.landing import Paths, read_lines
from shelftally.sources.purchase_files import (
    RECORDS,
    SEAL,
    STRICT_JSON_OPTIONS,
    wrap_line_in_envelope,
    parse_purchases,
)
from shelftally.sources.stock_files import (
    CSV_TYPES,
    read_with_headers,
    narrowest_type_index,
)

_MEMBERS_TYPE = "map<string, variant>"
_PATH_TYPE = "array<string>"


def infer_json_schema(
    spark: SparkSession,
    paths: Paths,
    by: Sequence[str] = (),
    landing: str | None = None,
) -> DataFrame:
    """Infer the `column_path` and `data_type` of JSON Lines leaf fields, grouped by the `by` partition columns.

    A leaf is `bigint`, `double`, `boolean` or `array` if all its values fit that type, and `string`
    otherwise. A field that only contains objects is flattened instead of listed. Lines that are not
    objects are ignored. Two passes sample one line per distinct structure, for all groups at once;
    only those samples are then flattened, level by level.
    """
    # Keep the last value of a duplicate key, as the purchase reader does.
    with changed_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        leaves_df = _find_leaf_fields(
            _sample_objects_by_shape(read_lines(spark, paths, landing), by), by
        )

    value_types = array_sort(collect_set("kind"))
    data_type = (
        when(size(value_types) == 1, get(value_types, 0))
        .when(value_types == array(lit("bigint"), lit("double")), "double")
        .otherwise("string")
    )
    return (
        leaves_df.select(
            *by,
            array_join("path", ".").alias("column_path"),
            explode_outer("kinds").alias("kind"),
        )
        .groupBy(*by, "column_path")
        .agg(data_type.alias("data_type"))
    )


def infer_csv_schema(
    spark: SparkSession,
    paths: Paths,
    by: Sequence[str] = ("file_path",),
    landing: str | None = None,
) -> DataFrame:
    """Infer the `position`, `column_name` and `data_type` of CSV columns, per file by default.

    The type is the narrowest of `int`, `bigint`, `double` and `string` that fits every value
    in the column. A column without values is `string`.
    """
    fields_df = read_with_headers(spark, paths, landing).select(
        "*", posexplode("fields").alias("offset", "text")
    )
    text = col("text")
    type_index = when(~col("is_header"), narrowest_type_index(text))
    file_columns_df = fields_df.groupBy(
        *dict.fromkeys([*by, "file_path"]), "offset"
    ).agg(
        get(collect_list(when(col("is_header"), text)), 0).alias("column_name"),
        F.max(type_index).alias("width"),
    )
    widest_type_index = coalesce(F.max("width"), lit(CSV_TYPES.index("string")))
    return (
        file_columns_df.filter(col("column_name").isNotNull())
        .groupBy(*by, (col("offset") + 1).cast("long").alias("position"), "column_name")
        .agg(get(lit(list(CSV_TYPES)), widest_type_index).alias("data_type"))
    )


def _sample_objects_by_shape(lines_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sample one line per distinct JSON structure, and return its `members` with an empty `path`.

    Lines are selected by hash, because aggregating the raw strings would make Spark sort all of them.
    """
    records = try_variant_get(
        try_parse_json(wrap_line_in_envelope()), f"$.{RECORDS}", "array<variant>"
    )
    hashed_df = lines_df.withColumn("line_hash", xxhash64("line"))
    parsed_df = hashed_df.select(
        *by, "line_hash", explode_outer(array(records)).alias("records")
    )
    schema_keys = schema_of_variant(get("records", 0)), try_variant_get(
        get("records", 1), f"$.{SEAL}", "boolean"
    )
    min_hashes_df = (
        parsed_df.groupBy(*by, *schema_keys)
        .agg(F.min("line_hash").alias("line_hash"))
        .select("line_hash")
    )
    samples_df = (
        hashed_df.join(materialize_lookup(min_hashes_df), "line_hash", "left_semi")
        .select(*by, "line")
        .distinct()
    )
    members = from_json("line", _MEMBERS_TYPE, STRICT_JSON_OPTIONS).alias("members")
    return (
        parse_purchases(samples_df)
        .filter("is_object")
        .select(*by, array().cast(_PATH_TYPE).alias("path"), members)
    )


def _find_leaf_fields(objects_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each leaf's `path` and value types (`kinds`), traversing one nesting level at a time."""
    is_branch = col("kinds") == array(lit("object"))
    leaf_dfs = []
    while True:
        members_df = materialize(_explode_members(objects_df, by))
        fields_df = members_df.groupBy(*by, "path").agg(
            collect_set("kind").alias("kinds")
        )
        leaf_dfs.append(fields_df.filter(~is_branch))
        objects_df = members_df.filter(col("kind") == "object")
        if objects_df.isEmpty():
            return union_all(leaf_dfs)
        objects_df = objects_df.join(
            fields_df.filter(is_branch), [*by, "path"], "left_semi"
        )


def _explode_members(objects_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per member with its `path`, its type (`kind`, null for JSON null) and any nested `members`."""
    value_type = lower(regexp_extract(schema_of_variant("value"), "^[A-Z]+", 0))
    return objects_df.select(
        *by, "path", explode("members").alias("name", "value")
    ).select(
        *by,
        array_append("path", col("name")).alias("path"),
        when(value_type == "decimal", "double")
        .when(value_type != "void", value_type)
        .alias("kind"),
        when(value_type == "object", col("value").cast(_MEMBERS_TYPE)).alias("members"),
    )
