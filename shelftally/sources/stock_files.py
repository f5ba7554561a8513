"""Read stock from CSV files.

Spark's CSV reader applies one schema to all files by position, so a file with swapped columns
would silently turn quantities into product IDs. Here each file's columns are resolved from its own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    posexplode,
    raise_error,
    size,
    struct,
    trim,
    try_element_at,
    when,
)

from shelftally.functions.text import csv_fields, is_number, to_integer
from shelftally.operators.joins import materialize_lookup, join_summary
from shelftally.operators.sequences import explode_range
from shelftally.sources.landing import Paths, read_lines

STOCK_COLUMNS = ("product_id", "quantity")
EXPECTED_HEADER = ",".join(STOCK_COLUMNS)

# CSV column types, ordered from narrowest to widest.
CSV_TYPES = ("int", "bigint", "double", "string")
MAX_INFERRED_COLUMNS = 1000


def split_with_headers(lines_df: DataFrame, file_column: str) -> DataFrame:
    """Split each `line` into `fields`, and add the `names` from its file's first line and an `is_header` flag.

    Requires a `line_id` that increases within each file. Blank lines must already be removed.
    """
    headers_df = lines_df.groupBy(file_column).agg(
        F.min("line_id").alias("header_id"),
        csv_fields(min_by("line", "line_id")).alias("names"),
        count("*").alias("file_lines"),
    )
    return (
        join_summary(lines_df, headers_df, [file_column], weight="file_lines")
        .withColumn("is_header", col("line_id") == col("header_id"))
        .withColumn("fields", csv_fields(col("line")))
        .drop("header_id", "file_lines")
    )


def read_with_headers(
    spark: SparkSession, paths: Paths, landing: str | None = None
) -> DataFrame:
    """Read text files and split their lines like `split_with_headers`, adding each line's `file_path`.

    A first pass extracts each file's header. Input splits may differ in later passes, so those match
    the header by its text: of the lines equal to it, exactly one is flagged `is_header`.
    """
    raw_df = read_lines(spark, paths, landing)
    row_id = monotonically_increasing_id().alias("row")
    indexed_df = raw_df.select(
        "line", "_metadata.file_path", "_metadata.file_block_start", row_id
    )
    # collect_set makes Spark use hash aggregation; aggregating only the string would sort all lines.
    files_df = indexed_df.groupBy("file_path").agg(
        min_by("line", struct("file_block_start", "row")).alias("header"),
        size(collect_set("file_block_start")).alias("splits"),
    )
    headers_df = materialize_lookup(
        files_df.withColumn("names", csv_fields(col("header")))
    ).drop("splits")

    lines_df = raw_df.select("*", "_metadata.file_path").join(headers_df, "file_path")
    header_matches_df = (
        lines_df.filter(col("line") == col("header"))
        .groupBy(lines_df.columns)
        .agg(count("*").alias("copies"))
    )
    header_matches_df = explode_range(header_matches_df, lit(1), col("copies"), "copy")
    return (
        lines_df.filter(col("line") != col("header"))
        .withColumn("is_header", lit(False))
        .union(header_matches_df.select(*lines_df.columns, col("copy") == 1))
        .withColumn("fields", csv_fields(col("line")))
        .drop("header")
    )


def parse_stock(split_lines_df: DataFrame) -> DataFrame:
    """Add `product_id` and `quantity` to split lines, resolved by header name. Non-integer values become null."""
    return split_lines_df.withColumns(
        {name: to_integer(_get_field_by_name(name)) for name in STOCK_COLUMNS}
    )


def narrowest_type_index(text: Column) -> Column:
    """Return the index in `CSV_TYPES` of the narrowest type that fits a field, or null if the field is empty."""
    return (
        when(trim(text) == "", None)
        .when(to_integer(text).try_cast("int").isNotNull(), CSV_TYPES.index("int"))
        .when(to_integer(text).isNotNull(), CSV_TYPES.index("bigint"))
        .when(is_number(text), CSV_TYPES.index("double"))
        .otherwise(CSV_TYPES.index("string"))
    )


def read_stock(
    spark: SparkSession,
    paths: Paths,
    *,
    infer: bool = False,
    strict: bool = True,
    landing: str | None = None,
) -> DataFrame:
    """Read stock from a folder, a glob pattern or a list of CSV files that each start with a header.

    If `strict`, the job fails on a header other than `product_id,quantity`, on a line with the wrong
    number of fields, and on a value that is neither empty nor an integer. Otherwise columns are
    resolved by name and unparseable values become null. `infer` keeps the columns from all headers,
    each with the narrowest type that fits its values, and limits `strict` to checking the field count.
    Pass the `landing` folder when `paths` are a subset of its deliveries.
    """
    lines_df = read_with_headers(spark, paths, landing)
    is_data_row = ~col("is_header")
    if strict:
        error_message = format_string(
            "malformed stock line in %s: %s", "file_path", "line"
        )
        is_valid = size("fields") == size("names") if infer else _is_well_formed()
        is_data_row = when(is_valid, is_data_row).otherwise(raise_error(error_message))
    column_exprs = (
        _infer_column_expressions(lines_df)
        if infer
        else {name: to_integer(_get_field_by_name(name)) for name in STOCK_COLUMNS}
    )
    partition_columns = lines_df.drop(
        "line", "file_path", "names", "fields", "is_header"
    ).columns
    data_columns = [
        expr.alias(name)
        for name, expr in column_exprs.items()
        if name.lower() not in partition_columns
    ]
    return lines_df.filter(is_data_row).select(*data_columns, *partition_columns)


def _infer_column_expressions(lines_df: DataFrame) -> dict[str, Column]:
    """Build a typed expression per header name, stock columns first. Type inference ignores repeated headers."""
    fields_df = lines_df.select(
        "names", "fields", posexplode("names").alias("offset", "name")
    )
    type_index = when(
        col("fields") != col("names"),
        narrowest_type_index(coalesce(get("fields", "offset"), lit(""))),
    )
    type_indexes = dict(
        fields_df.groupBy("name").agg(F.max(type_index)).take(MAX_INFERRED_COLUMNS + 1)
    )
    if len(type_indexes) > MAX_INFERRED_COLUMNS:
        raise ValueError(
            f"the headers have more than {MAX_INFERRED_COLUMNS} names; do all files start with one?"
        )
    column_exprs = {}
    for name in sorted(
        type_indexes.keys() | set(STOCK_COLUMNS),
        key=lambda name: (name not in STOCK_COLUMNS, name),
    ):
        # Spark column names are case-insensitive, so add a suffix to names that differ only by case.
        column_name = name or "_"
        while column_name.lower() in map(str.lower, column_exprs):
            column_name += "_"
        data_type = (
            "string"
            if type_indexes.get(name) is None
            else CSV_TYPES[type_indexes[name]]
        )
        column_exprs[column_name] = nullif(_get_field_by_name(name), lit("")).try_cast(
            data_type
        )
    return column_exprs


def _get_field_by_name(name: str) -> Column:
    return try_element_at(
        "fields", nullifzero(array_position("names", name)).cast("int")
    )


def _is_well_formed() -> Column:
    is_valid_row = size("fields") == size("names")
    for name in STOCK_COLUMNS:
        is_valid_row &= to_integer(_get_field_by_name(name)).isNotNull() | (
            trim(_get_field_by_name(name)) == ""
        )
    return when(col("is_header"), col("line") == EXPECTED_HEADER).otherwise(
        is_valid_row
    )
