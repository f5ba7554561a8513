"""Column helpers that let operators handle DataFrames with arbitrary extra columns."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, struct, xxhash64


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def document_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents with null or duplicate ids.

    Keys sort by id, nulls first. Rows with the same id and text are treated as the same document.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def valid_text() -> Column:
    """Replace invalid UTF-8 bytes in `text` with U+FFFD. Parquet can store them, but Python cannot decode them."""
    return make_valid_utf8("text")
