"""Label rows with a user-defined Python function."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col


def with_label(
    df: DataFrame,
    label_fn: Callable[[Any], str | None],
    input_col: str,
    output_col: str = "label",
) -> DataFrame:
    """Apply `label_fn` to `input_col` and add the result as the string column `output_col`.

    Values are processed in Arrow batches, and `label_fn` is called once per distinct value in a
    batch (once per row for nested types), so it must be a pure function. Null is passed as `None`
    and NaN as NaN. Prefer a native column expression where possible.
    """

    @arrow_udf("string")
    def label_udf(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return pa.array(map(label_fn, values.to_pylist()), pa.string())
        encoded = values.dictionary_encode(null_encoding="encode")
        return pa.array(
            map(label_fn, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    return df.withColumn(output_col, label_udf(col(input_col)))
