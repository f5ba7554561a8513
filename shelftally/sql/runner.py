"""Temporary views and parameterised SQL. Values are always bound, never interpolated into the query."""

import re
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelftally.functions.payments import PAYPAL

# The queries in `questions/`, mapped to their default parameters.
QUESTIONS: dict[str, dict[str, Any]] = {
    "top_products": {"n": 10},
    "item_type_share": {},
    "top_products_per_type": {"n": 3},
    "above_average_products": {},
    "top_shops_by_units": {"n": 1},
    "top_shops_by_revenue": {"n": 1},
    "with_area": {},
    "top_areas_by_payment": {"n": 1, "payment_type": PAYPAL},
    "top_products_per_area": {"n": 3},
    "lowest_revenue_areas": {"n": 1},
    "insufficient_stock": {},
}
_TRAILING_ORDER_BY_PATTERN = re.compile(r"\norder by .*\n\Z")


def register_views(purchases: DataFrame, stock: DataFrame) -> None:
    """Name `purchases`, `stock` and `purchases_with_area` for SQL.

    The names belong to the session. A query keeps the tables that they stood for when it was built.
    """
    purchases.createOrReplaceTempView("purchases")
    stock.createOrReplaceTempView("stock")
    run_question(purchases.sparkSession, "with_area").createOrReplaceTempView(
        "purchases_with_area"
    )


def run_sql(spark: SparkSession, text: str, /, **parameters: Any) -> DataFrame:
    """Run SQL against the registered views, binding a value to each `:name` parameter."""
    return spark.sql(text, args=parameters)


def run_question(
    spark: SparkSession, name: str, /, ordered: bool = True, **parameters: Any
) -> DataFrame:
    """Run a query from `QUESTIONS` against the registered views, optionally overriding `n` or `payment_type`.

    Set `ordered=False` to skip the trailing ORDER BY when the result will be unioned or counted.
    """
    if name not in QUESTIONS:
        raise ValueError(
            f"unknown question {name!r}; choose from {', '.join(QUESTIONS)}"
        )
    if unknown := parameters.keys() - QUESTIONS[name].keys():
        raise ValueError(f"{name} takes no parameter {', '.join(sorted(unknown))}")
    is_undated = (
        name == "insufficient_stock" and "feed_date" not in spark.table("stock").columns
    )
    file_name = f"{name}_undated.sql" if is_undated else f"{name}.sql"
    text = (resources.files(__package__) / "questions" / file_name).read_text(
        encoding="utf-8"
    )
    return run_sql(
        spark,
        text if ordered else _TRAILING_ORDER_BY_PATTERN.sub("", text),
        **{**QUESTIONS[name], **parameters},
    )
