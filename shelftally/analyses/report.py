"""Daily report job: read the purchase and stock feeds and answer the ten retail questions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    inline_outer,
    lit,
    map_from_arrays,
    struct,
    to_json,
    trim,
    when,
)

from shelftally.analyses import areas, inventory, sales
from shelftally.analyses.audits import preview
from shelftally.functions import money
from shelftally.functions.payments import paypal_units
from shelftally.functions.text import to_integer
from shelftally.operators.joins import union_all, with_group_aggregates
from shelftally.operators.ranking import highest, ranked_top_n
from shelftally.sinks.scratch import materialize
from shelftally.sources.landing import list_latest_deliveries, get_delivery_paths
from shelftally.sources.purchase_files import PURCHASE_FIELDS, read_purchases
from shelftally.sources.stock_files import read_stock
from shelftally.sql import QUESTIONS, register_views, run_sql

# Maps each question to the answer columns used as `value` and, optionally, `detail` in the combined report.
REPORTED_COLUMNS = {
    "top_products": ("total_purchases",),
    "item_type_share": ("purchase_percentage",),
    "top_products_per_type": ("purchase_count", "rank"),
    "above_average_products": ("price", "average_price"),
    "top_shops_by_units": ("total_sales",),
    "top_shops_by_revenue": ("revenue",),
    "top_areas_by_payment": ("purchase_count",),
    "top_products_per_area": ("purchase_count", "rank"),
    "lowest_revenue_areas": ("revenue",),
    "insufficient_stock": ("purchases_made", "quantity_in_stock"),
}
_COMBINED_COLUMNS = (
    "feed_date",
    "question",
    "product_id",
    "item_type",
    "shop_id",
    "area",
    "value",
    "detail",
)


def answer_questions(
    purchases: DataFrame, stock: DataFrame, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return one DataFrame per question, keyed by name. Stock is always checked per day, regardless of `by`."""
    return {
        "top_products": sales.top_products(purchases, by=by),
        "item_type_share": sales.item_type_share(purchases, by=by),
        "top_products_per_type": sales.top_products_per_type(purchases, by=by),
        "above_average_products": sales.above_average_products(purchases, by=by),
        "top_shops_by_units": sales.top_shops_by_units(purchases, by=by),
        "top_shops_by_revenue": sales.top_shops_by_revenue(purchases, by=by),
        "top_areas_by_payment": areas.top_areas_by_payment(purchases, by=by),
        "top_products_per_area": areas.top_products_per_area(purchases, by=by),
        "lowest_revenue_areas": areas.lowest_revenue_areas(purchases, by=by),
        "insufficient_stock": inventory.insufficient_stock(purchases, stock),
    }


def combine_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ten answers into one table of `feed_date`, `question`, dimension columns, `value` and `detail`."""
    return _union_answers(
        [_to_report_columns(question, answer) for question, answer in answers.items()]
    )


def build_combined_answers(
    purchases: DataFrame, stock: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the same rows as `combine_answers`, sharing computation across the ten questions.

    Nine answers come from two aggregations, one by product and one by shop. All rankings use a
    single window, and output sorts are skipped because the union would not preserve their order.
    """
    with_areas = areas.with_area(purchases)
    date_keys = ["feed_date"] if "feed_date" in purchases.columns else []
    products = materialize(
        sales.units_by(with_areas, [*date_keys, "area", "item_type", "product_id"])
    )
    type_units = products.groupBy(*by, "item_type").agg(F.sum("units").alias("units"))
    with_totals = with_group_aggregates(type_units, by, all_units=F.sum("units"))
    share = money.percentage(col("units"), col("all_units")).alias(
        "purchase_percentage"
    )
    unranked = {
        "item_type_share": with_totals.select(*by, "item_type", share),
        "above_average_products": sales.above_average_prices(purchases, by),
        "insufficient_stock": inventory.insufficient_stock(
            products, stock, units=F.sum("units")
        ),
    }
    ranked = _select_top_candidates(
        union_all(
            [_product_candidates(products, by), _place_candidates(with_areas, by)]
        ),
        by,
    )
    return _union_answers(
        [
            ranked,
            *[
                _to_report_columns(question, answer)
                for question, answer in unranked.items()
            ],
        ]
    )


@dataclass(frozen=True)
class Report:
    """A run's input DataFrames and the answers computed from them for each `by` group."""

    inputs: dict[str, DataFrame]
    by: Sequence[str] = ()

    @cached_property
    def answers(self) -> dict[str, DataFrame]:
        """One DataFrame per question, keyed by name."""
        return answer_questions(self.inputs["purchases"], self.inputs["stock"], self.by)

    def describe_inputs(self, n: int = 5) -> str:
        """Format each input's schema and first `n` rows for the run log."""
        lines = []
        for name, df in self.inputs.items():
            lines += [f"{name}:", df.schema.treeString().rstrip()]
            lines += [
                row_json
                for (row_json,) in preview(df, n).select(to_json(struct("*"))).collect()
            ]
        return "\n".join(lines)

    def combined(self) -> DataFrame:
        """Return all answers in a single DataFrame."""
        return build_combined_answers(
            self.inputs["purchases"], self.inputs["stock"], self.by
        )

    def write(self, folder: str) -> None:
        """Write each answer as Parquet to a new subfolder named after its question."""
        for question, answer in self.answers.items():
            answer.write.parquet(f"{folder}/{question}")


def retail_report(
    spark: SparkSession,
    purchases_path: str,
    stock_path: str,
    *,
    infer: bool = False,
    strict: bool = False,
) -> Report:
    """Answer the ten questions from JSON Lines purchases and CSV stock.

    Given two landing folders, each day is reported separately from its latest deliveries. Plain files,
    folders or glob patterns are treated as a single day. Purchases are parsed once and materialized in
    a columnar copy that all answers share. Unless `strict`, a malformed line counts as a sale with null
    fields. With `infer`, schemas are inferred from the files, to support other types such as string ids.
    """
    purchases, stock = read_feeds(
        spark, purchases_path, stock_path, infer=infer, strict=strict
    )
    return Report(
        {"purchases": purchases, "stock": stock},
        ["feed_date"] if "feed_date" in stock.columns else [],
    )


def sql_over_feeds(
    spark: SparkSession,
    purchases_path: str,
    stock_path: str,
    text: str,
    *,
    infer: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run SQL over raw files, without a load, as `purchases`, `stock` and `purchases_with_area`.

    Two empty inputs are taken for landing folders before their first delivery, and so have a `feed_date`.
    """
    purchases, stock = read_feeds(
        spark, purchases_path, stock_path, infer=infer, strict=strict
    )
    if "feed_date" not in stock.columns and purchases.isEmpty() and stock.isEmpty():
        purchases = _ensure_feed_date(purchases)
        stock = _ensure_feed_date(stock)
    register_views(purchases, stock)
    return run_sql(spark, text)


def read_feeds(
    spark: SparkSession,
    purchases_path: str,
    stock_path: str,
    *,
    infer: bool = False,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read purchases and stock from plain files, or from the latest deliveries in two landing folders."""
    purchases = _read_latest(
        read_purchases, spark, purchases_path, infer=infer, strict=strict
    )
    stock = _read_latest(read_stock, spark, stock_path, infer=infer, strict=strict)
    if infer:
        purchases, stock = _coerce_inferred_schemas(purchases, stock)
    purchases = materialize(purchases)
    if "feed_date" in purchases.columns + stock.columns:
        return _ensure_feed_date(purchases), _ensure_feed_date(stock)
    return purchases, stock


def _coerce_inferred_schemas(
    purchases: DataFrame, stock: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add missing purchase columns and reconcile types where mixed values caused a column to be inferred as string."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in PURCHASE_FIELDS.items()
        if name not in purchases.columns
    }
    purchases = purchases.withColumns(missing)
    if dict(stock.dtypes)["quantity"] == "string":
        stock = stock.withColumn("quantity", to_integer(col("quantity")))
    if any(dict(df.dtypes)["product_id"] == "string" for df in (purchases, stock)):
        string_id = trim(col("product_id").cast("string"))
        return purchases.withColumn("product_id", string_id), stock.withColumn(
            "product_id", string_id
        )
    return purchases, stock


def _read_latest(
    reader: Callable[..., DataFrame], spark: SparkSession, path: str, **options: bool
) -> DataFrame:
    latest = list_latest_deliveries(spark, path)
    if latest:
        return reader(spark, get_delivery_paths(latest), landing=path, **options)
    return reader(spark, path, **options)


def _ensure_feed_date(df: DataFrame) -> DataFrame:
    if "feed_date" in df.columns:
        return df
    if not df.isEmpty():
        raise ValueError(
            "either both inputs or neither must be laid out in feed_date folders"
        )
    return df.withColumn("feed_date", lit(None).cast("date"))


def _to_report_columns(question: str, answer: DataFrame) -> DataFrame:
    measures = dict(zip(("value", "detail"), REPORTED_COLUMNS[question]))
    as_doubles = {name: col(source).cast("double") for name, source in measures.items()}
    return answer.withColumns({"question": lit(question), **as_doubles}).drop(
        *measures.values()
    )


def _union_answers(answers: Sequence[DataFrame]) -> DataFrame:
    combined = union_all(answers)
    if "feed_date" not in combined.columns:
        combined = combined.withColumn("feed_date", lit(None).cast("date"))
    return combined.select(*_COMBINED_COLUMNS)


def _product_candidates(products: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum each product's units overall, per type and per area into `value` and `merit`, labelled by `question`."""
    question = (
        when(grouping("item_type") == 0, "top_products_per_type")
        .when(grouping("area") == 0, "top_products_per_area")
        .otherwise("top_products")
    )
    grouping_sets = [
        [*by, "product_id", *extra_keys] for extra_keys in ([], ["item_type"], ["area"])
    ]
    grouped = products.groupingSets(
        grouping_sets, *by, "product_id", "item_type", "area"
    )
    return grouped.agg(
        question.alias("question"),
        *[F.sum("units").alias(name) for name in ("value", "merit")],
    )


def _place_candidates(purchases_with_area: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a ranking candidate for each shop or area and applicable question. The highest `merit` ranks first."""

    def build_candidate(question: str, value_col: str, sign: int = 1) -> Column:
        measure = col(value_col).cast("double")
        return struct(
            lit(question).alias("question"),
            measure.alias("value"),
            (measure * sign).alias("merit"),
        )

    area_shop_totals = purchases_with_area.groupBy(*by, "area", "shop_id").agg(
        count("*").alias("units"),
        paypal_units().alias("paypal"),
        money.exact_sum().alias("takings"),
    )
    location_totals = area_shop_totals.groupingSets(
        [[*by, "shop_id"], [*by, "area"]], *by, "shop_id", "area"
    ).agg(
        (grouping("area") == 1).alias("is_shop"),
        F.sum("units").alias("units"),
        F.sum("paypal").alias("paypal"),
        money.rounded(money.sum_totals("takings")).alias("revenue"),
    )
    shop_units = build_candidate("top_shops_by_units", "units")
    shop_revenue = build_candidate("top_shops_by_revenue", "revenue")
    area_revenue = build_candidate("lowest_revenue_areas", "revenue", sign=-1)
    candidates = (
        when(col("is_shop"), array(shop_units, shop_revenue))
        .when(
            col("paypal") > 0,
            array(area_revenue, build_candidate("top_areas_by_payment", "paypal")),
        )
        .otherwise(array(area_revenue))
    )
    return location_totals.select(*by, "shop_id", "area", inline_outer(candidates))


def _select_top_candidates(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    limits = {
        question: defaults["n"]
        for question, defaults in QUESTIONS.items()
        if "n" in defaults
    }
    limit = map_from_arrays(lit(list(limits)), lit(list(limits.values())))[
        col("question")
    ]
    has_groups = col("question").isin("top_products_per_type", "top_products_per_area")
    grouped = candidates.withColumn(
        "group", when(has_groups, coalesce("item_type", "area"))
    )
    order = highest("merit", "product_id", "shop_id", "area")
    ranked = ranked_top_n(
        grouped, order, max(limits.values()), [*by, "question", "group"]
    )
    return ranked.filter(col("rank") <= limit).withColumn(
        "detail", when(has_groups, col("rank").cast("double"))
    )
