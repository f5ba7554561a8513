"""Coupon revenue and discounts. The loaded table has no coupon data, so it is parsed from the raw feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline,
    schema_of_variant,
    when,
)

from shelftally.functions import money
from shelftally.operators.joins import with_group_aggregates
from shelftally.sources.purchase_files import STRICT_JSON_OPTIONS, parse_purchases


def coupon_effect(feed: DataFrame) -> DataFrame:
    """Aggregate units, revenue and discount per `coupon_code`, using each day's latest delivery.

    Prices are net of the coupon, so the discount is `price * percent / (100 - percent)`.
    `unvalued_units` counts sales that lack either a finite price or a percentage in [0, 100).
    """
    latest_deliveries = with_group_aggregates(
        feed, ["feed_date"], latest=F.max("received_at")
    ).filter("received_at = latest")
    # Prefilter before parsing: a coupon key must appear either literally or with Unicode escapes.
    candidate_lines = latest_deliveries.select("line").filter(
        col("line").contains("coupon") | col("line").contains("\\u00")
    )
    parsed_coupon = from_json(
        "line", "coupon struct<code: variant, percent: double>", STRICT_JSON_OPTIONS
    )
    sales = (
        parse_purchases(candidate_lines)
        .filter("is_object")
        .select("price", inline(array(parsed_coupon)))
    )

    code = col("coupon.code")
    percent = col("coupon.percent")
    discount = when(
        money.is_finite() & (percent >= 0) & (percent < 100),
        col("price") * percent / (100 - percent),
    )
    coupon_code = when(schema_of_variant(code) == "STRING", code.cast("string"))
    return (
        sales.filter(col("coupon").isNotNull())
        .groupBy(coupon_code.alias("coupon_code"))
        .agg(
            count("*").alias("units"),
            money.revenue().alias("revenue"),
            F.sum(discount).alias("discount"),
            count_if(discount.isNull()).alias("unvalued_units"),
        )
    )
