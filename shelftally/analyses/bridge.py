"""Revenue bridge: a breakdown of each area's week-over-week revenue change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    sequence,
    size,
    when,
)

from shelftally.analyses.areas import with_area
from shelftally.functions import money
from shelftally.functions.dates import week_start
from shelftally.sinks.scratch import materialize


def revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Decompose each area's revenue change into four additive effects, for every week after the first.

    For a product sold in both weeks, `volume_effect` is the change in units at the previous week's mean
    price, and `price_effect` is the remainder. Other products count as `gained_revenue` or
    `dropped_revenue`. Each product's weekly revenue is rounded to cents first.
    """
    priced_purchases = with_area(purchases.filter(money.is_finite())).withColumn(
        "week", week_start("feed_date")
    )
    weekly_sales = priced_purchases.groupBy("area", "week", "product_id").agg(
        count("*").alias("units"), money.to_cents(money.exact_sum()).alias("takings")
    )
    is_current_week = col("week") == col("week_start")
    week_over_week = (
        weekly_sales.withColumn(
            "week_start", explode(array("week", date_add("week", 7)))
        )
        .groupBy("area", "week_start", "product_id")
        .agg(
            F.sum(when(is_current_week, col("units"))).alias("new_units"),
            F.sum(when(~is_current_week, col("units"))).alias("old_units"),
            money.sum_totals(when(is_current_week, col("takings"))).alias("new"),
            money.sum_totals(when(~is_current_week, col("takings"))).alias("old"),
        )
        .withColumn(
            "volume",
            money.prorate("old", col("new_units") - col("old_units"), col("old_units")),
        )
    )

    def sum_and_round(amounts: Column | str) -> Column:
        return money.rounded(money.sum_totals(amounts))

    effects = {
        "revenue_change": sum_and_round(
            money.subtract(coalesce("new", money.zero()), coalesce("old", money.zero()))
        ),
        "volume_effect": sum_and_round("volume"),
        "price_effect": sum_and_round(
            money.subtract(money.subtract("new", "old"), "volume")
        ),
        "gained_revenue": sum_and_round(when(col("old").isNull(), col("new"))),
        "dropped_revenue": sum_and_round(when(col("new").isNull(), col("old"))),
    }
    changes = materialize(
        week_over_week.groupBy("area", "week_start").agg(
            *[effects[name].alias(name) for name in effects]
        )
    )

    # The rows span the first week through the week after the last; exclude both endpoints.
    week_range = sequence(
        F.min("week_start"), F.max("week_start"), expr("INTERVAL 7 DAYS")
    )
    report_weeks = changes.agg(F.slice(week_range, 2, size(week_range) - 2)).scalar()
    date_spine = changes.select("area").distinct().withColumn("weeks", report_weeks)
    date_spine = date_spine.select("area", explode("weeks").alias("week_start"))
    return date_spine.join(changes, ["area", "week_start"], "left").fillna(
        0.0, list(effects)
    )
