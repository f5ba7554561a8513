"""Daily demand estimation and week-ahead forecasting per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from shelftally.analyses.daily import PRODUCT_DAY, daily_units
from shelftally.models.holdout import Period

_DAYS_PER_WEEK = 7


def smoothed_demand_rate(purchases: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate each product's daily demand using Croston's method for intermittent demand.

    Units per selling day and the interval between selling days are smoothed separately, and
    `daily_rate` is their ratio. The recurrence runs over an array with one entry per selling day.
    """

    def build_state(day: Column, units: Column, gap: Column) -> Column:
        return struct(
            day["feed_date"].alias("day"),
            units.cast("double").alias("units"),
            gap.alias("gap"),
        )

    def update(acc: Column, day: Column) -> Column:
        units = (1 - alpha) * acc["units"] + alpha * day["units"]
        gap = (1 - alpha) * acc["gap"] + alpha * datediff(day["feed_date"], acc["day"])
        return build_state(day, units, gap)

    first_day = col("days")[0]
    later_days = F.slice("days", 2, size("days"))
    smoothed = (
        daily_units(purchases)
        .groupBy("product_id")
        .agg(sort_array(collect_list(struct("feed_date", "units"))).alias("days"))
        .withColumn(
            "state",
            aggregate(
                later_days, build_state(first_day, first_day["units"], lit(1.0)), update
            ),
        )
    )
    return smoothed.select(
        "product_id",
        size("days").cast("long").alias("selling_days"),
        col("state.units").alias("smoothed_units"),
        col("state.gap").alias("smoothed_gap"),
        (col("state.units") / col("state.gap")).alias("daily_rate"),
    )


def weekday_factors(purchases: DataFrame) -> list[float]:
    """Return each weekday's sales relative to the weekday average, Monday first. Unseen weekdays get 1."""
    daily_totals = purchases.groupBy("feed_date").agg(count("*").alias("units"))
    means = dict(
        daily_totals.groupBy(F.weekday("feed_date")).agg(avg("units")).collect()
    )
    total = sum(sorted(means.values()))
    return [
        means[weekday] * len(means) / total if weekday in means else 1.0
        for weekday in range(_DAYS_PER_WEEK)
    ]


def weekday_factor(factors: list[float]) -> Column:
    """Look up the weekday seasonality factor for a row's `feed_date`."""
    return get(lit(factors), F.weekday("feed_date"))


def forecast_demand(
    purchases: DataFrame, period: Period, decay: float = 0.93
) -> DataFrame:
    """Forecast `predicted_units` for each day of `period` and each product with earlier sales.

    A product's level is the exponentially weighted mean of its deseasonalized daily units since its
    first sale, with each day weighted `decay` times the next. Weekday seasonality is shared by all
    products, as most have too few sales to estimate their own. The prediction is the median of a
    Poisson distribution with the forecast mean, because the median minimizes absolute error.
    """
    history = purchases.filter(period.follows_row())
    factor = weekday_factor(weekday_factors(history))
    age_days = datediff(lit(period.first), "feed_date") - 1
    # Days without a sale have no row, so the weights are summed as a geometric series.
    total_weight = (1 - F.pow(lit(decay), F.max(age_days) + 1)) / (1 - decay)
    level = F.sum(F.pow(lit(decay), age_days) * col("units") / factor) / total_weight
    return (
        daily_units(history)
        .groupBy("product_id")
        .agg(level.alias("level"))
        .withColumn("feed_date", explode(sequence(lit(period.first), lit(period.last))))
        .select(
            *PRODUCT_DAY,
            _poisson_median(col("level") * factor).alias("predicted_units")
        )
    )


def backtest_forecast(purchases: DataFrame, period: Period) -> DataFrame:
    """Forecast a past period and add `actual_units` and `week_before_units`, both 0 if there were no sales."""
    week_later = date_add("feed_date", _DAYS_PER_WEEK)
    actual = daily_units(purchases.filter(period.holds_row())).toDF(
        *PRODUCT_DAY, "actual_units"
    )
    baseline = daily_units(
        purchases.filter(
            col("feed_date") >= date_sub(lit(period.first), _DAYS_PER_WEEK)
        )
    )
    baseline = baseline.withColumn("feed_date", week_later).toDF(
        *PRODUCT_DAY, "week_before_units"
    )
    return (
        forecast_demand(purchases, period)
        .join(actual, PRODUCT_DAY, "left")
        .join(baseline, PRODUCT_DAY, "left")
        .fillna(0, ["actual_units", "week_before_units"])
        .select(*PRODUCT_DAY, "actual_units", "predicted_units", "week_before_units")
    )


def forecast_error(backtest: DataFrame) -> DataFrame:
    """Return one row comparing the total absolute error of the forecast and the previous-week baseline."""
    errors = backtest.agg(
        count("*").alias("product_days"),
        F.sum(F.abs(col("predicted_units") - col("actual_units"))).alias("model_error"),
        F.sum(F.abs(col("week_before_units") - col("actual_units")))
        .cast("double")
        .alias("baseline_error"),
    )
    return errors.withColumn("error_ratio", try_divide("model_error", "baseline_error"))


def _poisson_median(mean: Column) -> Column:
    return floor(mean + 1 / 3 - 0.02 / greatest(mean, lit(0.1))).cast("double")
