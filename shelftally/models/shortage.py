"""Predict a product's same-day shortage risk from its opening stock level and sales history.

The only feature is *pressure*, a z-score: the number of standard deviations by which expected
demand exceeds the stock level. The model estimates a shortage rate per pressure bin, so it is
fitted with a single aggregation and has a few dozen parameters regardless of data size.
"""

import json
import math
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    unix_date,
    zeroifnull,
)

from shelftally.analyses.daily import PRODUCT_DAY, daily_positions, is_short, on_hand
from shelftally.models.demand import weekday_factor, weekday_factors
from shelftally.models.holdout import Period
from shelftally.sinks.folders import Folder

_MODEL_FILE = "shortage_model.json"
_LOOKBACK_DAYS = (7, 28)
# Demand is modelled as a Poisson count whose mean has this relative uncertainty.
_RATE_UNCERTAINTY = 0.1
_PRESSURE_BIN_WIDTH = 0.25
_BINS_PER_SIDE = 24
# Weight of the normal CDF prior in pseudo-observations, which stabilizes sparse bins.
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class ShortageModel:
    """Weekday seasonality factors, the shortage risk per pressure bin, and the overall shortage rate."""

    weekday_factors: list[float]
    risks: list[float]
    base_rate: float

    @classmethod
    def fit(
        cls, purchases: DataFrame, stock: DataFrame, before: date
    ) -> "ShortageModel":
        """Fit the model on feed dates earlier than `before`."""
        purchases, stock = (
            df.filter(col("feed_date") < before) for df in (purchases, stock)
        )
        factors = weekday_factors(purchases)
        bins = _with_pressure_bin(purchases, stock, factors).groupBy("step")
        outcomes = bins.agg(
            count_if("was_short").alias("short"), count("*").alias("levels")
        ).collect()
        counts_by_bin = {
            bin_index: (shortages, total) for bin_index, shortages, total in outcomes
        }

        risks = []
        for bin_index in range(2 * _BINS_PER_SIDE + 1):
            prior = (
                1
                + math.erf(
                    (bin_index - _BINS_PER_SIDE) * _PRESSURE_BIN_WIDTH / math.sqrt(2)
                )
            ) / 2
            shortages, total = counts_by_bin.get(bin_index, (0, 0))
            risks.append((shortages + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT))
        base_rate = sum(row.short for row in outcomes) / max(
            sum(row.levels for row in outcomes), 1
        )
        return cls(factors, risks, base_rate)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ShortageModel":
        """Load a model written by `save`."""
        return cls(**json.loads(Folder(spark, model_dir).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model so later runs can skip training. The directory must not already contain a model."""
        Folder(spark, model_dir).publish_text(_MODEL_FILE, json.dumps(asdict(self)))

    def score(
        self, purchases: DataFrame, stock: DataFrame, period: Period
    ) -> DataFrame:
        """Return the `risk` for each stock level in the period, with `was_short` based on available purchases.

        Only four weeks of history are read, and a day's own purchases do not leak into its risk.
        """
        in_range = Period(
            period.first - timedelta(max(_LOOKBACK_DAYS)), period.last
        ).holds_row()
        binned = _with_pressure_bin(
            purchases.filter(in_range), stock.filter(in_range), self.weekday_factors
        )
        risk = get(lit(self.risks), col("step"))
        return binned.filter(period.holds_row()).select(
            *PRODUCT_DAY, "quantity", "was_short", risk.alias("risk")
        )

    def error(self, scored: DataFrame) -> DataFrame:
        """Return one row comparing the mean squared error (Brier score) of `risk` and the base-rate baseline."""
        outcome = col("was_short").cast("int")
        errors = scored.agg(
            count("*").alias("levels"),
            count_if("was_short").alias("short_levels"),
            avg((col("risk") - outcome) ** 2).alias("model_error"),
            avg((self.base_rate - outcome) ** 2).alias("baseline_error"),
        )
        return errors.withColumn(
            "error_ratio", try_divide("model_error", "baseline_error")
        )


def _with_pressure_bin(
    purchases: DataFrame, stock: DataFrame, factors: list[float]
) -> DataFrame:
    """Return each stock level with its shortage outcome and zero-based pressure bin (`step`)."""
    day = col("day")
    factor = weekday_factor(factors)
    product_window = Window.partitionBy("product_id").orderBy(day)

    def running_units(days_ago: int) -> Column:
        frame = product_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return zeroifnull(F.sum(col("units") / factor).over(frame))

    # Subtracting running sums costs the same for any lookback; a sliding frame is recomputed for each row.
    history_days = greatest(day - F.min(day).over(product_window), lit(1))
    rates = [
        (running_units(1) - running_units(n + 1) + 0.5) / least(history_days, lit(n))
        for n in _LOOKBACK_DAYS
    ]
    expected = col("expected")
    stddev = sqrt(expected + (_RATE_UNCERTAINTY * expected) ** 2)
    raw_bin = rint((expected - on_hand() - 0.5) / stddev / _PRESSURE_BIN_WIDTH)
    bin_index = (
        greatest(least(raw_bin, lit(_BINS_PER_SIDE)), lit(-_BINS_PER_SIDE))
        + _BINS_PER_SIDE
    )
    return (
        daily_positions(purchases, stock)
        .withColumn("day", unix_date("feed_date"))
        .withColumn("expected", sum(rates) / len(rates) * factor)
        .filter(col("quantity").isNotNull())
        .select(
            *PRODUCT_DAY,
            "quantity",
            is_short().alias("was_short"),
            bin_index.cast("int").alias("step")
        )
    )
