"""Predict the probability that a purchase is paid with PayPal.

The log-odds is an intercept plus one effect each for area, price band, product type and shop. The
effects are fitted in that order, each on the residuals of the previous ones, and shrunk towards 0
where data is sparse. An unseen shop or type has zero effect, so its prediction depends on the other
features. Effects are stored as DataFrames rather than a coefficient vector, so the number of shops
is not limited by a single machine's memory.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from shelftally.functions import geo, money
from shelftally.functions.payments import paypal_units
from shelftally.operators.joins import materialize_lookup
from shelftally.sinks.scratch import materialize

FEATURES = ("area", "price_band", "item_type", "shop_id")

# Shrinkage strength: each effect is smoothed with this many pseudo-observations at the predicted rate.
_PRIOR_UNITS = 40


@dataclass(frozen=True)
class PaypalModel:
    """The overall PayPal share and, per feature, a table mapping each value to its log-odds `effect`."""

    base_rate: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, purchases: DataFrame) -> "PaypalModel":
        """Fit the model on all the given purchases, scanning them once."""
        counts = materialize(_aggregate_by_features(purchases))
        paypal_count, units = counts.agg(
            zeroifnull(F.sum("paypal_units")), zeroifnull(F.sum("units"))
        ).first()
        model = cls(base_rate=(paypal_count + 0.5) / (units + 1), effects={})
        expected = _weighted_mean_share()
        observed = (F.sum("paypal_units") + _PRIOR_UNITS * expected) / (
            F.sum("units") + _PRIOR_UNITS
        )
        for feature in FEATURES:
            grouped = model._with_share(counts).groupBy(feature)
            effect = materialize_lookup(
                grouped.agg((_log_odds(observed) - _log_odds(expected)).alias("effect"))
            )
            model = cls(model.base_rate, {**model.effects, feature: effect})
        return model

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Return `units`, `paypal_units` and `predicted_share` per shop and product type."""
        return (
            self._with_share(_aggregate_by_features(purchases))
            .groupBy("shop_id", "item_type")
            .agg(
                F.sum("units").alias("units"),
                F.sum("paypal_units").alias("paypal_units"),
                _weighted_mean_share().alias("predicted_share"),
            )
        )

    def loss(self, predictions: DataFrame) -> DataFrame:
        """Return one row comparing the log loss per purchase of the model and the base-rate baseline."""

        def log_loss(share: Column) -> Column:
            positives = col("paypal_units")
            negatives = col("units") - col("paypal_units")
            return -F.sum(positives * log(share) + negatives * log1p(-share)) / F.sum(
                "units"
            )

        losses = predictions.agg(
            zeroifnull(F.sum("units")).alias("units"),
            log_loss(col("predicted_share")).alias("model_loss"),
            log_loss(lit(self.base_rate)).alias("baseline_loss"),
        )
        return losses.withColumn(
            "loss_ratio", try_divide("model_loss", "baseline_loss")
        )

    def _with_share(self, df: DataFrame) -> DataFrame:
        log_odds = lit(math.log(self.base_rate / (1 - self.base_rate)))
        for feature, effects in self.effects.items():
            value_col = f"{feature}_value"
            effect_col = f"{feature}_effect"
            df = df.join(
                effects.toDF(value_col, effect_col),
                col(feature).eqNullSafe(col(value_col)),
                "left",
            )
            log_odds += zeroifnull(effect_col)
        # Clip the log-odds to keep the share strictly between 0 and 1.
        clipped = greatest(least(log_odds, lit(15.0)), lit(-15.0))
        return df.withColumn("share", 1 / (1 + exp(-clipped)))


def _aggregate_by_features(purchases: DataFrame) -> DataFrame:
    """Count total and PayPal units per feature combination, binning prices on a log2 scale."""
    price_band = when(money.is_selling_price(), floor(log2("price")))
    with_features = purchases.withColumns(
        {"area": geo.area(), "price_band": price_band}
    )
    return with_features.groupBy(*FEATURES).agg(
        count("*").alias("units"), paypal_units().alias("paypal_units")
    )


def _weighted_mean_share() -> Column:
    return F.sum(col("share") * col("units")) / F.sum("units")


def _log_odds(share: Column) -> Column:
    return log(share) - log1p(-share)
