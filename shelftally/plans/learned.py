"""Machine learning jobs. Predictive models hold out the last seven days for testing and train on the rest."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.models import demand, segments
from shelftally.models.holdout import get_trailing_period
from shelftally.models.paypal import PaypalModel
from shelftally.models.recommendations import Recommender
from shelftally.models.shortage import ShortageModel
from shelftally.plans.run_log import log_report
from shelftally.sinks.scratch import materialize, create_scratch_folder
from shelftally.sources import tables


def smoothed_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's current daily demand."""
    return demand.smoothed_demand_rate(tables.purchases(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual units per product for the test period."""
    backtest = materialize(_run_forecast_backtest(spark, data_dir))
    log_report("demand forecast error", lambda: demand.forecast_error(backtest))
    return backtest.drop("week_before_units")


def demand_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast error with a seasonal naive baseline that repeats the previous week."""
    return demand.forecast_error(_run_forecast_backtest(spark, data_dir))


def shortage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start-of-day shortage risk and actual outcome per product and test day."""
    model, predictions = _run_shortage_backtest(spark, data_dir)
    log_report("shortage risk error", lambda: model.error(predictions))
    return predictions


def shortage_risk_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shortage model's squared error with a constant baseline."""
    model, predictions = _run_shortage_backtest(spark, data_dir)
    return model.error(predictions)


def paypal_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual PayPal usage per shop and product type for the test period."""
    model, predictions = _run_paypal_backtest(spark, data_dir)
    log_report("paypal propensity loss", lambda: model.loss(predictions))
    return predictions


def paypal_propensity_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the PayPal model's log loss with a constant baseline."""
    model, predictions = _run_paypal_backtest(spark, data_dir)
    return model.loss(predictions)


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into five segments by product type mix."""
    segmented = segments.segment_shops(tables.purchases(spark, data_dir))
    log_report("shop segments", lambda: segments.summarize_segments(segmented))
    return segmented.drop("mix")


def shop_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and mean product type mix."""
    return segments.summarize_segments(
        segments.segment_shops(tables.purchases(spark, data_dir))
    )


def shop_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products for each shop that it did not sell in the training period."""
    train_df, test_df = _train_test_split(spark, data_dir)
    model = Recommender.fit(train_df)
    recommendations = materialize(model.recommend())
    log_report("recommendation hits", lambda: model.hits(recommendations, test_df))
    return recommendations


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of recommendations sold in the test period with a best-seller baseline."""
    train_df, test_df = _train_test_split(spark, data_dir)
    model = Recommender.fit(train_df)
    return model.hits(model.recommend(), test_df)


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    purchases = tables.purchases(spark, data_dir)
    test_period = get_trailing_period(purchases)
    return purchases.filter(test_period.follows_row()), purchases.filter(
        test_period.holds_row()
    )


def _run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = tables.purchases(spark, data_dir)
    return demand.backtest_forecast(purchases, get_trailing_period(purchases))


def _run_shortage_backtest(
    spark: SparkSession, data_dir: str
) -> tuple[ShortageModel, DataFrame]:
    purchases, stock = tables.read_purchases_and_stock(spark, data_dir)
    test_period = get_trailing_period(purchases)
    model_dir = create_scratch_folder(spark)
    ShortageModel.fit(purchases, stock, before=test_period.first).save(spark, model_dir)
    model = ShortageModel.load(spark, model_dir)
    return model, materialize(model.score(purchases, stock, test_period))


def _run_paypal_backtest(
    spark: SparkSession, data_dir: str
) -> tuple[PaypalModel, DataFrame]:
    train_df, test_df = _train_test_split(spark, data_dir)
    model = PaypalModel.fit(train_df)
    return model, materialize(model.predict(test_df))
