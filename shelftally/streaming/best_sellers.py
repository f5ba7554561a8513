"""Daily best sellers, updated as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelftally.functions.dates import utc_date
from shelftally.operators.ranking import highest, ranked_top_n
from shelftally.streaming.live_table import LiveReport


class DailyBestSellers(LiveReport):
    """The top `n` products by units sold for each UTC sale date.

    Counts are retained for all products, since late data can move any of them into the top `n`.
    Purchases with a null timestamp are excluded.
    """

    schema = "sale_date date, product_id bigint, units bigint"
    period = "sale_date"
    report_schema = "sale_date date, rank bigint, product_id bigint, units bigint"

    def __init__(self, spark: SparkSession, folder: str, n: int = 10):
        super().__init__(spark, folder)
        self._n = n

    def _follow(self, purchases: DataFrame) -> DataFrame:
        timestamped_df = purchases.filter(col("purchased_at").isNotNull())
        return timestamped_df.select(
            utc_date("purchased_at").alias("sale_date"),
            "product_id",
            lit(1).alias("units"),
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("sale_date", "product_id").agg(F.sum("units").alias("units"))

    def _present(self, df: DataFrame) -> DataFrame:
        return ranked_top_n(df, highest("units", "product_id"), self._n, ["sale_date"])
