"""Cluster shops by the mix of product types they sell."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    map_values,
)

from shelftally.analyses.sales import units_by
from shelftally.operators.ranking import highest, top_n
from shelftally.sinks.scratch import materialize


def compute_shop_type_shares(purchases: DataFrame, types: int = 8) -> DataFrame:
    """Return each shop's `units` across the `types` best-selling types, and `mix`, a map of type to share.

    Other types are excluded so that misspelt and rare values do not distort the segments.
    """
    type_units = units_by(purchases.filter(col("item_type").isNotNull()), ["item_type"])
    top_types = [
        row.item_type
        for row in top_n(type_units, highest("units", "item_type"), types).collect()
    ]
    shares = array(
        *[count_if(col("item_type") == name) / count("*") for name in top_types]
    )
    mix = map_from_arrays(
        lit(top_types).cast("array<string>"), shares.cast("array<double>")
    )
    return (
        purchases.filter(col("shop_id").isNotNull() & col("item_type").isin(top_types))
        .groupBy("shop_id")
        .agg(count("*").alias("units"), mix.alias("mix"))
    )


def segment_shops(
    purchases: DataFrame, num_segments: int = 5, types: int = 8, num_runs: int = 3
) -> DataFrame:
    """Return `compute_shop_type_shares` with a k-means `segment`. Shops are weighted equally regardless of size.

    A poor initialization can merge two real segments, so the lowest-cost of `num_runs` fits is used.
    Segments are numbered from 1 in descending order of their share of the best-selling type.
    """
    shops = materialize(compute_shop_type_shares(purchases, types))
    if shops.isEmpty():
        return shops.withColumn("segment", lit(None).cast("long"))
    # K-means initialization depends on row order, which is not deterministic when reading files.
    sorted_shops = shops.repartition("shop_id").sortWithinPartitions("shop_id")
    points = sorted_shops.withColumn("features", array_to_vector(map_values("mix")))
    fits = [
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-6).fit(points)
        for seed in range(num_runs)
    ]
    model = min(fits, key=lambda fit: fit.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) + 1 for centroid in centroids
    ]
    segment = get(lit(segment_ids), col("prediction")).cast("long")
    return model.transform(points).select(*shops.columns, segment.alias("segment"))


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the number of `shops` and their `mean_share` per segment and top product type."""
    shares = segmented.select("segment", explode("mix").alias("item_type", "share"))
    return shares.groupBy("segment", "item_type").agg(
        count("*").alias("shops"), avg("share").alias("mean_share")
    )
