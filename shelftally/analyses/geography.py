"""Geographic groupings derived from purchase locations, as alternatives to the five fixed areas."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    floor,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from shelftally.analyses.products import top_item_type
from shelftally.analyses.sales import units_by
from shelftally.functions import geo, money
from shelftally.operators.joins import materialize_lookup, join_summary, union_all
from shelftally.operators.nearest import with_nearest_site
from shelftally.operators.proximity import with_cluster
from shelftally.operators.ranking import ascending, with_running_totals
from shelftally.sinks.scratch import materialize

BAND_MIDPOINTS = tuple((west + east) / 2 for _, west, east in geo.AREA_BANDS)


def balanced_areas(purchases: DataFrame, num_bands: int = 5) -> DataFrame:
    """Split purchases into equal-frequency longitude bands and return their bounds, units and revenue.

    Boundaries are exact quantiles. Purchases at the same longitude are all assigned to the band of
    the first one, so a high-volume shop can leave a band with no rows.
    """
    sales_by_lon = (
        purchases.filter(geo.is_valid_longitude())
        .groupBy(col(geo.LON).alias("lon"))
        .agg(count("*").alias("units"), money.exact_sum().alias("takings"))
    )
    cumulative_sales = with_running_totals(
        sales_by_lon, ascending("lon"), passed=col("units")
    )
    preceding_units = col("passed") - col("units")
    band = call_function("div", preceding_units * num_bands, col("passed_total")) + 1
    return cumulative_sales.groupBy(band.alias("band")).agg(
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.sum("units").alias("units"),
        money.rounded(money.sum_totals("takings")).alias("revenue"),
    )


def sales_grid(purchases: DataFrame) -> DataFrame:
    """Compute units, revenue, shop count and the top product type per cell of a one-degree grid.

    Cells are keyed by their south-west corner; latitude 90 and longitude 180 are clamped to the last cells.
    """
    cell_keys = ["cell_lat", "cell_lon"]
    geolocated = purchases.filter(geo.is_valid_location()).withColumns(
        {
            "cell_lat": least(floor(geo.LAT), lit(89)),
            "cell_lon": least(floor(geo.LON), lit(179)),
        }
    )
    cell_metrics = (
        geolocated.groupBy(*cell_keys, "item_type")
        .agg(count("*").alias("units"), money.exact_sum().alias("takings"))
        .groupBy(cell_keys)
        .agg(
            F.sum("units").alias("units"),
            money.rounded(money.sum_totals("takings")).alias("revenue"),
            top_item_type().alias("top_item_type"),
        )
    )
    shop_counts = geolocated.groupBy(cell_keys).agg(
        count_distinct("shop_id").alias("shops")
    )
    # Safe to broadcast: the grid has at most 180 x 360 rows.
    return cell_metrics.join(broadcast(shop_counts), cell_keys).select(
        *cell_keys, "units", "revenue", "shops", "top_item_type"
    )


def fitted_sales_areas(
    purchases: DataFrame,
    initial_centroids: Sequence[float] = BAND_MIDPOINTS,
    max_iterations: int = 20,
) -> DataFrame:
    """Fit area centroids with k-means on purchase longitude, without wrapping at the antimeridian.

    Purchases are scanned once and aggregated to units per longitude. Each iteration runs one aggregation
    over that table and collects one row per centroid. The centroid of an empty cluster is unchanged.
    """
    longitudes = purchases.filter(geo.is_valid_longitude()).select(
        col(geo.LON).alias("lon")
    )
    units_by_lon = materialize(units_by(longitudes, ["lon"]))
    centroids = sorted(map(float, initial_centroids))
    for _ in range(max_iterations - 1):
        new_centroids = [
            row.centre_lon
            for row in sorted(_update_centroids(units_by_lon, centroids).collect())
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return _update_centroids(units_by_lon, centroids)


def shop_sites(purchases: DataFrame) -> DataFrame:
    """Infer each physical shop's `lat` and `lon` as the location of more than half of its geolocated purchases.

    Online shops report buyer locations, so they normally have no majority location and are omitted.
    """
    geolocated = purchases.filter(col("shop_id").isNotNull() & geo.is_valid_location())
    shops = (
        units_by(
            geolocated.select("shop_id", geo.LAT, geo.LON), ["shop_id", "lat", "lon"]
        )
        .groupBy("shop_id")
        .agg(
            F.max(struct("units", "lat", "lon")).alias("usual"),
            F.sum("units").alias("units"),
        )
    )
    return shops.filter(col("usual.units") * 2 > col("units")).select(
        "shop_id", "usual.lat", "usual.lon"
    )


def shop_trade_zones(purchases: DataFrame, max_distance_km: float = 5.0) -> DataFrame:
    """Cluster physical shops into zones: connected components formed by linking shops within `max_distance_km`.

    Each zone is identified by its lowest shop id, and `zone_shops` is its shop count.
    """
    shops = with_cluster(materialize(shop_sites(purchases)), max_distance_km)
    zones = shops.groupBy("cluster").agg(
        F.min("shop_id").alias("zone_id"), count("*").alias("zone_shops")
    )
    return join_summary(shops, zones, ["cluster"], weight="zone_shops").drop("cluster")


def online_sales_catchment(purchases: DataFrame) -> DataFrame:
    """Aggregate online purchases by the physical shop nearest to the buyer.

    A purchase is online if its shop has no physical site. `mean_km` is the mean buyer-to-shop distance.
    """
    sites = materialize(shop_sites(purchases))
    geolocated = purchases.filter(
        col("shop_id").isNotNull() & geo.is_valid_location()
    ).select("shop_id", geo.LAT, geo.LON, "price")
    agg_exprs = [count("*").alias("units"), money.exact_sum().alias("takings")]
    shop_location_sales = geolocated.groupBy("shop_id", "lat", "lon").agg(*agg_exprs)
    online_sales = shop_location_sales.join(
        materialize_lookup(sites.select("shop_id")), "shop_id", "left_anti"
    )
    buyer_locations = online_sales.groupBy("lat", "lon").agg(
        F.sum("units").alias("units"), money.sum_totals("takings").alias("takings")
    )
    attributed_sales = union_all(
        [with_nearest_site(buyer_locations, sites, "shop_id"), sites.select("shop_id")]
    )
    return attributed_sales.groupBy("shop_id").agg(
        zeroifnull(F.sum("units")).alias("online_units"),
        money.rounded(money.sum_totals("takings")).alias("online_revenue"),
        (F.sum(col("km") * col("units")) / F.sum("units")).alias("mean_km"),
    )


def _update_centroids(units_by_lon: DataFrame, centroids: list[float]) -> DataFrame:
    """Run one k-means iteration from sorted centroids. Equidistant longitudes are assigned to the higher centroid."""
    distances = [F.abs(col("lon") - centroid) for centroid in centroids]
    nearest_id = sum(
        (
            (east_dist <= west_dist).cast("long")
            for west_dist, east_dist in pairwise(distances)
        ),
        lit(1),
    )
    centroid_ids = units_by_lon.sparkSession.range(
        1, len(centroids) + 1, numPartitions=1
    ).toDF("centre_id")
    weighted_mean = F.sum(col("lon") * col("units")) / F.sum("units")
    # Clamp the mean so that rounding error cannot push it outside the cluster's longitude range.
    new_centroid = least(greatest(weighted_mean, F.min("lon")), F.max("lon"))
    previous_centroid = element_at(lit(centroids), col("centre_id").cast("int"))
    return (
        union_all([units_by_lon.withColumn("centre_id", nearest_id), centroid_ids])
        .groupBy("centre_id")
        .agg(
            coalesce(new_centroid, previous_centroid).alias("centre_lon"),
            zeroifnull(F.sum("units")).alias("units"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
        )
    )
