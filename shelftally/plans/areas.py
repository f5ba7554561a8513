"""Sales queries by geographic area, using fixed or data-derived boundaries."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.analyses import areas, bridge, geography
from shelftally.functions import geo
from shelftally.operators.labels import with_label
from shelftally.sources import tables


def with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with its sales area."""
    return tables.flatten_location(areas.with_area(tables.purchases(spark, data_dir)))


def with_area_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `with_area` using a Python UDF instead of a column expression."""
    labelled = with_label(
        tables.purchases(spark, data_dir), geo.area_rule(), geo.LON, "area"
    )
    return tables.flatten_location(labelled)


def with_custom_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's ids and longitude with a label from a Python UDF, here the area rule."""
    locations = tables.purchases(spark, data_dir).select(
        "feed_date", "product_id", "shop_id", geo.LON
    )
    return with_label(locations, geo.area_rule(), "lon")


def top_areas_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area with the most PayPal purchases."""
    return areas.top_areas_by_payment(tables.purchases(spark, data_dir))


def top_products_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products in each area."""
    return areas.top_products_per_area(tables.purchases(spark, data_dir))


def lowest_revenue_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area with the lowest revenue."""
    return areas.lowest_revenue_areas(tables.purchases(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by area, product type and payment method, with all subtotals."""
    return areas.sales_cube(tables.purchases(spark, data_dir))


def payment_mix_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment method breakdown for each area."""
    return areas.payment_mix_by_area(tables.purchases(spark, data_dir))


def area_signature_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most over-represented products in each area."""
    return areas.area_signature_products(tables.purchases(spark, data_dir))


def area_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's daily revenue, trailing-week revenue and week-over-week change."""
    return areas.area_revenue_trend(tables.purchases(spark, data_dir))


def balanced_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five longitude bands with equal purchase counts."""
    return geography.balanced_areas(tables.purchases(spark, data_dir))


def sales_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales on a one-degree grid."""
    return geography.sales_grid(tables.purchases(spark, data_dir))


def fitted_sales_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five area centroids to clusters of purchase locations."""
    return geography.fitted_sales_areas(tables.purchases(spark, data_dir))


def shop_trade_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster physical shops by single linkage with a 5 km distance threshold."""
    return geography.shop_trade_zones(tables.purchases(spark, data_dir))


def online_sales_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online sales in each physical shop's catchment area."""
    return geography.online_sales_catchment(tables.purchases(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each area's week-over-week revenue change by driver."""
    return bridge.revenue_bridge(tables.purchases(spark, data_dir))
