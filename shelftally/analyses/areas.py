"""Sales by geographic area: five longitude bands, plus a sixth area for purchases with an unknown location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    struct,
)

from shelftally.analyses.sales import best_sellers_within, units_by
from shelftally.functions import geo, money
from shelftally.functions.payments import PAYPAL, normalize_payment_type
from shelftally.operators.ranking import ascending, highest, ranked_top_n, top_n


def with_area(purchases: DataFrame, lon: str = geo.LON) -> DataFrame:
    """Add a non-null `area` column, preserving all other columns."""
    return purchases.withColumn("area", geo.area(lon))


def top_areas_by_payment(
    purchases: DataFrame, payment_type: str = PAYPAL, n: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` areas by count (not share) of purchases that exactly match `payment_type`."""
    matching_purchases = with_area(
        purchases.filter(col("payment_type") == payment_type)
    )
    return top_n(
        units_by(matching_purchases, [*by, "area"], "purchase_count"),
        highest("purchase_count", "area"),
        n,
        by,
    )


def top_products_per_area(
    purchases: DataFrame, n: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `n` best-selling products in each area."""
    return best_sellers_within(with_area(purchases), [*by, "area"], n)


def lowest_revenue_areas(
    purchases: DataFrame, n: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `n` areas with the lowest revenue. Areas with no prices have null revenue and rank last."""
    area_revenue = (
        with_area(purchases).groupBy(*by, "area").agg(money.revenue().alias("revenue"))
    )
    return top_n(area_revenue, ascending("revenue", "area"), n, by)


def sales_cube(purchases: DataFrame) -> DataFrame:
    """Aggregate units and revenue by area, product type and payment method, including all subtotals.

    The `rolled_up` bitmask distinguishes subtotals from null keys: 4 for area, 2 for product type and
    1 for payment method. Purchases are pre-aggregated, so the cube expands only the aggregated rows.
    """
    dimensions = ("area", "item_type", "payment_type")
    pre_aggregated = (
        with_area(purchases)
        .groupBy(*dimensions)
        .agg(count("*").alias("units"), money.exact_sum().alias("takings"))
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("long").alias("rolled_up"),
        F.sum("units").alias("units"),
        money.rounded(money.sum_totals("takings")).alias("revenue"),
    )
    return cube.select("rolled_up", *dimensions, "units", "revenue")


def payment_mix_by_area(purchases: DataFrame) -> DataFrame:
    """Compute each payment method's units and percentage per area, ignoring case and surrounding whitespace."""
    raw_counts = units_by(with_area(purchases), ["area", "payment_type"])
    method_counts = raw_counts.groupBy(
        "area", normalize_payment_type().alias("payment")
    ).agg(F.sum("units").alias("units"))
    # Safe to broadcast: one row for each of the six areas.
    area_totals = broadcast(
        raw_counts.groupBy("area").agg(F.sum("units").alias("area_units"))
    )
    percentage = money.percentage(col("units"), col("area_units"))
    return method_counts.join(area_totals, "area").select(
        "area", "payment", "units", percentage.alias("percentage")
    )


def area_signature_products(
    purchases: DataFrame, n: int = 5, min_units: int = 20
) -> DataFrame:
    """Return the top `n` products in each area by lift over global sales.

    `lift` is the product's share of the area's units divided by its share of all units. Products with
    fewer than `min_units` in the area are excluded as too noisy.
    """
    area_names = list(geo.AREAS)
    sales = with_area(purchases.filter(col("product_id").isNotNull()))
    # Pivot to one column per area so that a product's global total needs no join or window.
    product_counts = sales.groupBy("product_id").agg(
        count("*").alias("product_units"),
        *[count_if(col("area") == name).alias(name) for name in area_names],
    )
    product_area_counts = product_counts.unpivot(
        ["product_id", "product_units"], area_names, "area", "units"
    )

    # Within an area, lift is proportional to this ratio; 25 decimal places distinguish any two ratios.
    local_share = col("units").cast("decimal(13,0)") / col("product_units").cast(
        "decimal(24,0)"
    )
    top_products = ranked_top_n(
        product_area_counts.filter(col("units") >= min_units).withColumn(
            "local_share", local_share
        ),
        [desc("local_share"), *highest("units", "product_id")],
        n,
        ["area"],
    )
    totals = product_counts.agg(
        struct(
            F.sum("product_units").alias("world"),
            map_from_arrays(lit(area_names), array(*map(F.sum, area_names))).alias(
                "by_area"
            ),
        )
    ).scalar()
    lift = (col("units") / totals["by_area"][col("area")]) / (
        col("product_units") / totals["world"]
    )
    return top_products.select(
        "area", "rank", "product_id", "units", lift.alias("lift")
    )


def area_revenue_trend(purchases: DataFrame) -> DataFrame:
    """Compute daily revenue per area, with a rolling 7-day total and the change from 7 days earlier.

    Days without revenue count as 0. `week_change` is null until a week of history is available.
    """
    daily_revenue = (
        with_area(purchases)
        .groupBy("area", "feed_date")
        .agg(money.exact_sum().alias("takings"))
    )
    date_spine = purchases.agg(
        sequence(F.min("feed_date"), F.max("feed_date"))
    ).scalar()
    # The maps stay small: one entry per day for each of the six areas.
    revenue_by_day = map_from_entries(collect_list(struct("feed_date", "takings")))
    gap_filled = (
        daily_revenue.groupBy("area")
        .agg(revenue_by_day.alias("by_day"))
        .withColumn("calendar", date_spine)
        .withColumn("feed_date", explode("calendar"))
        .withColumn(
            "takings",
            money.to_cents(coalesce(col("by_day")[col("feed_date")], money.zero())),
        )
    )
    area_window = Window.partitionBy("area").orderBy("feed_date")
    revenue_7d = money.as_total(
        *[
            F.sum(f"takings.{field}").over(area_window.rowsBetween(-6, 0))
            for field in ("exact", "vast")
        ]
    )
    return gap_filled.select(
        "area",
        "feed_date",
        money.rounded("takings").alias("revenue"),
        money.rounded(revenue_7d).alias("revenue_7d"),
        money.rounded(
            money.subtract("takings", lag("takings", 7).over(area_window))
        ).alias("week_change"),
    )
