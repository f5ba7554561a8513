"""Normalise item and payment types and repair locations, so that inconsistent values do not split groups."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    struct,
    substring_index,
    trim,
    udf,
    when,
)

from shelftally.analyses.geography import shop_sites
from shelftally.analyses.products import top_item_type
from shelftally.analyses.sales import units_by
from shelftally.functions import geo, money
from shelftally.operators.joins import join_summary
from shelftally.sinks.scratch import materialize

_CATEGORICAL_COLUMNS = ("item_type", "payment_type")


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Return every purchase, cleaned, with a `place_source` of `kept`, `wrapped`, `shop` or `unknown`.

    Item types are truncated at the first `>`. Item and payment types are trimmed, lower-cased and
    NFC-normalised, and a missing item type is imputed with the product's most common one. Longitudes in
    (180, 360] are wrapped, and locations that are invalid or at (0, 0) fall back to the shop's location.
    Non-finite prices are set to null.
    """
    keyed = purchases.withColumn("spelling", struct(*_CATEGORICAL_COLUMNS)).drop(
        *_CATEGORICAL_COLUMNS
    )
    # Spark has no Unicode normalisation, so run a Python UDF once per distinct spelling.
    nfc_udf = udf(
        lambda text: text and unicodedata.normalize("NFC", text) or None,
        "string",
        useArrow=True,
    )
    spelling_lookup = materialize(
        units_by(keyed, ["spelling"], "uses").withColumns(
            {
                "item_type": nfc_udf(
                    lower(trim(substring_index("spelling.item_type", ">", 1)))
                ),
                "payment_type": nfc_udf(lower(trim("spelling.payment_type"))),
            }
        )
    )
    is_wrapped = (col(geo.LON) > 180) & (col(geo.LON) <= 360)
    df = join_summary(keyed, spelling_lookup, ["spelling"], weight="uses").withColumns(
        {
            "lat": col(geo.LAT),
            "lon": when(is_wrapped, col(geo.LON) - 360).otherwise(col(geo.LON)),
        }
    )
    has_location = (
        geo.is_valid_location("lat", "lon") & ((col("lat") != 0) | (col("lon") != 0))
    ).eqNullSafe(True)

    top_types = (
        units_by(df, ["product_id", "item_type"])
        .groupBy("product_id")
        .agg(top_item_type().alias("usual_type"))
    )
    shop_locations = shop_sites(purchases).select(
        "shop_id", struct("lat", "lon").alias("site")
    )
    df = _with_fallback(
        _with_fallback(df, top_types, col("item_type").isNull()),
        shop_locations,
        ~has_location,
    )
    location_source = (
        when(has_location, when(is_wrapped, "wrapped").otherwise("kept"))
        .when(col("site").isNotNull(), "shop")
        .otherwise("unknown")
    )
    cleaned_columns = {
        "item_type": coalesce("item_type", "usual_type"),
        "price": when(money.is_finite(), col("price")),
        "location": when(has_location, struct("lat", "lon")).otherwise(col("site")),
        "place_source": location_source,
    }
    return df.withColumns(cleaned_columns).select(*purchases.columns, "place_source")


def _with_fallback(
    df: DataFrame, fallbacks: DataFrame, needs_fallback: Column
) -> DataFrame:
    """Left-join `fallbacks` on its first column for rows matching `needs_fallback`.

    All other rows share one hot key, so they are not shuffled.
    """
    join_key = fallbacks.columns[0]
    df = df.withColumn(
        "need", struct(when(needs_fallback, col(join_key)).alias(join_key))
    )
    key_counts = units_by(df, ["need"], "needy_rows").withColumn(
        join_key, col("need")[join_key]
    )
    lookup = key_counts.join(fallbacks, join_key, "left").drop(join_key)
    return join_summary(df, lookup, ["need"], weight="needy_rows").drop(
        "need", "needy_rows"
    )
