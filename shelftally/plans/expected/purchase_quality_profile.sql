WITH texts AS (
    SELECT
        feed_date,
        product_id::VARCHAR AS product_id,
        item_type,
        CASE WHEN NOT isnan(price) THEN (price + 0.0)::VARCHAR END AS price,
        shop_id::VARCHAR AS shop_id,
        payment_type,
        CASE WHEN NOT isnan(lat) THEN (lat + 0.0)::VARCHAR END AS "location.lat",
        CASE WHEN NOT isnan(lon) THEN (lon + 0.0)::VARCHAR END AS "location.lon",
        epoch_us(purchased_at)::VARCHAR AS purchased_at
    FROM sales
)
SELECT
    feed_date, column_name, count(*) AS row_count,
    count(*) - count(text) AS missing_count, count(DISTINCT text) AS distinct_count
FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE feed_date)))
GROUP BY ALL
