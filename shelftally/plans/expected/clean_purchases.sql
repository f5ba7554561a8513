WITH tidied AS (
    SELECT
        *,
        nullif(nfc_normalize(lower(trim(split_part(item_type, '>', 1), ' '))), '') AS kind,
        nullif(nfc_normalize(lower(trim(payment_type, ' '))), '') AS method,
        CASE WHEN lon > 180 AND lon <= 360 THEN lon - 360 ELSE lon END AS east,
        lat BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180 AND (lat != 0 OR east != 0) AS usable
    FROM sales
),
usual AS (
    SELECT product_id, first(kind ORDER BY units DESC, kind) AS usual_kind
    FROM (SELECT product_id, kind, count(*) AS units FROM tidied WHERE kind IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    feed_date, product_id, coalesce(kind, usual_kind) AS item_type, CASE WHEN isfinite(price) THEN price END AS price,
    shop_id, method AS payment_type, if(usable, tidied.lat, sites.lat) AS lat, if(usable, east, sites.lon) AS lon,
    purchased_at,
    CASE
        WHEN usable THEN if(east = tidied.lon, 'kept', 'wrapped') ELSE if(sites.lat IS NULL, 'unknown', 'shop')
    END AS place_source
FROM tidied LEFT JOIN usual USING (product_id) LEFT JOIN sites USING (shop_id)
