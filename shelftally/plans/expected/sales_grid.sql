WITH placed AS (
    SELECT *, least(floor(lat), 89)::BIGINT AS cell_lat, least(floor(lon), 179)::BIGINT AS cell_lon
    FROM sales WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT
    cell_lat, cell_lon, count(*) AS units, round(sum(amount), 2)::DOUBLE AS revenue,
    count(DISTINCT shop_id) AS shops,
    first(item_type ORDER BY type_units DESC, item_type) FILTER (item_type IS NOT NULL) AS top_item_type
FROM (SELECT *, count(*) OVER (PARTITION BY cell_lat, cell_lon, item_type) AS type_units FROM placed)
GROUP BY cell_lat, cell_lon
