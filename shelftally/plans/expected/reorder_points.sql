WITH calendar AS (
    SELECT product_id, unnest((SELECT list(DISTINCT feed_date) FROM sales)) AS feed_date
    FROM (SELECT DISTINCT product_id FROM demand)
),
spread AS (
    SELECT product_id, avg(coalesce(units, 0)) AS mean_units, stddev_pop(coalesce(units, 0)) AS stddev_units
    FROM calendar LEFT JOIN demand USING (product_id, feed_date)
    GROUP BY ALL
)
SELECT spread.*, 4 * mean_units + 3.3 * stddev_units AS reorder_point, quantity, quantity < reorder_point AS reorder
FROM spread
LEFT JOIN (SELECT product_id, arg_max(quantity, feed_date) AS quantity FROM levels GROUP BY ALL)
    USING (product_id)
