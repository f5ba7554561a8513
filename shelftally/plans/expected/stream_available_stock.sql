WITH newest AS (
    SELECT product_id, max(feed_date) AS snapshot_date, arg_max(quantity, feed_date) AS quantity
    FROM levels GROUP BY ALL
)
SELECT *, quantity - units_since AS available
FROM (
    SELECT newest.*, coalesce(sum(units), 0)::BIGINT AS units_since
    FROM newest LEFT JOIN demand ON demand.product_id = newest.product_id AND feed_date >= snapshot_date
    GROUP BY ALL
)
