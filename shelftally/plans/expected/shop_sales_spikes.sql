WITH calendar AS (
    SELECT shop_id, unnest((SELECT list(DISTINCT feed_date) FROM sales)) AS feed_date
    FROM (SELECT DISTINCT shop_id FROM sales WHERE shop_id IS NOT NULL)
),
days AS (
    SELECT *, median(units::DOUBLE) OVER (PARTITION BY shop_id) AS median_units
    FROM (
        SELECT shop_id, feed_date, count(area) AS units
        FROM calendar LEFT JOIN sales USING (shop_id, feed_date) GROUP BY ALL
    )
)
SELECT *, median(abs(units - median_units)) OVER (PARTITION BY shop_id) AS spread
FROM days
QUALIFY units > median_units + 6 * greatest(spread, 1)
