SELECT
    levels.product_id, quantity,
    max(demand.feed_date) AS last_sold, levels.feed_date - max(demand.feed_date) AS idle_days
FROM levels
LEFT JOIN demand ON demand.product_id = levels.product_id AND demand.feed_date <= levels.feed_date
WHERE levels.feed_date = (SELECT max(feed_date) FROM levels) AND quantity > 0
GROUP BY levels.product_id, quantity, levels.feed_date
HAVING count(*) FILTER (demand.feed_date > levels.feed_date - 14) = 0
