WITH starts AS (
    SELECT product_id, feed_date AS first_date
    FROM shortages AS today
    WHERE NOT EXISTS (FROM shortages WHERE product_id = today.product_id AND feed_date = today.feed_date - 1)
)
SELECT
    shortages.product_id, first_date, max(feed_date) AS last_date, count(*) AS days,
    sum(units - greatest(quantity, 0))::BIGINT AS missing_units
FROM shortages ASOF JOIN starts ON shortages.product_id = starts.product_id AND feed_date >= first_date
GROUP BY ALL
