SELECT
    product_id, feed_date AS valid_from,
    lead(feed_date) OVER (PARTITION BY product_id ORDER BY feed_date) AS valid_to,
    quantity, valid_to IS NULL AS is_current
FROM (SELECT *, lag(quantity) OVER (PARTITION BY product_id ORDER BY feed_date) AS earlier FROM levels)
WHERE quantity IS DISTINCT FROM earlier
