SELECT
    product_id, feed_date AS valid_from,
    lead(feed_date) OVER (PARTITION BY product_id ORDER BY feed_date) AS valid_to, price, previous_price
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY feed_date) AS previous_price FROM going_prices)
WHERE price IS DISTINCT FROM previous_price
