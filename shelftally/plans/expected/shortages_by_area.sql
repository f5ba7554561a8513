SELECT area, count(*) AS units_sold_while_short, count(DISTINCT product_id) AS short_products
FROM sales JOIN shortages USING (product_id, feed_date)
GROUP BY ALL
