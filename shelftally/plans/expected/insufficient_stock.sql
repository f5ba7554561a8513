SELECT feed_date, product_id, quantity AS quantity_in_stock, units AS purchases_made
FROM stock JOIN demand USING (product_id, feed_date)
WHERE quantity < units
