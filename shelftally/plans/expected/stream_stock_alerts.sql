SELECT
    feed_date, product_id, quantity AS quantity_in_stock, units AS purchases_made,
    units - greatest(quantity, 0) AS missing_units
FROM shortages
