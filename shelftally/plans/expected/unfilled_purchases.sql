SELECT
    feed_date, product_id,
    row_number() OVER (PARTITION BY product_id, feed_date ORDER BY purchased_at, shop_id, price)
        AS queue_position,
    purchased_at, shop_id, price
FROM sales JOIN levels USING (product_id, feed_date)
QUALIFY queue_position > quantity
