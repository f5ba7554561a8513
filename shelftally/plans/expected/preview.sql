SELECT * EXCLUDE (area, amount, utc_day)
FROM sales
ORDER BY feed_date, purchased_at, product_id, item_type, price, shop_id, payment_type, lat, lon
LIMIT 5
