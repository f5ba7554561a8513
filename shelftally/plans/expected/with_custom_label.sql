SELECT feed_date, product_id, shop_id, lon, area AS label FROM sales
