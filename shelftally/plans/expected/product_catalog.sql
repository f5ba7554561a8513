SELECT
    product_id,
    first(item_type ORDER BY type_units DESC, item_type) FILTER (item_type IS NOT NULL) AS item_type,
    count(DISTINCT item_type) AS type_count,
    min(price) FILTER (isfinite(price)) AS min_price,
    max(price) FILTER (isfinite(price)) AS max_price,
    count(DISTINCT shop_id) AS shops,
    min(feed_date) AS first_sold,
    max(feed_date) AS last_sold
FROM (SELECT *, count(*) OVER (PARTITION BY product_id, item_type) AS type_units FROM sales)
WHERE product_id IS NOT NULL
GROUP BY product_id
