SELECT count(DISTINCT (product_id, item_type, price)) AS row_count
FROM sales
WHERE amount * (SELECT count(amount) FROM sales) > (SELECT sum(amount) FROM sales)
