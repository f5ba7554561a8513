SELECT shop_id, count(*) AS total_sales FROM sales GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1
