SELECT product_id, count(*) AS total_purchases FROM sales GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
