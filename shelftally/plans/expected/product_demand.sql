SELECT product_id, count(*) AS purchases_made FROM sales GROUP BY ALL
