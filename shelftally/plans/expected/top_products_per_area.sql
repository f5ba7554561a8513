SELECT *, row_number() OVER (PARTITION BY area ORDER BY purchase_count DESC, product_id NULLS LAST) AS rank
FROM (SELECT area, product_id, count(*) AS purchase_count FROM sales GROUP BY ALL)
QUALIFY rank <= 3
ORDER BY area, rank
