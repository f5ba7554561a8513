SELECT *, row_number() OVER (PARTITION BY item_type ORDER BY purchase_count DESC, product_id NULLS LAST) AS rank
FROM (SELECT product_id, item_type, count(*) AS purchase_count FROM sales GROUP BY ALL)
QUALIFY rank <= 3
ORDER BY item_type NULLS LAST, rank
