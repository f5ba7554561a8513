SELECT
    shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY revenue DESC NULLS LAST, product_id) AS rank,
    product_id, units, revenue
FROM (SELECT shop_id, product_id, count(*) AS units, round(sum(amount), 2)::DOUBLE AS revenue FROM sales GROUP BY ALL)
WHERE shop_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY rank <= 3
