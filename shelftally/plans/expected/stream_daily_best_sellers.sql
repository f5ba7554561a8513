SELECT
    sale_date, row_number() OVER (PARTITION BY sale_date ORDER BY units DESC, product_id NULLS LAST) AS rank,
    product_id, units
FROM (SELECT utc_day AS sale_date, product_id, count(*) AS units FROM sales GROUP BY ALL)
WHERE sale_date IS NOT NULL
QUALIFY rank <= 10
