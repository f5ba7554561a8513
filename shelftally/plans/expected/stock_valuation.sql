WITH prices AS (
    SELECT product_id, feed_date AS price_date, avg(price) AS unit_price
    FROM sales WHERE price > 0 AND isfinite(price) GROUP BY ALL
)
SELECT levels.*, price_date, unit_price, quantity * unit_price AS stock_value
FROM levels ASOF LEFT JOIN prices ON levels.product_id = prices.product_id AND feed_date >= price_date
WHERE quantity > 0
