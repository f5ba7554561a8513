WITH usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM sales WHERE price > 0 AND isfinite(price) GROUP BY product_id
)
SELECT feed_date, product_id, shop_id, price, usual_price
FROM sales JOIN usual USING (product_id)
WHERE isfinite(price) AND price NOT BETWEEN usual_price / 4 AND usual_price * 4
