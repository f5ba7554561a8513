WITH overall AS (SELECT (sum(amount) * 1000000)::HUGEINT AS total, count(amount) AS n FROM sales)
SELECT DISTINCT
    product_id, item_type, price,
    (SELECT sign(total) * ((2 * abs(total) // (10000 * nullif(n, 0)) + 1) // 2) / 100 FROM overall)
        AS average_price
FROM sales
WHERE (amount * 1000000)::HUGEINT * (SELECT n FROM overall) > (SELECT total FROM overall)
ORDER BY price, product_id NULLS LAST, item_type NULLS LAST
