SELECT
    row_count,
    sign(total) * ((2 * abs(total) // (10000 * nullif(n, 0)) + 1) // 2) / 100 AS average_price,
    (
        SELECT count(DISTINCT (product_id, item_type, price)) FROM sales
        WHERE amount * (SELECT count(amount) FROM sales) > (SELECT sum(amount) FROM sales)
    ) AS above_average_count
FROM (SELECT count(*) AS row_count, (sum(amount) * 1000000)::HUGEINT AS total, count(amount) AS n FROM sales)
