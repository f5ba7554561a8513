WITH sums AS (
    SELECT *, sum(total) OVER same_type AS type_total, sum(n) OVER same_type AS type_n
    FROM (
        SELECT item_type, product_id, (sum(amount) * 1000000)::HUGEINT AS total, count(*) AS n
        FROM sales WHERE amount IS NOT NULL GROUP BY ALL
    )
    WINDOW same_type AS (PARTITION BY item_type)
)
SELECT
    item_type, product_id,
    sign(total) * ((2 * abs(total) // (10000 * n) + 1) // 2) / 100 AS product_average,
    sign(type_total) * ((2 * abs(type_total) // (10000 * type_n) + 1) // 2) / 100 AS type_average
FROM sums
WHERE total * type_n > type_total * n
