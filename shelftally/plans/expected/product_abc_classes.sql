WITH ranked AS (
    SELECT
        *, row_number() OVER best_first AS rank, sum(takings) OVER best_first AS held, sum(takings) OVER () AS total
    FROM (SELECT product_id, round(sum(amount), 2) AS takings FROM sales GROUP BY ALL)
    WHERE product_id IS NOT NULL AND takings > 0
    WINDOW best_first AS (ORDER BY takings DESC, product_id)
)
SELECT
    product_id, takings::DOUBLE AS revenue, rank, held::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN 100 * (held - takings) < 80 * total THEN 'A'
        WHEN 100 * (held - takings) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
