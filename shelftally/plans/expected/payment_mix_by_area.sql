SELECT *, (20000 * units // sum(units) OVER (PARTITION BY area) + 1) // 2 / 100 AS percentage
FROM (
    SELECT area, coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment, count(*) AS units
    FROM sales GROUP BY ALL
)
