WITH lifts AS (
    SELECT
        *,
        units * sum(units) OVER ()
            / (sum(units) OVER (PARTITION BY area) * sum(units) OVER (PARTITION BY product_id)) AS lift
    FROM (SELECT area, product_id, count(*) AS units FROM sales WHERE product_id IS NOT NULL GROUP BY ALL)
)
SELECT
    area, row_number() OVER (PARTITION BY area ORDER BY lift DESC, units DESC, product_id) AS rank,
    product_id, units, lift
FROM lifts
WHERE units >= 20
QUALIFY rank <= 5
