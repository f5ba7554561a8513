WITH steps AS (
    SELECT
        product_id, feed_date AS from_date, lead(feed_date) OVER history AS to_date,
        quantity AS opening, lead(quantity) OVER history AS closing
    FROM levels
    WINDOW history AS (PARTITION BY product_id ORDER BY feed_date)
)
SELECT *, closing - opening + units_sold AS unexplained
FROM (
    SELECT steps.*, coalesce(sum(units), 0)::BIGINT AS units_sold
    FROM steps
    LEFT JOIN demand ON demand.product_id = steps.product_id AND feed_date >= from_date AND feed_date < to_date
    GROUP BY ALL
)
WHERE unexplained <> 0
