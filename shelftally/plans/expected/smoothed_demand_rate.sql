WITH days AS (
    SELECT
        product_id, units, coalesce(feed_date - lag(feed_date) OVER history, 1) AS gap,
        CASE WHEN row_number() OVER history = 1 THEN 1 ELSE 0.1 END
            * pow(0.9, count(*) OVER (PARTITION BY product_id) - row_number() OVER history) AS weight
    FROM demand
    WINDOW history AS (PARTITION BY product_id ORDER BY feed_date)
)
SELECT
    product_id, count(*) AS selling_days, sum(weight * units) AS smoothed_units,
    sum(weight * gap) AS smoothed_gap, smoothed_units / smoothed_gap AS daily_rate
FROM days
GROUP BY product_id
