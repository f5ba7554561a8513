WITH calendar AS (
    SELECT
        area,
        unnest((SELECT generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY) FROM sales))::DATE
            AS feed_date
    FROM (SELECT DISTINCT area FROM sales)
),
days AS (
    SELECT area, feed_date, coalesce(round(sum(amount), 2), 0) AS takings
    FROM calendar LEFT JOIN sales USING (area, feed_date)
    GROUP BY ALL
)
SELECT
    area, feed_date, takings::DOUBLE AS revenue,
    (sum(takings) OVER (PARTITION BY area ORDER BY feed_date ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (takings - lag(takings, 7) OVER (PARTITION BY area ORDER BY feed_date))::DOUBLE AS week_change
FROM days
