WITH entries AS (
    SELECT 'purchases' AS feed, feed_date, epoch_us(received_at) AS received FROM purchase_feed
    UNION ALL SELECT 'stock', feed_date, epoch_us(received_at) FROM stock_feed
    UNION ALL SELECT 'purchases', feed_date, NULL FROM purchases
    UNION ALL SELECT 'stock', feed_date, NULL FROM stock
),
calendar AS (
    SELECT feed, unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS feed_date
    FROM entries GROUP BY feed
),
days AS (
    SELECT
        feed, feed_date,
        count(known) FILTER (received IS NULL) AS loaded_rows,
        count(DISTINCT received) AS deliveries,
        count(*) FILTER (received = latest) AS latest_lines,
        max(received) AS latest
    FROM calendar
    LEFT JOIN (SELECT *, 1 AS known, max(received) OVER (PARTITION BY feed, feed_date) AS latest FROM entries)
        USING (feed, feed_date)
    GROUP BY feed, feed_date
)
SELECT
    * EXCLUDE latest,
    CASE
        WHEN deliveries = 0 AND loaded_rows = 0 THEN 'missing'
        WHEN deliveries = 0 THEN 'loaded'
        WHEN deliveries > 1 OR loaded_rows > 0 THEN 'resent'
        WHEN latest > epoch_us(feed_date + INTERVAL 48 HOUR) THEN 'late'
        ELSE 'on_time'
    END AS status
FROM days
