SELECT
    feed_date, line,
    count(*) FILTER (received_at = earliest) AS first_count,
    count(*) FILTER (received_at = latest) AS latest_count
FROM (
    SELECT *, min(received_at) OVER same_day AS earliest, max(received_at) OVER same_day AS latest
    FROM purchase_feed
    WINDOW same_day AS (PARTITION BY feed_date)
)
GROUP BY feed_date, line
HAVING first_count <> latest_count
