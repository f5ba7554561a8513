SELECT
    shop_id,
    count(*) AS units,
    count(*) FILTER (feed_date > utc_day) AS late_units,
    count(*) FILTER (feed_date < utc_day) AS early_units,
    count(*) FILTER (utc_day IS NULL) AS untimed_units,
    max(feed_date - utc_day) AS max_delay_days
FROM sales
GROUP BY shop_id
