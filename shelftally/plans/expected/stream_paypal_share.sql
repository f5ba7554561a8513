SELECT
    area, to_timestamp((floor(epoch(purchased_at) / 21600) - steps_back) * 21600) AS window_start,
    count(*) AS units, count(*) FILTER (payment_type = 'paypal') AS paypal_units,
    paypal_units / units AS paypal_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM sales WHERE purchased_at IS NOT NULL)
GROUP BY area, window_start
