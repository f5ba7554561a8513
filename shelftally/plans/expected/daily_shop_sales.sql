SELECT
    coalesce(utc_day, feed_date) AS sale_date, shop_id, item_type,
    count(*) AS units, round(sum(amount), 2)::DOUBLE AS revenue
FROM sales
GROUP BY ALL
