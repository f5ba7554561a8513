SELECT
    feed_date,
    units,
    (
        SELECT product_id FROM sales WHERE feed_date = days.feed_date
        GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
    ) AS top_product_id,
    (
        SELECT shop_id FROM sales WHERE feed_date = days.feed_date
        GROUP BY shop_id ORDER BY count(*) DESC, shop_id LIMIT 1
    ) AS top_units_shop_id,
    (
        SELECT shop_id FROM sales WHERE feed_date = days.feed_date
        GROUP BY shop_id ORDER BY round(sum(amount), 2) DESC NULLS LAST, shop_id LIMIT 1
    ) AS top_revenue_shop_id,
    (
        SELECT area FROM sales WHERE feed_date = days.feed_date AND payment_type = 'paypal'
        GROUP BY area ORDER BY count(*) DESC, area LIMIT 1
    ) AS top_paypal_area,
    (
        SELECT area FROM sales WHERE feed_date = days.feed_date
        GROUP BY area ORDER BY round(sum(amount), 2) NULLS LAST, area LIMIT 1
    ) AS lowest_revenue_area,
    CASE WHEN feed_date IN (SELECT feed_date FROM stock) THEN (
        SELECT count(*) FROM stock JOIN demand USING (product_id, feed_date)
        WHERE feed_date = days.feed_date AND quantity < demand.units
    ) END AS short_stock_rows
FROM (SELECT feed_date, count(*) AS units FROM sales GROUP BY ALL) AS days
