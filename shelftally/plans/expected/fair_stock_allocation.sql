WITH requests AS (
    SELECT
        feed_date, product_id, shop_id, quantity,
        row_number() OVER (PARTITION BY product_id, feed_date, shop_id) AS nth_of_shop
    FROM sales JOIN shortages USING (product_id, feed_date)
),
dealt AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, feed_date ORDER BY nth_of_shop, shop_id) AS turn
    FROM requests
)
SELECT feed_date, product_id, shop_id, count(*) AS demanded, count(*) FILTER (turn <= quantity) AS allocated
FROM dealt
GROUP BY feed_date, product_id, shop_id
