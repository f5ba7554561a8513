WITH unfilled AS (
    SELECT product_id, feed_date, amount FROM sales JOIN levels USING (product_id, feed_date)
    QUALIFY row_number() OVER (PARTITION BY product_id, feed_date ORDER BY purchased_at, shop_id, price) > quantity
),
runs AS (
    SELECT
        product_id, min(feed_date) AS first_date, max(feed_date) AS last_date, count(*) AS unfilled_units,
        count(*) - count(amount) AS unpriced_units, round(sum(amount), 2)::DOUBLE AS lost_revenue
    FROM (
        SELECT *, feed_date - dense_rank() OVER (PARTITION BY product_id ORDER BY feed_date)::INT AS run FROM unfilled
    )
    GROUP BY product_id, run
)
SELECT *, row_number() OVER (ORDER BY lost_revenue DESC NULLS LAST, product_id, first_date) AS rank FROM runs
