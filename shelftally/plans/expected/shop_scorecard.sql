SELECT
    *,
    row_number() OVER (ORDER BY units DESC, shop_id) AS units_rank,
    row_number() OVER (ORDER BY revenue DESC NULLS LAST, shop_id) AS revenue_rank
FROM (
    SELECT
        shop_id, count(*) AS units, round(sum(amount), 2)::DOUBLE AS revenue,
        count(DISTINCT product_id) AS products,
        count(*) FILTER (payment_type = 'paypal') / count(*) AS paypal_share
    FROM sales
    WHERE shop_id IS NOT NULL
    GROUP BY shop_id
)
