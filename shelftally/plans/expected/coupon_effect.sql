WITH coupon_sales AS (
    SELECT
        price,
        CASE WHEN json_type(doc, '$.coupon.code') = 'VARCHAR' THEN doc ->> '$.coupon.code' END AS coupon_code,
        CASE WHEN json_type(doc, '$.coupon.percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.coupon.percent' AS DOUBLE) END AS rate,
        CASE WHEN isfinite(price) AND rate >= 0 AND rate < 100 THEN price * rate / (100 - rate) END AS saved
    FROM purchase_lines
    JOIN (SELECT feed_date, max(received_at) AS received_at FROM purchase_feed GROUP BY ALL)
        USING (feed_date, received_at)
    WHERE json_type(doc, '$.coupon') = 'OBJECT'
)
SELECT
    coupon_code, count(*) AS units, round(sum(TRY_CAST(price AS DECIMAL(28, 6))), 2)::DOUBLE AS revenue,
    sum(saved) AS discount, count(*) - count(saved) AS unvalued_units
FROM coupon_sales GROUP BY ALL
