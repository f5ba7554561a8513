WITH timed AS (
    SELECT
        shop_id, purchased_at, amount,
        epoch_us(purchased_at) - lag(epoch_us(purchased_at)) OVER (PARTITION BY shop_id ORDER BY purchased_at)
            AS silence
    FROM sales
    WHERE shop_id IS NOT NULL AND purchased_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 7200000000) OVER (PARTITION BY shop_id ORDER BY purchased_at) AS spell
    FROM timed
)
SELECT
    shop_id, min(purchased_at) AS first_at, max(purchased_at) AS last_at,
    count(*) AS units, round(sum(amount), 2)::DOUBLE AS revenue
FROM numbered
GROUP BY shop_id, spell
