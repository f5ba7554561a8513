WITH steps AS (
    SELECT
        product_id, feed_date, greatest(quantity, 0) AS held,
        lag(feed_date) OVER history AS since, lag(greatest(quantity, 0), 1, 0) OVER history AS held_before
    FROM levels WINDOW history AS (PARTITION BY product_id ORDER BY feed_date)
),
receipts AS (
    SELECT *, greatest(held - greatest(held_before - (
        SELECT coalesce(sum(units), 0) FROM demand
        WHERE demand.product_id = steps.product_id AND demand.feed_date >= since AND demand.feed_date < steps.feed_date
    ), 0), 0) AS received
    FROM steps
)
SELECT
    product_id, feed_date AS received_on, first(feed_date) OVER newest AS snapshot_date,
    greatest(least(received, first(held) OVER newest - sum(received) OVER newest + received), 0)::BIGINT
        AS remaining_units,
    snapshot_date - received_on AS age_days
FROM receipts WINDOW newest AS (PARTITION BY product_id ORDER BY feed_date DESC)
QUALIFY remaining_units > 0
