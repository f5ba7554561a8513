WITH weekly AS (
    SELECT
        area, date_trunc('week', feed_date)::DATE AS week, product_id, count(*) AS units,
        (round(sum(amount), 2) * 100)::HUGEINT AS cents
    FROM sales WHERE amount IS NOT NULL GROUP BY ALL
),
paired AS (
    SELECT
        coalesce(a.area, b.area) AS area, coalesce(a.week + 7, b.week) AS week_start,
        a.cents AS earlier, b.cents AS later,
        a.cents * (b.units - a.units) AS moved, sign(moved) * ((2 * abs(moved) + a.units) // (2 * a.units)) AS volume
    FROM weekly a
    FULL JOIN weekly b ON a.area = b.area AND a.week + 7 = b.week AND a.product_id IS NOT DISTINCT FROM b.product_id
),
calendar AS (
    SELECT DISTINCT
        area, unnest((SELECT generate_series(min(week) + 7, max(week), INTERVAL 7 DAY) FROM weekly))::DATE AS week_start
    FROM weekly
)
SELECT
    area, week_start,
    sum(coalesce(later, 0) - coalesce(earlier, 0)) / 100 AS revenue_change,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(later - earlier - volume), 0) / 100 AS price_effect,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) / 100 AS gained_revenue,
    coalesce(sum(earlier) FILTER (later IS NULL), 0) / 100 AS dropped_revenue
FROM calendar LEFT JOIN paired USING (area, week_start)
GROUP BY ALL
