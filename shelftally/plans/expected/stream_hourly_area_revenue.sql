SELECT
    area, to_timestamp(floor(epoch(purchased_at) / 3600) * 3600) AS hour_start,
    count(*) AS units, round(sum(amount), 2)::DOUBLE AS revenue
FROM sales
WHERE purchased_at IS NOT NULL
GROUP BY ALL
