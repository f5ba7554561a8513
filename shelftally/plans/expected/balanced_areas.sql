WITH placed AS (
    SELECT lon, amount, row_number() OVER (ORDER BY lon) AS place, count(*) OVER () AS n
    FROM sales WHERE lon BETWEEN -180 AND 180
),
cuts AS (
    SELECT lon AS cut FROM (SELECT *, unnest([1, 2, 3, 4]) AS k FROM placed) WHERE place = (k * n + 4) // 5
)
SELECT band, min(lon) AS min_lon, max(lon) AS max_lon, count(*) AS units, round(sum(amount), 2)::DOUBLE AS revenue
FROM (SELECT *, 1 + (SELECT count(*) FROM cuts WHERE cut < lon) AS band FROM placed)
GROUP BY band
