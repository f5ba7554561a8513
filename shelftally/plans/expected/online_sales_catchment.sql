WITH buyers AS (
    SELECT lat, lon, count(*) AS units, sum(amount) AS amount FROM sales
    WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM sites)
        AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY ALL
),
measured AS (
    SELECT units, amount, [
        {'shop_id': site.shop_id, 'km': 2 * 6371 * asin(least(1, sqrt(
            sin(radians(site.lat - lat) / 2) ** 2
            + cos(radians(site.lat)) * cos(radians(lat)) * sin(radians(site.lon - lon) / 2) ** 2
        )))}
        FOR site IN all_sites
    ] AS distances
    FROM (SELECT *, (SELECT list(sites ORDER BY shop_id) FROM sites) AS all_sites FROM buyers)
),
credited AS (
    SELECT units, amount, [way FOR way IN distances IF way.km <= least_km + 1e-6][1] AS chosen
    FROM (SELECT *, list_min([way.km FOR way IN distances]) AS least_km FROM measured)
)
SELECT
    shop_id, coalesce(sum(units), 0)::BIGINT AS online_units, round(sum(amount), 2)::DOUBLE AS online_revenue,
    sum(chosen.km * units) / sum(units) AS mean_km
FROM sites LEFT JOIN credited ON shop_id = chosen.shop_id
GROUP BY shop_id
