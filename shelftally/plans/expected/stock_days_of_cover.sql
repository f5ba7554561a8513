SELECT *, 7 * greatest(quantity, 0)::DOUBLE / nullif(recent_units, 0) AS days_of_cover
FROM (
    SELECT levels.*, coalesce(sum(units), 0)::BIGINT AS recent_units
    FROM levels
    LEFT JOIN demand
        ON demand.product_id = levels.product_id AND levels.feed_date - demand.feed_date BETWEEN 1 AND 7
    GROUP BY ALL
)
