WITH overall AS (SELECT (sum(amount) * 1000000)::HUGEINT AS total, count(amount) AS n FROM sales),
answers AS (
    (
        SELECT 'top_products' AS question, product_id, count(*)::DOUBLE AS value
        FROM sales GROUP BY product_id ORDER BY value DESC, product_id LIMIT 10
    )
    UNION ALL BY NAME
    SELECT
        'item_type_share' AS question, item_type,
        (20000 * count(*) // (SELECT count(*) FROM sales) + 1) // 2 / 100 AS value
    FROM sales GROUP BY item_type
    UNION ALL BY NAME
    SELECT
        'top_products_per_type' AS question, item_type, product_id, count(*) AS value,
        row_number() OVER (PARTITION BY item_type ORDER BY count(*) DESC, product_id)::DOUBLE AS detail
    FROM sales GROUP BY item_type, product_id QUALIFY detail <= 3
    UNION ALL BY NAME
    SELECT DISTINCT
        'above_average_products' AS question, product_id, item_type, price AS value,
        (SELECT sign(total) * ((2 * abs(total) // (10000 * nullif(n, 0)) + 1) // 2) / 100 FROM overall) AS detail
    FROM sales WHERE (amount * 1000000)::HUGEINT * (SELECT n FROM overall) > (SELECT total FROM overall)
    UNION ALL BY NAME (
        SELECT 'top_shops_by_units' AS question, shop_id, count(*) AS value
        FROM sales GROUP BY shop_id ORDER BY value DESC, shop_id LIMIT 1
    )
    UNION ALL BY NAME (
        SELECT 'top_shops_by_revenue' AS question, shop_id, round(sum(amount), 2)::DOUBLE AS value
        FROM sales GROUP BY shop_id ORDER BY value DESC NULLS LAST, shop_id LIMIT 1
    )
    UNION ALL BY NAME (
        SELECT 'top_areas_by_payment' AS question, area, count(*) AS value
        FROM sales WHERE payment_type = 'paypal' GROUP BY area ORDER BY value DESC, area LIMIT 1
    )
    UNION ALL BY NAME
    SELECT
        'top_products_per_area' AS question, area, product_id, count(*) AS value,
        row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, product_id) AS detail
    FROM sales GROUP BY area, product_id QUALIFY detail <= 3
    UNION ALL BY NAME (
        SELECT 'lowest_revenue_areas' AS question, area, round(sum(amount), 2)::DOUBLE AS value
        FROM sales GROUP BY area ORDER BY value NULLS LAST, area LIMIT 1
    )
    UNION ALL BY NAME
    SELECT 'insufficient_stock' AS question, feed_date, product_id, units AS value, quantity AS detail
    FROM stock JOIN demand USING (product_id, feed_date) WHERE quantity < units
)
SELECT feed_date, question, product_id, item_type, shop_id, area, value, detail FROM answers
