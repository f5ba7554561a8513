SELECT item_type, (20000 * count(*) // (SELECT count(*) FROM sales) + 1) // 2 / 100 AS purchase_percentage
FROM sales
GROUP BY item_type
ORDER BY count(*) DESC, item_type NULLS LAST
