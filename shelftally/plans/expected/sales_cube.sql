SELECT
    grouping(area, item_type, payment_type) AS rolled_up, area, item_type, payment_type,
    count(*) AS units, round(sum(amount), 2)::DOUBLE AS revenue
FROM sales
GROUP BY CUBE (area, item_type, payment_type)
HAVING count(*) > 0
