SELECT shop_id, round(sum(amount), 2)::DOUBLE AS revenue
FROM sales
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST
LIMIT 1
