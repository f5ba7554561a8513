SELECT area, round(sum(amount), 2)::DOUBLE AS revenue FROM sales GROUP BY ALL ORDER BY 2 NULLS LAST, 1 LIMIT 1
