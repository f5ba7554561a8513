SELECT area, count(*) AS purchase_count
FROM sales
WHERE payment_type = 'paypal'
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 1
