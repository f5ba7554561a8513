SELECT sign(total) * ((2 * abs(total) // (10000 * nullif(n, 0)) + 1) // 2) / 100 AS average_price
FROM (SELECT (sum(amount) * 1000000)::HUGEINT AS total, count(amount) AS n FROM sales)
