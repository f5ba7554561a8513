SELECT
    product_id, count(*) AS days,
    round(regr_slope(ln(units), ln(price)), 6) AS elasticity,
    round(regr_intercept(ln(units), ln(price)), 6) AS intercept
FROM going_prices
GROUP BY product_id
HAVING count(*) >= 10 AND max(ln(price)) - min(ln(price)) >= 0.05
