-- The :n areas that took least money. An unknown revenue is not a low one, so it ranks last.
-- Prices repeat, so counting them first leaves few to convert into exact decimals. Finite prices
-- too wide for a decimal are added apart.
with per_price as (
    select area, price, count(1) as units from purchases_with_area group by all
),
per_area as (
    select
        area,
        sum(units * try_cast(price as decimal(28, 6))) as exact,
        sum(case when abs(price) < 1e22 then 0 when abs(price) < double('inf') then units * price end) as vast
    from per_price
    group by all
)
select area, cast(round(coalesce(exact, 0), 2) as double) + vast as revenue
from per_area
order by revenue nulls last, area
limit :n
