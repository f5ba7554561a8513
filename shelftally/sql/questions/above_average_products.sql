-- Each distinct product, type and price above the mean price.
-- The test multiplies instead of dividing, and the mean is cut to three decimals before it is
-- rounded, so neither can be off by a rounding error. Finite prices too wide for a decimal are added
-- apart, in units of 2^64 so that their sum cannot overflow; unless they cancel, doubles decide.
with per_price as (
    select price, count(1) as copies from purchases where abs(price) < double('inf') group by price
),
totals as (
    select
        coalesce(sum(try_cast(price as decimal(28, 6)) * copies), 0) as takings,
        sum(if(abs(price) < 1e22, 0, price / power(2, 64) * copies)) / sum(copies) * power(2, 64) as vast_mean,
        sum(copies) as units,
        min(price) as lowest
    from per_price
),
figures as (
    select *, cast(round((takings - takings % (units * 0.001)) / units, 2) as double) + vast_mean as average_price
    from totals
),
compared as (
    select product_id, item_type, price, (select struct(*) from figures) as overall from purchases
)
select distinct product_id, item_type, price, overall.average_price
from compared
where price >= overall.average_price - 0.01 and case
    when overall.vast_mean = 0 and abs(price) < 1e22
        then try_cast(price as decimal(28, 6)) * overall.units > overall.takings
    else price > greatest(overall.average_price, overall.lowest) and price < double('inf')
end
order by price, product_id nulls last, item_type nulls last
