-- The :n shops that took most money. The cast makes the sum exact; finite prices too wide for it are added apart.
with per_shop as (
    select
        shop_id,
        sum(try_cast(price as decimal(28, 6))) as exact,
        sum(case when abs(price) < 1e22 then 0 when abs(price) < double('inf') then price end) as vast
    from purchases
    group by all
)
select shop_id, cast(round(coalesce(exact, 0), 2) as double) + vast as revenue
from per_shop
order by revenue desc nulls last, shop_id nulls last
limit :n
