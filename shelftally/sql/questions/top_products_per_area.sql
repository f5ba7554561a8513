-- The :n best sellers of each area.
with counts as (
    select area, product_id, count(1) as purchase_count from purchases_with_area group by all
),
placed as (
    select *, row_number() over best_first as place
    from counts
    window best_first as (partition by area order by purchase_count desc, product_id nulls last)
)
select area, product_id, purchase_count, cast(place as bigint) as rank
from placed
where place <= :n
order by area, rank
