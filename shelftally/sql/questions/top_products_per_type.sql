-- The :n best sellers of each product type.
with counts as (
    select product_id, item_type, count(1) as purchase_count from purchases group by all
),
placed as (
    select *, row_number() over best_first as place
    from counts
    window best_first as (partition by item_type order by purchase_count desc, product_id nulls last)
)
select product_id, item_type, purchase_count, cast(place as bigint) as rank
from placed
where place <= :n
order by item_type nulls last, rank
