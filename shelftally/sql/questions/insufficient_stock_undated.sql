-- The stock check for one snapshot and its purchases, read from files that carry no feed date.
-- The last group key changes no group. It gives the demand its own shuffle, so that Spark can split a skewed join.
with demand as (
    select product_id, count(1) as purchases_made
    from purchases
    group by product_id, product_id is null
)
select product_id, quantity as quantity_in_stock, purchases_made
from stock
join demand using (product_id)
where quantity < purchases_made
