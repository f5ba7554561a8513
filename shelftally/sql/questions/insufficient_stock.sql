-- The stock rows whose quantity is below the product's units sold on the same day.
-- The last group key changes no group. It gives the demand its own shuffle, so that Spark can split a skewed join.
with demand as (
    select feed_date, product_id, count(1) as purchases_made
    from purchases
    group by feed_date, product_id, product_id is null
)
select feed_date, product_id, quantity as quantity_in_stock, purchases_made
from stock
join demand using (feed_date, product_id)
where quantity < purchases_made
