-- The :n products with most units sold.
select product_id, count(1) as total_purchases
from purchases
group by all
order by total_purchases desc, product_id nulls last
limit :n
