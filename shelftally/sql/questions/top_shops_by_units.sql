-- The :n shops that sold most units.
select shop_id, count(1) as total_sales
from purchases
group by all
order by total_sales desc, shop_id nulls last
limit :n
