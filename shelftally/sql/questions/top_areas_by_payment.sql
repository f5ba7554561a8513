-- The :n areas with most purchases paid by :payment_type, spelled exactly.
select area, count(1) as purchase_count
from purchases_with_area
where payment_type = :payment_type
group by all
order by purchase_count desc, area
limit :n
