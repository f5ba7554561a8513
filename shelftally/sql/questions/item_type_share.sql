-- Each product type's percentage of the units sold. Whole-number division rounds halves up exactly.
with per_type as (
    select item_type, count(1) as units from purchases group by all
),
with_total as (
    select *, (select sum(units) from per_type) as all_units from per_type
)
select item_type, ((20000 * units + all_units) div (2 * all_units)) / 100 as purchase_percentage
from with_total
order by units desc, item_type nulls last
