-- Every purchase with its sales area: five bands of 72 degrees, and a sixth area for the unplaced.
select
    *,
    case
        when (location.lon between -180 and 180) is not true then 'Area6'
        when location.lon < -108 then 'Area1'
        when location.lon < -36 then 'Area2'
        when location.lon < 36 then 'Area3'
        when location.lon < 108 then 'Area4'
        else 'Area5'
    end as area
from purchases
