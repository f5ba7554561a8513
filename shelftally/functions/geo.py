"""Geographic expressions for sales area assignment and coordinate validation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, when

LAT = "location.lat"
LON = "location.lon"

# Five equal-width longitude bands as (name, western bound, eastern bound), in degrees.
# Western bounds are inclusive; eastern bounds are exclusive except in the last band.
AREA_BANDS = (
    ("Area1", -180, -108),
    ("Area2", -108, -36),
    ("Area3", -36, 36),
    ("Area4", 36, 108),
    ("Area5", 108, 180),
)
UNPLACED_AREA = "Area6"
AREAS = (*(name for name, _, _ in AREA_BANDS), UNPLACED_AREA)


def is_valid_longitude(lon_col: str = LON) -> Column:
    """Check whether the longitude is within [-180, 180]. NaN is invalid."""
    return col(lon_col).between(-180, 180)


def is_valid_location(lat_col: str = LAT, lon_col: str = LON) -> Column:
    """Check whether both latitude and longitude are in range."""
    return col(lat_col).between(-90, 90) & is_valid_longitude(lon_col)


def area(lon_col: str = LON) -> Column:
    """Map a longitude to its sales area. Null, NaN and out-of-range values map to `UNPLACED_AREA`."""
    label = when(col(lon_col) > AREA_BANDS[-1][2], UNPLACED_AREA)
    for name, west, _ in reversed(AREA_BANDS):
        label = label.when(col(lon_col) >= west, name)
    return label.otherwise(UNPLACED_AREA)


def area_rule() -> Callable[[float | None], str]:
    """Return a Python version of `area` for `with_label`, as a closure so workers need not import this module."""

    def assign_area(lon: float | None) -> str:
        matching_areas = [
            name
            for name, west, east in AREA_BANDS
            if lon is not None and west <= lon <= east
        ]
        return matching_areas[-1] if matching_areas else UNPLACED_AREA

    return assign_area
