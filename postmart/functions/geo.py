"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmart.functions._util import col

# Earth radius in miles, and miles-to-kilometres factor, as the warehouse defines them.
EARTH_RADIUS_MI = 3961
MI_TO_KM = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Haversine distance between two points given in degrees, in 'mi' or 'km'."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = F.radians(col(lat2) - col(lat1))
    dlon = F.radians(col(lon2) - col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = 2 * EARTH_RADIUS_MI * F.asin(F.sqrt(a))
    return miles * MI_TO_KM if unit == "km" else miles
