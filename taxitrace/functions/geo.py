"""Great-circle distance as a native column expression.

The distance is the spherical form of Vincenty's formula, which stays
accurate for both tiny and near-antipodal arcs:

    N = sqrt((cos p2 * sin dl)^2 + (cos p1 * sin p2 - sin p1 * cos p2 * cos dl)^2)
    D = sin p1 * sin p2 + cos p1 * cos p2 * cos dl
    km = R * atan2(N, D)

with p = latitude and l = longitude in radians.  ``fold_obtuse=True`` uses
``atan2(N, |D|)`` instead, which reproduces trip tables written by the older
jobs: arcs above a quarter circle fold back (antipodes come out 0 km apart).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km used by every stored trip length.
EARTH_RADIUS_KM = 6372.0


def great_circle_km(
    lon1: Column,
    lat1: Column,
    lon2: Column,
    lat2: Column,
    *,
    fold_obtuse: bool = False,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Kilometres between two points given in degrees; null if any input is null."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dl = F.radians(lon2) - F.radians(lon1)
    sin_p1, cos_p1 = F.sin(p1), F.cos(p1)
    sin_p2, cos_p2 = F.sin(p2), F.cos(p2)
    cos_dl = F.cos(dl)
    east = cos_p2 * F.sin(dl)
    north_part = cos_p1 * sin_p2 - sin_p1 * cos_p2 * cos_dl
    north = F.sqrt(east * east + north_part * north_part)
    dot = sin_p1 * sin_p2 + cos_p1 * cos_p2 * cos_dl
    if fold_obtuse:
        dot = F.abs(dot)
    return F.lit(radius_km) * F.atan2(north, dot)
