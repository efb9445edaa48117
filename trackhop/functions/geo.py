"""Great-circle geometry as Spark column expressions (JVM-side, codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371000.0
# One international foot in metres; track altitudes are in feet.
FEET_TO_M = 0.3048


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees.

    ``h`` is clamped to [0, 1] so rounding near the antipodes cannot take the
    square root of a negative number.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def distance_3d_m(distance_m: Column, climb_m: Column) -> Column:
    """Length of a hop including the height difference (both in metres)."""
    return F.sqrt(distance_m * distance_m + climb_m * climb_m)
