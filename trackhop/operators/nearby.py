"""Points near each other on the globe, found by joins on the cells of a grid.

The grid is cut through space, not through degrees, so poles and the 180th
meridian need no special care. Its axes are measured in *reaches*: two points
within reach of each other differ by at most 1 on every axis.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackhop.functions import EARTH_RADIUS_M

# Side of a cell in reaches. Wider cells spread a point over fewer cells but compare more points.
SIDE = 4
# Distances are compared as whole millimetres, so points this much farther apart can still be within reach.
ROUNDING_M = 0.001


def place_axes(lat: Column, lon: Column, reach_m: float) -> dict[str, Column]:
    """The point's place in space, in reaches of ``reach_m`` metres from the middle of the globe."""
    phi, lam, radius = F.radians(lat), F.radians(lon), F.lit(EARTH_RADIUS_M / (reach_m + ROUNDING_M))
    return {
        "_x": radius * F.cos(phi) * F.cos(lam),
        "_y": radius * F.cos(phi) * F.sin(lam),
        "_z": radius * F.sin(phi),
    }


def time_axis(ts_ms: Column, reach_ms: int) -> dict[str, Column]:
    """The time in reaches of ``reach_ms``."""
    return {"_t": ts_ms / F.lit(reach_ms + 1.0)}


def in_cell(points: DataFrame, axes: Mapping[str, Column], side: float = SIDE) -> DataFrame:
    """Add the cell that each point lies in, one column for each axis."""
    return points.withColumns({name: F.floor(axis / side) for name, axis in axes.items()})


def in_cells_around(points: DataFrame, axes: Mapping[str, Column]) -> DataFrame:
    """Each point once for every cell in which points within its reach can lie: one or two along each axis."""
    return reduce(
        lambda df, axis: df.withColumn(
            axis[0], F.explode(F.sequence(F.floor((axis[1] - 1) / SIDE), F.floor((axis[1] + 1) / SIDE)))
        ),
        axes.items(),
        points,
    )
