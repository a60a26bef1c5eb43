"""Great-circle distance and spatial cell keys, as Spark Columns where not said otherwise."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
"""Radius of the spherical Earth used for every distance, in metres."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1: str | Column, lon1: str | Column,
                lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    Null when any coordinate is null. The inner term is clamped at 1 so that
    rounding never produces ``asin`` of a value above 1 (which is NaN).
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin(F.radians(la2 - la1) / 2), 2)
         + F.cos(F.radians(la1)) * F.cos(F.radians(la2))
         * F.pow(F.sin(F.radians(lo2 - lo1) / 2), 2))
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(clamped)


def distances_m(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """``haversine_m`` for numpy arrays, between every first and every second point."""
    la1, lo1, la2, lo2 = (np.radians(v) for v in (lat1[:, None], lon1[:, None], lat2, lon2))
    a = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(a), 1.0))


def ecef(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres on the sphere used by ``haversine_m``."""
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)


def cube_cell(lat: str | Column, lon: str | Column, size_m: float) -> Column:
    """Integer cube of side ``size_m`` that holds the point, as a struct.

    A chord is never longer than its arc, so two points less than ``size_m``
    apart along the sphere lie in the same or in neighbouring cubes. That makes
    the cell an exact pre-filter for radius joins, with no special case at the
    poles or the antimeridian.
    """
    x, y, z = ecef(lat, lon)
    s = F.lit(float(size_m))
    return F.struct(
        F.floor(x / s).alias("cx"), F.floor(y / s).alias("cy"), F.floor(z / s).alias("cz")
    )


def neighbour_cells(lat: str | Column, lon: str | Column, size_m: float) -> Column:
    """The 27 cubes around (and including) the point's own cube, as an array."""
    x, y, z = ecef(lat, lon)
    s = F.lit(float(size_m))
    cx, cy, cz = F.floor(x / s), F.floor(y / s), F.floor(z / s)
    offsets = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.array(*[
        F.struct((cx + i).alias("cx"), (cy + j).alias("cy"), (cz + k).alias("cz"))
        for i, j, k in offsets
    ])


def grid_cell(value: str | Column, cells_per_degree: int) -> Column:
    """Fixed map-grid index ``floor(value * cells_per_degree)`` as bigint."""
    return F.floor(_col(value) * F.lit(cells_per_degree)).cast("bigint")

