"""Nearest parking hub within a radius, without a cross join.

Hubs are indexed by cube cells of the radius' size in Earth-centred
coordinates: each hub is listed in the 27 cells around its own, and each cell
holds the (small) array of hubs listed in it. A point then needs a single
equi-join on its own cell and a search of that short array. A chord is never
longer than its arc, so no hub within the radius is missed, at the poles and
the antimeridian included.

Spark picks the join by the size in bytes of the cell index: a small one is
broadcast, for a large one adaptive execution splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import cube_cell, haversine_m, neighbour_cells

SNAP_RADIUS_M = 200.0
"""Default snap radius of a trip end to a parking hub, in metres."""


def hub_cells(hubs: DataFrame, radius_m: float = SNAP_RADIUS_M) -> DataFrame:
    """Cell index: one row per cell with the array of hubs that may be within reach.

    ``hubs`` needs station_id, latitude, longitude; hubs without a position
    are left out since no distance to them exists.
    """
    listed = (hubs
              .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select(F.explode(neighbour_cells("latitude", "longitude", radius_m)).alias("cell"),
                      F.struct("station_id", "latitude", "longitude").alias("hub")))
    return listed.groupBy("cell").agg(F.collect_list("hub").alias("hubs"))


def nearest_hub(lat: Column, lon: Column, hubs: Column, radius_m: float) -> Column:
    """Station id of the nearest hub strictly within ``radius_m`` (ties: smaller id)."""
    near = F.filter(
        F.transform(hubs, lambda h: F.struct(
            haversine_m(lat, lon, h["latitude"], h["longitude"]).alias("dist"),
            h["station_id"].alias("station_id"))),
        lambda c: c["dist"] < F.lit(float(radius_m)))
    return F.array_min(near)["station_id"]


def snap_points(points: DataFrame, cells: DataFrame, lat: str, lon: str, out: str,
                radius_m: float = SNAP_RADIUS_M) -> DataFrame:
    """Add column ``out``: the nearest hub to (``lat``, ``lon``) within the radius, or null.

    ``cells`` is the output of :func:`hub_cells` for the same radius. Every input row is kept exactly once.
    """
    cell_col = f"_cell_{out}"
    with_cell = points.withColumn(
        cell_col,
        F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), cube_cell(lat, lon, radius_m)))
    lookup = cells.select(F.col("cell").alias(cell_col), F.col("hubs").alias(f"_hubs_{out}"))
    joined = with_cell.join(lookup, on=cell_col, how="left")
    return (joined
            .withColumn(out, nearest_hub(F.col(lat), F.col(lon), F.col(f"_hubs_{out}"), radius_m))
            .drop(cell_col, f"_hubs_{out}"))

