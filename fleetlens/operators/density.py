"""Clusters of densely lying points, of any shape (DBSCAN), without comparing all pairs.

Points are put into cubes so small that any two points in one are neighbours. Where a cube has enough
points, all of them are dense. Only the few points of other cubes count their neighbours one by one. All dense
points of a cube are in one cluster, so clusters are found as connected cubes: two cubes are
connected when some dense point of one is a neighbour of one in the other, and the search stops at the first.

Equal positions are handled once, so a cube has at most as many positions as the coordinates' precision allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import cube_cell, haversine_m, neighbour_cells
from fleetlens.operators.graph import components
from fleetlens.sources.warehouse import settled


def _near(points: DataFrame, others: DataFrame, reach_m: float) -> DataFrame:
    """Each of ``points`` with those of ``others`` (o_lat, o_lon, ...) within reach, and their distance."""
    listed = points.withColumn("cell", F.explode(neighbour_cells("lat", "lon", reach_m * 1.001)))
    placed = others.withColumn("cell", cube_cell("o_lat", "o_lon", reach_m * 1.001))
    return (listed.join(placed, "cell").drop("cell").withColumn("far", haversine_m("lat", "lon", "o_lat", "o_lon"))
            .where(F.col("far") <= reach_m))


def _connected(dense: DataFrame, reach_m: float) -> DataFrame:
    """Links (a, b) between the smallest ids of cubes of dense points."""
    cubes = settled(dense.groupBy("cube").agg(F.min("id").alias("id"), F.collect_list(F.struct("lat", "lon")).alias("places")))
    steps = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    c = F.col("cube")
    around = F.array(*(F.struct((c["cx"] + i).alias("cx"), (c["cy"] + j).alias("cy"), (c["cz"] + k).alias("cz")) for i, j, k in steps))
    pairs = (cubes.select(F.col("id").alias("a"), F.col("places").alias("here"), F.explode(around).alias("cube"))
             .join(cubes.select("cube", F.col("id").alias("b"), F.col("places").alias("there")), "cube"))
    touch = F.exists("here", lambda p: F.exists("there", lambda q: haversine_m(p["lat"], p["lon"], q["lat"], q["lon"]) <= reach_m))
    return pairs.where(touch).select("a", "b")


def dense_clusters(points: DataFrame, reach_m: float, least: int) -> DataFrame:
    """``points`` (id, lat, lon) with their ``cluster``, for those that have one; ids are unique.

    Points at most ``reach_m`` apart are neighbours, and each is its own. A point with ``least`` neighbours is dense; dense
    neighbours share a cluster, named by its smallest dense id. Other points join their nearest dense
    neighbour, of equally near ones that with the smaller id. Points without a position have no cluster.
    """
    points = points.where("lat is not null and lon is not null")
    places = points.groupBy("lat", "lon").agg(F.min("id").alias("id"), F.count("*").alias("n")).withColumn("cube", cube_cell("lat", "lon", reach_m * 0.577))
    full = places.groupBy("cube").agg(F.sum("n").alias("in_cube")).where(F.col("in_cube") >= least).select("cube", F.lit(True).alias("full"))
    places = settled(places.join(full, "cube", "left"))
    thin = places.where("full is null").select("lat", "lon", "id", "cube")
    others = places.select(F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), "n")
    counted = settled(_near(thin, others, reach_m).groupBy("lat", "lon", "id", "cube").agg((F.sum("n") >= least).alias("dense")))

    dense = settled(places.where("full").select("lat", "lon", "id", "cube").unionByName(counted.where("dense").drop("dense")))
    parts = components(_connected(dense, reach_m))
    named = dense.groupBy("cube").agg(F.min("id").alias("node")).join(parts, "node", "left").select("cube", F.coalesce("component", "node").alias("cluster"))
    dense = settled(dense.join(named, "cube").select("lat", "lon", "id", "cluster"))
    core = dense.select(F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), F.col("id").alias("o_id"), "cluster")
    border = (_near(counted.where("not dense").select("lat", "lon"), core, reach_m).groupBy("lat", "lon")
              .agg(F.min_by("cluster", F.struct("far", "o_id")).alias("cluster")))
    return points.join(dense.select("lat", "lon", "cluster").unionByName(border), ["lat", "lon"])
