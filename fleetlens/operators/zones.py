"""Geofencing zones: which rule holds at a point.

A zone is a multi-polygon with rules. Each city system's zones form one small array that
its reports are joined with; a zone's bounding box is tested before its outline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edges(ring: Column) -> Column:
    """A ring's edges as structs of two points; x is the longitude."""
    return F.zip_with(F.slice(ring, F.lit(1), F.greatest(F.size(ring) - 1, F.lit(0))),
                      F.slice(ring, F.lit(2), F.greatest(F.size(ring) - 1, F.lit(0))),
                      lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"),
                                            b[0].alias("x2"), b[1].alias("y2")))


def current_zones(geofencing_polls: DataFrame) -> DataFrame:
    """Per system, the zones of its newest document (greatest poll_file) in document order.

    Columns: system_id and ``zones``, an array of (name, rules, polygons, bounding box);
    each polygon is a list of rings, and each ring a list of edges.
    """
    newest = (geofencing_polls.groupBy("system_id")
              .agg(F.max_by("data", "poll_file").alias("data"))
              .select("system_id", F.col("data.geofencing_zones.features").alias("features")))

    def zone(f: Column) -> Column:
        polygons = f["geometry"]["coordinates"]
        outline = F.flatten(F.transform(polygons, lambda p: F.get(p, F.lit(0))))
        xs, ys = F.transform(outline, lambda q: q[0]), F.transform(outline, lambda q: q[1])
        return F.struct(
            f["properties"]["name"].alias("name"), f["properties"]["rules"].alias("rules"),
            F.transform(polygons, lambda p: F.transform(p, _edges)).alias("polygons"),
            F.array_min(xs).alias("west"), F.array_max(xs).alias("east"),
            F.array_min(ys).alias("south"), F.array_max(ys).alias("north"))

    return newest.select("system_id", F.transform("features", zone).alias("zones"))


def boxes_closed_to_riding(zones: Column) -> Column:
    """The bounding boxes of the zones that have a rule against riding through them."""
    closed = F.filter(zones, lambda z: F.exists(z["rules"], lambda r: ~r["ride_through_allowed"]))
    return F.transform(closed, lambda z: F.struct(*[z[side].alias(side) for side in ("west", "east", "south", "north")]))


def in_box(zone: Column, lat: Column, lon: Column) -> Column:
    """Whether a point lies in the bounding box of a zone."""
    return (lon >= zone["west"]) & (lon <= zone["east"]) & (lat >= zone["south"]) & (lat <= zone["north"])


def _on_edge(edges: Column, x: Column, y: Column) -> Column:
    return F.exists(edges, lambda e: (
        (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
        & ((e["x2"] - e["x1"]) * (y - e["y1"]) == (e["y2"] - e["y1"]) * (x - e["x1"]))))


def _within(edges: Column, x: Column, y: Column) -> Column:
    """True when a ray from the point to the east crosses the ring an odd number of times."""
    crossed = F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & (
        x < e["x1"] + (e["x2"] - e["x1"]) * F.try_divide(y - e["y1"], e["y2"] - e["y1"])))
    return F.size(crossed) % 2 == 1


def _holds(polygon: Column, x: Column, y: Column) -> Column:
    """True for points inside the outline and outside the holes; every edge belongs to the polygon."""
    outline = F.get(polygon, F.lit(0))
    holes = F.slice(polygon, F.lit(2), F.greatest(F.size(polygon), F.lit(1)))
    return F.coalesce(
        (_within(outline, x, y) | _on_edge(outline, x, y))
        & ~F.exists(holes, lambda h: _within(h, x, y) & ~_on_edge(h, x, y)), F.lit(False))


def deciding_rule(zones: Column, lat: Column, lon: Column, vehicle_type_id: Column) -> Column:
    """The first rule, in document order, that applies to the vehicle type at the point, or null.

    The struct holds the zone's ``name`` and the ``rule``. A rule without types applies to all.
    """
    here = F.filter(zones, lambda z: in_box(z, lat, lon) & F.exists(z["polygons"], lambda p: _holds(p, lon, lat)))

    def applicable(z: Column) -> Column:
        rules = F.filter(z["rules"], lambda r: r["vehicle_type_id"].isNull() | F.coalesce(
            F.array_contains(r["vehicle_type_id"], vehicle_type_id), F.lit(False)))
        return F.transform(rules, lambda r: F.struct(z["name"].alias("name"), r.alias("rule")))

    with_rules = F.filter(here, lambda z: z["rules"].isNotNull())
    return F.get(F.flatten(F.transform(with_rules, applicable)), F.lit(0))
