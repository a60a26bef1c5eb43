"""Hub snapping: radius edge cases, tie rule, and the cell join against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetlens.functions.geo import EARTH_RADIUS_M
from fleetlens.operators.spatial import hub_cells, snap_points
from fleetlens.plans.gold import mart_station_od_flows_hourly

HUBS = "station_id string, latitude double, longitude double"
POINTS = "pid int, lat double, lon double"
DEG_M = EARTH_RADIUS_M * math.pi / 180


def snap(spark, points, hubs, radius=200.0):
    cells = hub_cells(spark.createDataFrame(hubs, HUBS), radius)
    df = snap_points(spark.createDataFrame(points, POINTS), cells, "lat", "lon", "hub", radius)
    return {r.pid: r.hub for r in df.collect()}


def test_radius_is_strict_and_ties_go_to_smaller_id(spark):
    hubs = [("h1", 50.0 + 199 / DEG_M, 19.9), ("h9", 50.0, 19.9 + 0.01),
            ("h8", 50.0, 19.9 + 0.01), ("h5", 50.2 + 201 / DEG_M, 19.9)]
    points = [(1, 50.0, 19.9), (2, 50.0, 19.91), (3, 50.2, 19.9), (4, None, 19.9)]
    assert snap(spark, points, hubs) == {1: "h1", 2: "h8", 3: None, 4: None}


def test_poles_and_antimeridian(spark):
    hubs = [("north", 89.9999, 10.0), ("dateline", 10.0, 179.9995)]
    points = [(1, 89.9999, -170.0), (2, 10.0, -179.9995)]
    assert snap(spark, points, hubs) == {1: "north", 2: "dateline"}


def brute_force(points, hubs, radius):
    def dist(a, b, c, d):
        h = (math.sin(math.radians(c - a) / 2) ** 2 + math.cos(math.radians(a))
             * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2)
        return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))
    out = {}
    for pid, lat, lon in points:
        near = sorted((dist(lat, lon, hl, ho), sid) for sid, hl, ho in hubs
                      if dist(lat, lon, hl, ho) < radius)
        out[pid] = near[0][1] if near else None
    return out


@pytest.mark.parametrize("seed", [7, 8])
def test_cell_join_equals_cross_join(spark, seed):
    rng = random.Random(seed)
    hubs = [(f"h{i:03d}", 50.0 + rng.random() * 0.02, 19.9 + rng.random() * 0.03)
            for i in range(120)]
    points = [(i, 50.0 + rng.random() * 0.02, 19.9 + rng.random() * 0.03) for i in range(800)]
    assert snap(spark, points, hubs) == brute_force(points, hubs, 200.0)


def test_flows_drop_unsnapped_and_same_hub_rides(spark):
    t = dt.datetime(2026, 10, 24, 10, 5)
    trips = spark.createDataFrame([
        ("a", 50.0, 19.9, 50.01, 19.9, t, t, 5, 1000.0),   # h1 -> h2
        ("b", 50.0, 19.9, 50.0, 19.9005, t, t, 5, 60.0),   # h1 -> h1: dropped
        ("c", 50.0, 19.9, 51.0, 19.9, t, t, 5, 9000.0),    # end unsnapped: dropped
        ("d", 50.0, 19.9, 50.01, 19.9, t, t, 5, 3000.0),   # h1 -> h2
    ], "vehicle_id string, start_lat double, start_lon double, end_lat double, end_lon double, "
       "departed_at timestamp_ntz, arrived_at timestamp_ntz, duration_min bigint, "
       "distance_m double")
    hubs = spark.createDataFrame([("h1", 50.0, 19.9), ("h2", 50.01, 19.9)], HUBS)
    rows = mart_station_od_flows_hourly(trips, hubs).collect()
    assert [(r.start_station_id, r.end_station_id, r.trips_count, r.avg_distance_m)
            for r in rows] == [("h1", "h2", 2, 2000.0)]


def test_rebalancing_picks_the_nearest_donor_of_the_same_hour(spark):
    from fleetlens.plans.analytics import hub_rebalancing_moves
    h1, h2 = dt.datetime(2026, 10, 24, 10), dt.datetime(2026, 10, 24, 11)
    util = spark.createDataFrame([
        ("need", h1, 1.0, 0), ("near_a", h1, 0.0, 6), ("near_b", h1, 0.0, 9),
        ("far", h1, 0.0, 20), ("need", h2, 0.6, 0), ("near_a", h2, 0.0, 2),
        ("lonely", h1, 0.9, 0)],
        "station_id string, hour timestamp_ntz, empty_share double, min_bikes_available bigint")
    hubs = spark.createDataFrame([
        ("need", 50.0, 19.9), ("near_a", 50.0 + 500 / DEG_M, 19.9),
        ("near_b", 50.0 - 500 / DEG_M, 19.9), ("far", 50.0 + 1001 / DEG_M, 19.9),
        ("lonely", 51.0, 19.9)], HUBS)
    got = {(r.station_id, r.hour): (r.donor_station_id, r.spare_vehicles)
           for r in hub_rebalancing_moves(util, hubs).collect()}
    assert got == {("need", h1): ("near_a", 6), ("need", h2): (None, None),
                   ("lonely", h1): (None, None)}
