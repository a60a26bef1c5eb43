"""Ride reconstruction on small hand-built tracks, and against a brute-force version."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_M
from fleetlens.operators.tracks import number_islands
from fleetlens.plans.silver import fct_vehicle_trips

SCHEMA = ("vehicle_id string, measured_at timestamp_ntz, lat double, lon double, "
          "is_disabled boolean, is_reserved boolean")
BASE = dt.datetime(2026, 9, 13, 11, 46, 40)  # poll 0 = epoch 1789300000 on the UTC clock
M_PER_DEG = 111_320.0


def poll_time(p: int, step_s: int = 60) -> dt.datetime:
    return BASE + dt.timedelta(seconds=step_s * p)


def east(lat: float, lon: float, metres: float) -> float:
    return lon + metres / (M_PER_DEG * math.cos(math.radians(lat)))


def north(lat: float, metres: float) -> float:
    return lat + metres / M_PER_DEG


def scenario_rows():
    """A harbour morning: a scooter leaves the pier, others stand, wobble, creep or are carried away by a van."""
    pier, quay = (54.352, 18.659), (54.348, 18.655)
    rows = []
    for p in range(9):
        rows.append(("pier-7", poll_time(p), north(pier[0], 250 * min(max(p - 2, 0), 3)), pier[1], False, False))
        rows.append(("crane-2", poll_time(p), *quay, False, False))
        rows.append(("buoy-5", poll_time(p), quay[0], east(*quay, (0, 4, 7)[p % 3]), False, False))
        rows.append(("barge-9", poll_time(p), north(quay[0], 22 * min(p, 2)), 18.651, False, False))
        rows.append(("van-1", poll_time(p), 54.36, east(54.36, 18.64, 900 * (p > 4)), 4 <= p <= 5, False))
    return rows


def trips_of(spark, rows, **kw):
    return fct_vehicle_trips(spark.createDataFrame(rows, SCHEMA), **kw).collect()


def test_scenario_gives_exactly_one_ride(spark):
    trips = trips_of(spark, scenario_rows())
    assert len(trips) == 1
    t = trips[0]
    assert t.vehicle_id == "pier-7"
    assert t.departed_at == poll_time(2) and t.arrived_at == poll_time(5)
    assert t.duration_min == 3
    assert t.distance_m == pytest.approx(750 * EARTH_RADIUS_M * math.pi / 180 / M_PER_DEG, abs=0.05)


def test_repeated_polls_change_nothing(spark):
    rows = scenario_rows()
    assert trips_of(spark, rows + rows) == trips_of(spark, rows)


def test_reserved_mid_ride_does_not_split(spark):
    rows = [r if not (r[0] == "pier-7" and r[1] == poll_time(4)) else (*r[:5], True)
            for r in scenario_rows()]
    trips = trips_of(spark, rows)
    assert len(trips) == 1 and trips[0].departed_at == poll_time(2)


@pytest.mark.parametrize("flag", [True, None])
def test_reserved_or_unknown_at_start_trims_the_ride(spark, flag):
    rows = [r if not (r[0] == "pier-7" and r[1] == poll_time(2)) else (*r[:5], flag)
            for r in scenario_rows()]
    trips = trips_of(spark, rows)
    assert len(trips) == 1
    assert trips[0].departed_at == poll_time(3) and trips[0].duration_min == 2
    assert trips[0].distance_m == pytest.approx(500 * EARTH_RADIUS_M * math.pi / 180 / M_PER_DEG, abs=0.05)


@pytest.mark.parametrize("step,islands", [(14.9, 10), (15.1, 1)])
def test_jitter_threshold_opens_islands(spark, step, islands):
    rows = [("v", poll_time(p), north(50.0, step * p), 19.9, False, False) for p in range(10)]
    obs = spark.createDataFrame(rows, SCHEMA)
    got = number_islands(obs).select(F.countDistinct("island")).first()[0]
    assert got == islands


@pytest.mark.parametrize("metres,expected", [(49.9, 0), (50.1, 1)])
def test_minimum_displacement(spark, metres, expected):
    rows = [("v", poll_time(0), 50.0, 19.9, False, False),
            ("v", poll_time(1), north(50.0, metres), 19.9, False, False)]
    assert len(trips_of(spark, rows)) == expected


def test_duration_counts_minute_boundaries(spark):
    t0 = dt.datetime(2026, 9, 13, 10, 0, 59)
    crossing = [("v", t0, 50.0, 19.9, False, False),
                ("v", t0 + dt.timedelta(seconds=2), north(50.0, 100), 19.9, False, False)]
    trips = trips_of(spark, crossing)
    assert len(trips) == 1 and trips[0].duration_min == 1
    inside = [("v", dt.datetime(2026, 9, 13, 10, 0, 1), 50.0, 19.9, False, False),
              ("v", dt.datetime(2026, 9, 13, 10, 0, 59), north(50.0, 100), 19.9, False, False)]
    assert trips_of(spark, inside) == []


@pytest.mark.parametrize("minutes,expected", [(5, 1), (7, 0)])
def test_minimum_speed(spark, minutes, expected):
    rows = [("v", poll_time(0), 50.0, 19.9, False, False),
            ("v", poll_time(minutes), north(50.0, 100), 19.9, False, False)]
    assert len(trips_of(spark, rows)) == expected


def test_round_trip_without_stop_is_lost(spark):
    offsets = [0, 150, 300, 150, 0]
    rows = [("v", poll_time(p), north(50.0, m), 19.9, False, False) for p, m in enumerate(offsets)]
    assert trips_of(spark, rows) == []


def test_one_stationary_poll_splits_two_legs(spark):
    offsets = [0, 100, 200, 200, 300, 400]
    rows = [("v", poll_time(p), north(50.0, m), 19.9, False, False) for p, m in enumerate(offsets)]
    trips = trips_of(spark, rows)
    assert len(trips) == 2


def test_spring_gap_uses_wall_clock_minutes(spark):
    # The session zone of the tests is America/New_York, where 02:00-03:00 on
    # 2024-03-10 does not exist; wall-clock values must still count 5 minutes.
    rows = [("v", dt.datetime(2024, 3, 10, 1, 58, 59), 50.0, 19.9, False, False),
            ("v", dt.datetime(2024, 3, 10, 2, 3, 1), north(50.0, 500), 19.9, False, False)]
    trips = trips_of(spark, rows)
    assert len(trips) == 1 and trips[0].duration_min == 5


# -- brute force ----------------------------------------------------------------

def haversine(lat1, lon1, lat2, lon2):
    if None in (lat1, lon1, lat2, lon2):
        return None
    a = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
         * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def brute_force_trips(rows, jitter=15.0, min_m=50.0, min_kmh=1.0):
    """The ride rules applied literally, one vehicle at a time, in plain Python."""
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r[1:])
    by_vehicle = {}
    for r in set(rows):
        by_vehicle.setdefault(r[0], []).append(r)
    out = []
    for vid, obs in by_vehicle.items():
        obs.sort(key=key)
        island, prev, numbered = 0, None, []
        for r in obs:
            if prev is None or prev[2] is None:
                island += 1
            else:
                d = haversine(prev[2], prev[3], r[2], r[3])
                if d is not None and d <= jitter:
                    island += 1
            numbered.append((island, r))
            prev = r
        groups = {}
        for i, r in numbered:
            if r[4] is False and r[5] is False:
                groups.setdefault(i, []).append(r)
        for members in groups.values():
            if len(members) < 2:
                continue
            times = [m[1] for m in members if m[1] is not None]
            if not times:
                continue
            dep, arr = min(times), max(times)

            def first(idx, seq):
                return next((m[idx] for m in seq if m[idx] is not None), None)
            slat, slon = first(2, members), first(3, members)
            elat, elon = first(2, members[::-1]), first(3, members[::-1])
            minutes = (int(arr.timestamp() // 60) - int(dep.timestamp() // 60))
            dist = haversine(slat, slon, elat, elon)
            if dist is None or not dist > min_m or minutes <= 0:
                continue
            if dist / (minutes / 60.0) >= min_kmh * 1000:
                out.append((vid, slat, slon, elat, elon, dep, arr, minutes, round(dist, 6)))
    return sorted(out, key=repr)


def random_tracks(seed: int, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for v in ["a", "b", None, "0000000000"]:
        lat, lon, t = 50.0 + rng.random() / 50, 19.9 + rng.random() / 50, BASE
        for _ in range(n // 4):
            t += dt.timedelta(seconds=rng.choice([20, 40, 60, 60, 60, 3600]))
            move = rng.choice([0, 0, 5, 30, 80, 200])
            lat = north(lat, move * rng.choice([-1, 1]))
            lon = east(lat, lon, move * rng.choice([-1, 1]))
            flag = rng.random() < 0.05
            rows.append((v, t, None if rng.random() < 0.02 else lat, lon,
                         flag, None if rng.random() < 0.01 else False))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk_seconds", [60, 3600, 86_400])
def test_matches_brute_force_for_any_chunking(spark, seed, chunk_seconds):
    rows = random_tracks(seed)
    got = sorted(((t.vehicle_id, t.start_lat, t.start_lon, t.end_lat, t.end_lon, t.departed_at,
                   t.arrived_at, t.duration_min, round(t.distance_m, 6))
                  for t in trips_of(spark, rows, chunk_seconds=chunk_seconds)), key=repr)
    assert got == brute_force_trips(rows)
    assert got


@pytest.mark.parametrize("seed", [4, 5])
def test_matches_brute_force_with_large_chunks_cut(spark, seed):
    rows = random_tracks(seed) + [("a", None, 50.0 + k / 3_000, 19.9, False, False) for k in range(50)]
    got = sorted(((t.vehicle_id, t.start_lat, t.start_lon, t.end_lat, t.end_lon, t.departed_at, t.arrived_at, t.duration_min, round(t.distance_m, 6))
                  for t in trips_of(spark, rows, most_rows=5)), key=repr)
    assert got == brute_force_trips(rows) and got


def test_an_id_with_many_rows_in_an_hour_is_spread(spark):
    rows = spark.range(20_000).selectExpr(
        "'hot' as vehicle_id", "timestamp_ntz '2026-09-13 10:00:00' + make_dt_interval(0, 0, 0, id % 3600) as measured_at",
        "50.0 + id / 1e6 as lat", "19.9D as lon", "false as is_disabled", "false as is_reserved")
    rows = rows.union(rows.selectExpr("vehicle_id", "null", "lat + 1", "lon", "is_disabled", "is_reserved"))
    chunks = number_islands(rows, most_rows=1_000).groupBy("_chunk").count().agg(F.max("count"), F.count("*")).first()
    assert chunks[0] <= 2_000 and chunks[1] >= 40


def test_every_observation_is_shuffled_once(spark):
    plan = fct_vehicle_trips(spark.createDataFrame(scenario_rows(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_vk") == 3  # counts of rows, the rows, and what goes on in another chunk
    assert plan.count("Exchange ") - plan.count("Exchange hashpartitioning(_vk") <= 1  # the list of large chunks is sent to all tasks
