"""Pairings of least cost: devices behind one id, and vans between hubs, on tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from fleetlens import jobs
from fleetlens.functions.geo import distances_m
from fleetlens.operators.assignment import least_total_pairs
from fleetlens.operators.devices import followed, ids_of_several_devices, reports_by_device, tracks_of_shared_ids
from fleetlens.plans.devices import device_rides
from fleetlens.plans.rebalancing import hub_stocks, rebalancing_plan
from tests.helpers import assert_same_rows

REPORTS = "system_id string, fetched_at timestamp, bike_id string, last_reported long, lat double, lon double, is_disabled boolean, is_reserved boolean"
POLLS = ("poll_file string, system_id string, fetched_at timestamp, data struct<stations: array<struct<station_id: string, is_installed: boolean, "
         "num_bikes_available: long, last_reported: long>>>")
T0 = 1_792_900_800


def at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc)


def test_pairs_have_the_least_sum():
    source = np.random.default_rng(1)
    for _ in range(300):
        cost = source.integers(0, 9, source.integers(1, 6, 2)).astype(float)
        small, large = sorted(cost.shape)
        wide = cost if cost.shape[0] == small else cost.T
        best = min(sum(wide[i, j] for i, j in enumerate(p)) for p in itertools.permutations(range(large), small))
        rows, columns = least_total_pairs(cost)
        assert len(set(rows)) == len(set(columns)) == small and cost[rows, columns].sum() == best


def test_devices_that_stay_are_paired_at_no_loss():
    source = np.random.default_rng(2)
    for _ in range(200):
        before = source.integers(0, 4, (source.integers(1, 6), 2)) * 0.01
        now = source.integers(0, 4, (source.integers(1, 6), 2)) * 0.01
        found = followed(before, now)
        far = distances_m(*before.T, *now.T)
        small, large = sorted(far.shape)
        wide = far if far.shape[0] == small else far.T
        best = min(sum(wide[i, j] for i, j in enumerate(p)) for p in itertools.permutations(range(large), small))
        some = np.flatnonzero(found >= 0)
        assert len(set(found[some])) == len(some) == small and far[found[some], some].sum() == pytest.approx(best)


def rides(spark, reports, chunk_seconds):
    shared = ids_of_several_devices(reports)
    tracks = tracks_of_shared_ids(reports, shared, chunk_seconds)
    return device_rides(reports_by_device(reports, shared, tracks)).collect()


@pytest.mark.parametrize("chunk_seconds", [120, 21_600])
def test_crossing_devices_of_one_id_come_apart(spark, chunk_seconds):
    """Two devices cross each other's way, a third stands still; the same id in another system is a device of its own."""
    rows = []
    for k in range(12):
        ride = min(max(k - 1, 0), 9) * 0.001
        rows += [("s", at(60 * k), "same", T0 + 60 * k, 50.0 + ride, 20.0, False, False), ("s", at(60 * k), "same", T0 + 60 * k, 50.0045, 19.994 + ride, False, False),
                 ("s", at(60 * k), "same", T0, 50.005, 20.003, False, False), ("t", at(60 * k), "same", T0 + 60 * k, 50.0 + ride, 20.0, False, False)]
    rows += [("s", at(60), "same", None, 50.0, 20.0, False, False), (None, at(0), None, T0, 50.0, 20.0, False, False)]
    found = rides(spark, spark.createDataFrame(rows + rows[:9], REPORTS), chunk_seconds)
    assert sorted((r["system_id"], r["vehicle_id"], *(round(r[c], 4) for c in ("start_lat", "start_lon", "end_lat", "end_lon")), r["duration_min"]) for r in found) == [
        ("s", "same", 50.0, 20.0, 50.009, 20.0, 9), ("s", "same", 50.0045, 19.994, 50.0045, 20.003, 9), ("t", "same", 50.0, 20.0, 50.009, 20.0, 9)]
    assert len({(r["system_id"], r["device"]) for r in found}) == 3


def test_shared_ids_are_found_without_sorting_reports(spark):
    rows = [("s", at(0), i, T0, 50.0, 20.0, False, False) for i in ("time", "lat", "lon", "copy", "gap")]
    rows += [("s", at(0), "time", T0 + 1, 50.0, 20.0, False, False), ("s", at(0), "lat", T0, 50.1, 20.0, False, False), ("s", at(0), "lon", T0, 50.0, 20.1, False, False),
             ("s", at(0), "copy", T0, 50.0, 20.0, True, False), ("s", at(0), "gap", T0, None, 20.0, False, False), ("s", at(60), "copy", T0, 50.1, 20.0, False, False)]
    shared = ids_of_several_devices(spark.createDataFrame(rows, REPORTS))
    assert sorted(r["bike_id"] for r in shared.collect()) == ["lat", "lon", "time"]
    assert "Sort" not in shared._jdf.queryExecution().sparkPlan().toString()


def test_ids_of_one_device_keep_their_rides(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = jobs.device_tracks(spark, root)
    reports = spark.read.parquet(f"{root}/vehicle_reports.parquet")
    shared = {r["bike_id"] for r in ids_of_several_devices(reports).collect()}
    assert "0000000000" in shared
    plain = jobs.fct_vehicle_trips(spark, root)
    assert_same_rows([r for r in found.select(plain.columns).collect() if r["vehicle_id"] not in shared],
                     [r for r in plain.collect() if r["vehicle_id"] is not None and r["vehicle_id"] not in shared])


def test_moves_serve_every_empty_hub_by_the_shortest_way(spark):
    def polls(time, *hubs):
        return (f"p{time}", "s", at(time), ([(h, True, n, T0 + time) for h, n in hubs],))

    source = random.Random(3)
    places = {f"h{k}": (50 + source.random() / 50, 20 + source.random() / 50) for k in range(9)}
    counts = {"h0": 0, "h1": 0, "h2": 0, "h3": 3, "h4": 2, "h5": 1, "h6": 2, "h7": 5, "h8": 0}
    rows = [polls(60, *((h, 9) for h in places)), polls(120, *counts.items()), ("q", "s", at(180), ([("h8", False, 0, T0 + 150), ("h0", True, None, T0 + 999)],))]
    stations = spark.createDataFrame([(h, *p) for h, p in places.items()] + [("h9", None, None)], "station_id string, latitude double, longitude double")
    stocks = hub_stocks(spark.createDataFrame(rows + rows[:1], POLLS), stations)
    moves = rebalancing_plan(stocks).collect()
    assert sorted(r["to_station_id"] for r in moves) == ["h0", "h1", "h2"]
    given = [h for h, n in counts.items() for _ in range(n - 1)]
    assert all([r["from_station_id"] for r in moves].count(h) <= max(n - 1, 0) for h, n in counts.items())

    def far(a, b):
        return float(distances_m(*(np.array([v]) for v in (*places[a], *places[b])))[0, 0])

    best = min(sum(far(a, b) for a, b in zip(p, ("h0", "h1", "h2"))) for p in itertools.permutations(given, 3))
    assert sum(r["distance_m"] for r in moves) == pytest.approx(best)
    assert rebalancing_plan(stocks.where("station_id <> 'h7' and station_id <> 'h3'")).count() == 2
    assert rebalancing_plan(stocks.where("stock = 0")).count() == rebalancing_plan(stocks.limit(0)).count() == 0
