"""Clusters, cubes, moves, walks and time weights against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from fleetlens.functions.geo import distances_m
from fleetlens.operators.density import dense_clusters

RENTALS = ("rental_id string, system_id string, bike_id string, pricing_plan_id string, started_at timestamp, ended_at timestamp, "
           "start_lat double, start_lon double, end_lat double, end_lon double, fare_pln double")
T0 = dt.datetime(2026, 10, 24, 21, 30, tzinfo=dt.timezone.utc)
HUBS = [("h1", 50.0, 20.0), ("h2", 50.01, 20.0), ("h3", None, None)]


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("seed", range(3))
def test_clusters_equal_a_plain_search(spark, seed):
    source = np.random.default_rng(seed)
    spots = source.uniform(0, 0.004, (6, 2))
    points = np.concatenate([spots[source.integers(0, 6, 250)] + source.normal(0, 0.00012, (250, 2)), source.uniform(0, 0.004, (80, 2))])
    points = np.concatenate([points, np.linspace([0.005, 0], [0.005, 0.006], 120), np.tile(points[:2], (4, 1))]).round(6) + [50, 20]
    ids = [f"r{k:03}" for k in source.permutation(len(points))]
    near = distances_m(*points.T, *points.T)
    dense = (near <= 25).sum(1) >= 5
    cluster = {k: ids[k] for k in np.flatnonzero(dense)}
    while True:
        new = {k: min(cluster[j] for j in np.flatnonzero(dense & (near[k] <= 25))) for k in cluster}
        if new == cluster:
            break
        cluster = new
    for k in np.flatnonzero(~dense):
        reach = [(near[k, j], ids[j], cluster[j]) for j in np.flatnonzero(dense & (near[k] <= 25))]
        if reach:
            new[k] = min(reach)[2]
    rows = [(i, *map(float, p)) for i, p in zip(ids, points)] + [("none", None, 20.0)]
    got = dense_clusters(spark.createDataFrame(rows, "id string, lat double, lon double"), 25.0, 5).collect()
    assert {r["id"]: r["cluster"] for r in got} == {ids[k]: c for k, c in new.items()} and len(got) == len(new)
    assert len(set(new.values())) > 2 and len(new) < len(points)


def rentals(spark):
    source = random.Random(4)
    places = [(50.0, 20.0), (50.001, 20.0), (50.0095, 20.0), (50.03, 20.0), (None, 20.0)]
    rows = [(f"r{k:02}", source.choice("st"), source.choice(["v", "w", None]), source.choice(["a", None]), at(40 * (k // 2)), source.choice([at(40 * k + 9), None]),
             *source.choice(places), *source.choice(places), source.choice([1.5, None])) for k in range(60)]
    return rows, spark.createDataFrame(rows + rows[:9], RENTALS), spark.createDataFrame(HUBS, "station_id string, latitude double, longitude double")


def hub(lat, lon):
    return None if lat is None or lat > 50.02 else "h1" if lat < 50.005 else "h2"
