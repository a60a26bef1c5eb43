"""Approximate distinct counts and quantiles stay within their stated error bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.functions.clock import floor_hour
from fleetlens.plans.pipeline import FleetPipeline


def test_distinct_vehicle_estimates_are_close(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {(r.hour, r.vehicle_type_id): (r.observations, r.approx_distinct_vehicles)
              for r in jobs.approx_distinct_vehicles_hourly(spark, root).collect()}
    exact = {(r.hour, r.vehicle_type_id): (r.observations, r.distinct_vehicles)
             for r in FleetPipeline(spark, root).mart_fleet_health_hourly.collect()}
    assert approx.keys() == exact.keys()
    for key, (n, estimate) in approx.items():
        rows, true = exact[key]
        assert n == rows
        assert abs(estimate - true) <= 0.1 * true


def test_quantiles_are_values_of_the_group_with_close_ranks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.hour_of_day: r for r in jobs.approx_trip_quantiles_by_hour_of_day(spark, root).collect()}
    rides = FleetPipeline(spark, root).mart_trips_enriched
    groups = (rides.groupBy(F.hour("departed_at").alias("h"))
              .agg(F.collect_list(F.col("duration_min").cast("double")).alias("d"),
                   F.collect_list("distance_m").alias("m")).collect())
    assert {g.h for g in groups} == set(got)
    for g in groups:
        r = got[g.h]
        assert r.rides == len(g.d)
        for values, (p50, p90) in ((sorted(g.d), (r.p50_duration_min, r.p90_duration_min)),
                                   (sorted(g.m), (r.p50_distance_m, r.p90_distance_m))):
            n = len(values)
            slack = math.ceil(0.01 * n)
            for q, v in ((0.5, p50), (0.9, p90)):
                assert v in values
                target = math.ceil(q * n)
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert min(abs(rank - target) for rank in ranks) <= slack


def test_hour_floor_matches_the_mart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    snaps = FleetPipeline(spark, root).fct_vehicle_snapshots
    assert snaps.where(floor_hour("measured_at") > F.col("measured_at")).count() == 0
