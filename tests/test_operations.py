"""Zones, rentals, vehicle states and hub counts on small made-up tables with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.zones import boxes_closed_to_riding, current_zones
from fleetlens.plans.analytics import unmet_demand_by_hub, vehicle_state_history
from fleetlens.plans.geofencing import misparked_vehicles, no_ride_zone_crossings
from fleetlens.plans.monitoring import gps_outliers, hub_count_reconciliation
from fleetlens.plans.rentals import distinct_rides, ended_rentals, matched_rentals, reconstruction_accuracy
from fleetlens.plans.silver import ride_paths

REPORTS = ("poll_file string, system_id string, fetched_at timestamp, bike_id string, vehicle_type_id string, "
           "lat double, lon double, is_disabled boolean, is_reserved boolean, last_reported bigint")
HUBS = "station_id string, latitude double, longitude double"
ZONES = ("poll_file string, system_id string, data struct<geofencing_zones: struct<features: array<struct<"
         "geometry: struct<coordinates: array<array<array<array<double>>>>>, properties: struct<name: string, rules: "
         "array<struct<vehicle_type_id: array<string>, ride_allowed: boolean, ride_through_allowed: boolean, "
         "station_parking: boolean>>>>>>>")
T0 = 1_792_900_800  # 2026-10-25 04:00 UTC, 05:00 in Warsaw
UTC = dt.timezone.utc


def at(seconds=0):
    return dt.datetime.fromtimestamp(T0 + seconds, UTC)


def report(vehicle, seconds, lat=50.0, lon=20.0, disabled=False, reserved=False, kind="scooter", system="s"):
    return (f"p{seconds}", system, at(seconds), vehicle, kind, lat, lon, disabled, reserved, T0 + seconds)


def square(low, high):
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]


def zone(name, rings, *rules):
    return (([rings],), (name, list(rules)))


@pytest.fixture(scope="module")
def zones(spark):
    closed = (None, True, False, None)
    features = [
        zone("without rules", [square(0.0, 9.0)]),
        zone("ring", [square(2.0, 6.0), square(3.0, 5.0)], (["bike"], False, True, None), closed),
        zone("area", [square(0.0, 9.0)], (None, True, True, True)),
    ]
    old = [zone("old", [square(0.0, 9.0)], (None, False, False, None))]
    return spark.createDataFrame([("b", "s", ((features,),)), ("a", "s", ((old,),)), ("b", "s", ((features,),))], ZONES)


def test_parking_follows_the_first_rule_that_applies(spark, zones):
    rows = [report("in ring", 0, 2.5, 2.5), report("bike", 0, 2.5, 2.5, kind="bike"), report("in hole", 0, 4.0, 4.0),
            report("hole edge", 0, 3.0, 4.0, kind="bike"), report("at hub", 0, 8.0, 8.0), report("outside", 0, 9.5, 1.0),
            report("elsewhere", 0, 1.0, 1.0, system="t"), report("nowhere", 0, None, 1.0), report(None, 0, 1.0, 1.0),
            report("moved", 0, 2.5, 2.5, kind="bike"), report("moved", 60, 8.0, 8.0, kind="bike")]
    hubs = spark.createDataFrame([("h", 8.0, 8.001)], HUBS)
    got = misparked_vehicles(spark.createDataFrame(rows, REPORTS), hubs, zones).collect()
    assert {(r.vehicle_id, r.zone_name, r.reason) for r in got} == {
        ("bike", "ring", "no_parking"), ("hole edge", "ring", "no_parking"), ("in hole", "area", "not_at_hub")}
    assert len(got) == 3


def test_rides_through_closed_zones(spark, zones):
    local = dt.datetime(2026, 10, 25, 5)
    rides = [("v", local, local + dt.timedelta(minutes=90)), ("w", local, local + dt.timedelta(minutes=5))]
    trips = spark.createDataFrame(rides, "vehicle_id string, departed_at timestamp_ntz, arrived_at timestamp_ntz")
    rows = [report("v", 60, 2.5, 2.5), report("v", 60, 2.5, 2.5), report("v", 3700, 5.5, 5.5), report("v", 120, 4.0, 4.0),
            report("v", 180, 2.5, 2.5, reserved=True), report("v", 5401, 2.5, 2.5), report("w", 60, 2.5, 2.5, kind="bike")]
    (got,) = no_ride_zone_crossings(trips, spark.createDataFrame(rows, REPORTS), zones).collect()
    assert (got.vehicle_id, got.reports_inside, got.first_inside_at) == ("v", 2, local + dt.timedelta(minutes=1))


def test_only_boxes_of_zones_closed_to_riding_are_searched(spark, zones):
    boxes = current_zones(zones).select(F.inline(boxes_closed_to_riding(F.col("zones")))).collect()
    assert list(map(tuple, boxes)) == [(2.0, 6.0, 2.0, 6.0)]


def test_states_join_without_gaps(spark):
    rows = [report("v", 0), report("v", 60), report("v", 60), report("v", 7200, disabled=True, reserved=True),
            report("v", 90000, reserved=True), report("v", 3600), report("v", 90060), report("w", 0, disabled=None), report(None, 0)]
    got = vehicle_state_history(spark.createDataFrame(rows, REPORTS)).collect()
    ends = [(r.state, int(r.valid_from.timestamp()) - T0, r.valid_to and int(r.valid_to.timestamp()) - T0, r.reports) for r in got]
    assert sorted(ends, key=lambda r: r[1]) == [("rentable", 0, 7200, 3), ("disabled", 7200, 90000, 1),
                                                ("reserved", 90000, 90060, 1), ("rentable", 90060, None, 1)]


def test_lost_rides_follow_the_rate_while_stocked(spark):
    hours = [dt.datetime(2026, 10, 24, h) for h in range(4)]
    shares = {"a": [1.0, 0.0, 0.0, 0.0], "b": [1.0, 1.0], "c": [0.0]}
    rows = [(hub, hour, share) for hub, found in shares.items() for hour, share in zip(hours, found)] + [(None, hours[0], 1.0)]
    flow = [("a", hours[1], 4), ("a", hours[2], 2), ("c", hours[0], 3), ("c", hours[3], 9)]
    got = unmet_demand_by_hub(spark.createDataFrame(rows, "station_id string, hour timestamp_ntz, empty_share double"),
                              spark.createDataFrame(flow, "station_id string, hour timestamp_ntz, departures long"))
    assert sorted(map(tuple, got.collect())) == [("a", 4, 1.0, 6, 2.0), ("b", 2, 2.0, 0, None), ("c", 1, 0.0, 3, 0.0)]


def test_hub_counts_meet_positions_of_the_same_poll(spark):
    reports = [report("a", 0), report("a", 0, 50.0001), report("b", 0), report("c", 0, disabled=True), report("d", 0, 51.0),
               report(None, 0), report("a", 60, 51.0)]
    def poll(name, seconds, *hubs):
        return (name, "s", at(seconds), (list(hubs),))
    polls = [poll("p", 0, ("h", 5), ("unknown", 1)), poll("p", 0, ("h", 5), ("unknown", 1)), poll("q", 60, ("h", 1), ("h", None)), poll("r", 120, ("h", 9))]
    (got,) = hub_count_reconciliation(
        spark.createDataFrame(reports, REPORTS),
        spark.createDataFrame(polls, "poll_file string, system_id string, fetched_at timestamp, "
                                     "data struct<stations: array<struct<station_id: string, num_bikes_available: long>>>"),
        spark.createDataFrame([("h", 50.0, 20.0)], HUBS)).collect()
    assert tuple(got)[2:] == (2, 3.0, 1.0, 3) and got.station_id == "h"


def test_far_positions_by_the_nearest_of_many_hubs(spark):
    degree = 111_194.93
    rows = [report("near", 0, 50.0 + 19_900 / degree), report("far", 0, 50.0 + 20_100 / degree), report("far", 0, 50.0 + 20_100 / degree),
            report("zero", 0, 0.0, 0.0), report("none", 0, None), report("beside", 0, 50.001)]
    reports = spark.createDataFrame(rows, REPORTS)
    got = gps_outliers(reports, spark.createDataFrame([("h", 50.0, 20.0), ("i", 49.99, 20.0), ("j", None, None)], HUBS))
    assert sorted((r.bike_id, r.reason) for r in got.collect()) == [("far", "far"), ("far", "far"), ("none", "missing"), ("zero", "null_island")]
    assert gps_outliers(reports, spark.createDataFrame([], HUBS)).count() == 6


def test_paths_leave_out_rows_without_a_position(spark):
    metre = 1 / 111_194.93
    start = dt.datetime(2026, 10, 24, 10)
    steps = [(0, 0, False), (1, 100, False), (2, 300, True), (3, 200, False), (4, 150, False)]
    rows = [("v", start + dt.timedelta(minutes=m), 50.0 + metre * d, 20.0, off, False) for m, d, off in steps]
    (got,) = ride_paths(spark.createDataFrame(
        rows, "vehicle_id string, measured_at timestamp_ntz, lat double, lon double, is_disabled boolean, is_reserved boolean")).collect()
    assert got.points == 4 and len(got.path) == 4
    assert abs(got.path_m - 250) < 0.01 and abs(got.distance_m - 150) < 0.01 and abs(got.detour - 250 / 150) < 1e-4


def test_rides_and_rentals_match_by_mutual_longest_overlap(spark):
    def local(minutes):
        return dt.datetime(2026, 10, 25, 5) + dt.timedelta(minutes=minutes)
    rides = spark.createDataFrame(
        [("v", local(0), local(10), 10, 5.0), ("v", local(0), local(10), 10, 5.0), ("v", local(12), local(20), 8, 4.0), (None, local(0), local(9), 9, 1.0)],
        "vehicle_id string, departed_at timestamp_ntz, arrived_at timestamp_ntz, duration_min long, fare_pln double")
    records = spark.createDataFrame(
        [("r1", "v", at(60), at(13 * 60), 5.004), ("r1", "v", at(60), at(13 * 60), 5.004), ("r2", "v", at(65 * 60), at(66 * 60), 9.0), ("r3", "v", at(0), None, None)],
        "rental_id string, bike_id string, started_at timestamp, ended_at timestamp, fare_pln double")
    rides, records = distinct_rides(rides), ended_rentals(records)
    pairs = matched_rentals(rides, records)
    assert [(r.rental_id, r.departed_at) for r in pairs.collect()] == [("r1", local(0))]
    alone = rides.where("vehicle_id is null or duration_min = 8")
    got = reconstruction_accuracy(pairs, alone, records.where("rental_id = 'r2'")).orderBy("hour").collect()
    assert tuple(got[0]) == (local(0), 1, 1, 3, 1, 2.0, 5.0, 5.004, 1)
    assert tuple(got[1]) == (local(60), 1, 0, 0, 0, None, None, None, 0)
