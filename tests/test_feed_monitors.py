"""Feed monitors on small made-up polls, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import monitoring

T0 = 1_792_900_800  # 04:00 UTC
REPORTS = ("poll_file string, system_id string, fetched_at timestamp, bike_id string, vehicle_type_id string, pricing_plan_id string, "
           "lat double, lon double, current_range_meters double, current_fuel_percent double, is_disabled boolean, is_reserved boolean, last_reported long")
POLLS = "poll_file string, system_id string, fetched_at timestamp, data struct<stations: array<struct<station_id: string>>>"


def at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc)


def entry(vehicle, poll, age=0, lat=50.0, disabled=False, reserved=False):
    return (f"p{poll}", "s", at(poll), vehicle, "t", "plan", lat, 20.0, None, 0.5, disabled, reserved, None if age is None else T0 + poll - age)


@pytest.fixture(scope="module")
def reports(spark):
    """Polls at 0, 60, 240 and 3660 seconds, the second delivered twice."""
    second = [entry("a", 60, 10), entry("b", 60, 0, disabled=True), entry(None, 60, 0)]
    return spark.createDataFrame([
        entry("a", 0), entry("b", 0, reserved=True), entry("b", 0, lat=51.0), entry("b", 0, lat=52.0), *second, *second,
        entry("a", 240, 301), entry("b", 240, 300, disabled=None), entry("a", 3660, None), entry("a", 3660, 0)], REPORTS)


@pytest.fixture(scope="module")
def polls(spark):
    rows = [("q0", "s", at(0), ([("h",), ("i",)],)), ("q1", "s", at(90), ([("h",)],)), ("q1", "s", at(90), ([("h",)],)), ("q2", "s", at(181), (None,))]
    return spark.createDataFrame(rows, POLLS)


def rows(df):
    return sorted((tuple(int(v.timestamp()) - T0 if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()), key=repr)


def test_copies_are_counted_for_each_table(polls):
    assert rows(monitoring.duplicate_poll_files({"x": (polls, "poll_file"), "y": (polls.limit(1), "poll_file")})) == [("x", "q1", 2)]


def test_gaps_are_longer_than_ninety_seconds(reports, polls):
    assert rows(monitoring.missing_polls(reports, polls)) == [
        ("s", "free_bike_status", 240, 3660, 3420, 56), ("s", "free_bike_status", 60, 240, 180, 2), ("s", "station_status", 90, 181, 91, 1)]


def test_an_id_with_different_entries_in_a_poll_is_shared(reports):
    assert rows(monitoring.shared_vehicle_ids(reports)) == [("a", 1, 2), ("b", 1, 3)]


def test_late_entries_are_behind_an_earlier_poll(reports):
    assert rows(monitoring.out_of_order_reports(reports)) == [("p240", "a", T0 - 61, T0 + 50, 111), ("p240", "b", T0 - 60, T0 + 60, 120)]


def test_ages_by_hour(reports):
    assert rows(monitoring.report_staleness_hourly(reports)) == [("s", 0, 12, 1, 301, pytest.approx(621 / 12)), ("s", 3600, 2, 0, 0, 0.0)]


def test_vehicles_count_once_an_hour(reports):
    assert rows(monitoring.fleet_size_hourly(reports)) == [("s", 0, 2, 2, 1), ("s", 3600, 1, 1, 0)]


def test_freshness_counts_each_document_once(reports, polls):
    assert rows(monitoring.feed_freshness(reports, polls, polls.where("poll_file = 'q2'"))) == [
        ("s", "free_bike_status", 3660, 4, 14), ("s", "station_information", 181, 1, 0), ("s", "station_status", 181, 3, 3)]


def test_copied_and_fast_rides(spark):
    at_ten = dt.datetime(2026, 10, 24, 10)
    rides = spark.createDataFrame([("v", at_ten, 30.0), ("v", at_ten, 30.1), ("w", at_ten, None), (None, at_ten, 9.0), (None, at_ten, 9.0)],
                                  "vehicle_id string, departed_at timestamp_ntz, speed_kmh double")
    assert [tuple(r) for r in monitoring.trip_key_duplicates(rides).collect()] == [("v", at_ten, 2)]
    assert [r.speed_kmh for r in monitoring.implausible_fast_trips(rides).collect()] == [30.1]


def test_entries_of_a_poll_are_shuffled_once(spark):
    reports = spark.createDataFrame([], "poll_file string, " + ", ".join(f"{c} string" for c in monitoring.ENTRY_COLUMNS))
    reports = reports.union(spark.range(10).selectExpr("string(id)", *["string(id)"] * len(monitoring.ENTRY_COLUMNS)))
    plan = monitoring.shared_vehicle_ids(reports)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(poll_file") == 1
