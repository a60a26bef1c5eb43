"""Figures on hubs, vehicles and rides from small made-up tables, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import analytics
from fleetlens.plans.bronze import vehicle_type_catalog

DAY = dt.datetime(2026, 10, 24)
RIDES = ("vehicle_id string, departed_at timestamp_ntz, arrived_at timestamp_ntz, start_lat double, start_lon double, end_lat double, end_lon double, "
         "start_station_id string, end_station_id string, duration_min long, distance_m double, fare_pln double, pricing_plan_id string")
SNAPSHOTS = "vehicle_id string, measured_at timestamp_ntz, lat double, lon double, current_fuel_percent double, is_disabled boolean, is_reserved boolean"


def at(hour, minute=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def rides(spark):
    def ride(vehicle, start, end, hubs, metres, fare, plan):
        return (vehicle, start, end, 50.0, 20.0, 50.1, 20.1, *hubs, int((end - start).total_seconds() // 60), metres, fare, plan)
    return spark.createDataFrame([
        ride("v", at(8), at(8, 10), ("h", "i"), 1000.0, 5.0, "p"), ride("v", at(8, 50), at(9, 10), ("i", None), 3000.0, None, None),
        ride("v", at(25), at(25, 5), ("h", "i"), 500.0, 2.0, "p"), ride("w", at(8, 5), at(8, 15), (None, None), 800.0, 4.0, "q"),
        ride(None, at(8), at(8, 20), ("h", "h"), 900.0, 3.0, "p")], RIDES)


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame([
        ("v", at(8), 50.001, 20.001, 0.9, False, False), ("v", at(8), 50.001, 20.001, 0.7, False, False), ("v", at(8, 10), 50.004, 20.009, 0.5, False, False),
        ("v", at(8, 30), 50.006, 20.001, 0.1, False, True), ("v", at(8, 50), 50.0, 20.0, 0.5, None, False), ("w", at(8, 5), 50.002, 20.002, None, False, False),
        ("x", at(33), -0.001, 20.0, 0.5, False, False), (None, at(8), 50.001, 20.001, 0.2, False, False), ("v", None, None, 20.0, 0.2, False, False)], SNAPSHOTS)


def test_hub_flows_by_hour(rides):
    assert rows(analytics.hub_net_flow_hourly(rides)) == [
        ("h", at(8), 2, 1, -1), ("h", at(25), 1, 0, -1), ("i", at(8), 1, 1, 0), ("i", at(25), 0, 1, 1)]


def test_ride_ends_off_every_hub(rides):
    assert rows(analytics.unsnapped_trip_ends_hourly(rides)) == [(at(8), 4, 1, 2, 1), (at(25), 1, 0, 0, 0)]


def test_daily_use_and_revenue(rides):
    first, second = DAY.date(), at(25).date()
    assert rows(analytics.vehicle_daily_usage(rides)) == [
        ("v", first, 2, 30, 4000.0, 5.0), ("v", second, 1, 5, 500.0, 2.0), ("w", first, 1, 10, 800.0, 4.0), (None, first, 1, 20, 900.0, 3.0)]
    assert rows(analytics.revenue_by_plan_daily(rides)) == [("p", first, 2, 8.0), ("p", second, 1, 2.0), ("q", first, 1, 4.0), (None, first, 1, None)]


def test_dwell_reaches_over_midnight(rides):
    assert rows(analytics.vehicle_dwell_between_rides(rides)) == [("v", at(8, 50), at(8, 10), 2400), ("v", at(25), at(9, 10), 57_000)]


def test_battery_used_between_readings_at_both_ends(rides, snapshots):
    got = {(r.vehicle_id, r.dt): tuple(r)[2:] for r in analytics.vehicle_battery_drain(rides, snapshots).collect()}
    assert got["v", DAY.date()] == (2, 4.0, 1, pytest.approx(0.3), pytest.approx(0.3))
    assert got["w", DAY.date()] == (1, 0.8, 0, None, None) and len(got) == 4


def test_idle_vehicles_have_not_left_for_a_day(rides, snapshots):
    assert rows(analytics.idle_vehicles(snapshots, rides)) == [("w", at(8, 5), at(8, 5)), ("x", None, at(33))]


def test_only_rentable_vehicles_fill_the_grid(snapshots):
    got = {(r.hour, r.vehicles, r.reports) for r in analytics.vehicle_density_grid_hourly(snapshots).collect()}
    assert got == {(at(8), 2, 5), (at(33), 1, 1)}


def test_strongest_flows_break_ties_by_hub(spark):
    flows = spark.createDataFrame([(at(8), "h", "i", 2), (at(9), "h", "i", 1), (at(8), "a", "b", 3), (at(8), "a", None, 3), (at(8), "c", "d", 1), (at(30), "c", "d", 1)],
                                  "hour timestamp_ntz, start_station_id string, end_station_id string, trips_count long")
    first, second = DAY.date(), at(30).date()
    assert rows(analytics.od_top_flows_daily(flows, 3)) == [(first, 1, "a", "b", 3), (first, 2, "a", None, 3), (first, 3, "h", "i", 3), (second, 1, "c", "d", 1)]


def test_fill_needs_a_capacity(spark):
    supply = spark.createDataFrame([("h", at(8), 3.0), ("i", at(8), 3.0), ("gone", at(8), 3.0)], "station_id string, hour timestamp_ntz, avg_bikes_available double")
    hubs = spark.createDataFrame([("h", 12), ("i", 0)], "station_id string, capacity long")
    assert rows(analytics.station_capacity_utilization(supply, hubs)) == [("h", at(8), 12, 3.0, 0.25), ("i", at(8), 0, 3.0, None)]


def test_empty_spells_end_at_the_next_vehicle(spark):
    def utc(hour):
        return at(hour).replace(tzinfo=dt.timezone.utc)
    reports = [("h", 1, 0), ("h", 1, 0), ("h", 2, 0), ("h", 26, 4), ("h", 27, 1), ("h", 28, 0), ("i", 1, 2), ("h", 3, None)]
    got = analytics.station_empty_spells(spark.createDataFrame([(h, utc(t), n) for h, t, n in reports], "station_id string, reported_at_utc timestamp, num_bikes_available long"))
    ends = [(r.station_id, r.spell_start.timestamp(), r.spell_end and r.spell_end.timestamp(), r.reports) for r in got.collect()]
    assert sorted(ends) == [("h", utc(1).timestamp(), utc(26).timestamp(), 2), ("h", utc(28).timestamp(), None, 1)]


def test_late_reports_do_not_move_a_vehicle(spark):
    reports = [("v", 100, 1, 50.0, 0.1), ("v", 90, 2, 51.0, 0.9), ("w", 50, 1, 50.5, 0.2), ("x", 60, 1, None, 0.1), (None, 70, 1, 50.0, 0.1), ("y", None, 1, 50.0, 0.1)]
    last = analytics.vehicle_last_position(spark.createDataFrame(
        [(v, t, at(h).replace(tzinfo=dt.timezone.utc), lat, 20.0, fuel, False, False) for v, t, h, lat, fuel in reports],
        "bike_id string, last_reported long, fetched_at timestamp, lat double, lon double, current_fuel_percent double, is_disabled boolean, is_reserved boolean"))
    assert {(r.vehicle_id, r.lat) for r in last.collect()} == {("v", 50.0), ("w", 50.5), ("x", None)}
    hubs = spark.createDataFrame([("h", 50.001, 20.0), ("i", 50.0005, 20.0)], "station_id string, latitude double, longitude double")
    assert {(r.vehicle_id, r.station_id) for r in analytics.low_battery_vehicles_by_hub(last, hubs).collect()} == {("v", "i"), ("x", None)}


def test_a_days_turnover_joins_rides_and_polls(spark, rides):
    polls = spark.createDataFrame([("h", DAY.date(), 0), ("h", DAY.date(), 3), ("h", DAY.date(), None), ("z", DAY.date(), 0), (None, DAY.date(), 1)],
                                  "station_id string, dt date, num_bikes_available long")
    got = {(r.station_id, r.dt.day): (r.departures, r.arrivals, r.polls) for r in analytics.station_turnover_daily(rides, polls).collect() if r.station_id}
    assert got == {("h", 24): (2, 1, 3), ("h", 25): (1, 0, 0), ("i", 24): (1, 1, 0), ("i", 25): (0, 1, 0), ("z", 24): (0, 0, 1)}


def test_a_tariff_that_was_away_starts_a_new_interval(spark):
    def poll(name, hour, *plans):
        return (name, at(hour), ([(plan, "Ride", "PLN", price, [(0, 1, 0.5)]) for plan, price in plans],))
    polls = [poll("a", 0, ("p", 1.0), ("q", 2.0)), poll("b", 1, ("p", 1.0)), poll("b", 1, ("p", 1.0)), poll("c", 2, ("p", 3.0), ("q", 2.0))]
    got = analytics.plan_price_history(spark.createDataFrame(
        polls, "poll_file string, fetched_at timestamp_ntz, data struct<plans: array<struct<plan_id: string, name: string, currency: string, price: double, "
               "per_min_pricing: array<struct<start: long, interval: long, rate: double>>>>>"))
    assert {(r.plan_id, r.unlock_price, r.valid_from, r.valid_to) for r in got.collect()} == {
        ("p", 1.0, at(0), at(2)), ("p", 3.0, at(2), None), ("q", 2.0, at(0), at(1)), ("q", 2.0, at(2), None)}


def test_the_newest_entry_of_a_vehicle_type_counts(spark):
    def poll(name, *types):
        return (name, ([(kind, "scooter", "electric", reach, "x") for kind, reach in types],))
    polls = spark.createDataFrame([poll("2", ("t", 9.0)), poll("1", ("t", 8.0), ("u", 7.0)), poll("2", ("t", 9.0))],
                                  "poll_file string, data struct<vehicle_types: array<struct<vehicle_type_id: string, form_factor: string, "
                                  "propulsion_type: string, max_range_meters: double, name: string>>>")
    assert {(r.vehicle_type_id, r.max_range_meters) for r in vehicle_type_catalog(polls).collect()} == {("t", 9.0), ("u", 7.0)}
