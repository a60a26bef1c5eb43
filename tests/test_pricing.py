"""Tiered fares: the quote table and ride pricing with plan matching."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators.pricing import quote_fares
from fleetlens.plans.gold import mart_trips_enriched, priced_ride_plans

PLAN_SCHEMA = ("plan_id string, unlock_price double, "
               "per_min_pricing array<struct<start:bigint,interval:bigint,rate:double>>")

PLANS = [
    ("std", 1.99, [(0, 1, 0.99)]),
    ("two", 1.99, [(20, 1, 0.49), (0, 1, 0.99)]),  # unsorted on purpose
    ("block", 0.0, [(0, 5, 2.0)]),
    ("late", 3.0, [(10, 1, 0.5)]),
    ("zero", 1.0, [(0, 0, 1.0)]),
    ("empty", 1.99, []),
    ("none", 1.99, None),
]

CASES = [
    ("std", 1, 3.97), ("std", 4, 6.94),
    ("two", 19, 21.79), ("two", 20, 21.79), ("two", 21, 22.77), ("two", 25, 24.73),
    ("block", 4, 2.0), ("block", 5, 4.0),
    ("late", 10, 3.0), ("late", 11, 4.0),
    ("zero", 4, 6.0),
    ("empty", 4, 0.0), ("none", 4, 0.0),
]


@pytest.fixture(scope="module")
def quotes(spark):
    plans = spark.createDataFrame(PLANS, PLAN_SCHEMA)
    return {(r.plan_id, r.duration_min): r.fare_pln for r in quote_fares(plans).collect()}


@pytest.mark.parametrize("plan,minutes,fare", CASES)
def test_quote(quotes, plan, minutes, fare):
    assert quotes[(plan, minutes)] == pytest.approx(fare, abs=1e-9)


def test_quote_covers_every_plan_and_minute(quotes):
    assert len(quotes) == len(PLANS) * 60


TRIP_SCHEMA = ("vehicle_id string, start_lat double, start_lon double, end_lat double, "
               "end_lon double, departed_at timestamp_ntz, arrived_at timestamp_ntz, "
               "duration_min bigint, distance_m double")
SNAP_SCHEMA = "vehicle_id string, measured_at timestamp_ntz, pricing_plan_id string"
T0 = dt.datetime(2026, 10, 24, 12, 0, 0)


def ride(vid, minutes, at=T0):
    return (vid, 50.0, 19.9, 50.01, 19.9, at, at + dt.timedelta(minutes=minutes), minutes, 1112.0)


def test_ride_pricing_matches_plan_at_departure(spark):
    trips = spark.createDataFrame([ride("a", 4), ride("b", 4), ride("c", 4), ride("d", 0),
                                   ride("e", 4), ride(None, 4)], TRIP_SCHEMA)
    snaps = spark.createDataFrame([
        ("a", T0, "std"),
        ("a", T0 + dt.timedelta(minutes=1), "late"),  # not at departure: ignored
        ("b", T0, "unknown"),
        ("c", T0, None),
        ("d", T0, "std"),
        ("e", T0, "empty"),
        (None, T0, "std"),
    ], SNAP_SCHEMA)
    plans = spark.createDataFrame(PLANS, PLAN_SCHEMA)
    got = {r.vehicle_id: r for r in mart_trips_enriched(trips, snaps, plans).collect()}
    assert got["a"].fare_pln == pytest.approx(6.94)
    assert got["b"].fare_pln == 0.0 and got["c"].fare_pln == 0.0 and got["e"].fare_pln == 0.0
    assert got[None].fare_pln == 0.0
    assert got["d"].speed_kmh is None and got["d"].fare_pln == pytest.approx(1.99)
    assert got["a"].speed_kmh == pytest.approx(1.112 / (4 / 60))


def test_two_plans_at_departure_fan_out_with_summed_charges(spark):
    trips = spark.createDataFrame([ride("a", 4)], TRIP_SCHEMA)
    snaps = spark.createDataFrame([("a", T0, "std"), ("a", T0, "block"), ("a", T0, "std")],
                                  SNAP_SCHEMA)
    plans = spark.createDataFrame(PLANS, PLAN_SCHEMA)
    rows = priced_ride_plans(trips, snaps, plans).collect()
    assert sorted(r.pricing_plan_id for r in rows) == ["block", "std"]
    # One unlock (the smaller, 0.00) plus 4.95 of per-minute charges and 2.00 for the block.
    assert {round(r.fare_pln, 6) for r in rows} == {round(0.0 + 5 * 0.99 + 2.0, 6)}
