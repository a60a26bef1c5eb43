"""Fares as of departure against a plain search, on rides and tariffs made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetlens.plans.fares import fares_as_of_departure, telling_reports

DAY = dt.datetime(2026, 10, 20)
PLANS = "array<struct<plan_id: string, price: double, per_min_pricing: array<struct<start: long, interval: long, rate: double>>>>"


def plain_fare(price, tiers, minutes):
    if not tiers:
        return 0.0
    tiers, fare = sorted(tiers), price
    for k, (start, interval, rate) in enumerate(tiers):
        last = minutes if k + 1 == len(tiers) else min(minutes, tiers[k + 1][0] - 1)
        fare += math.ceil((last - start + 1) / max(interval, 1)) * rate if minutes > start else 0
    return fare


def test_fares_equal_a_plain_search(spark):
    source = random.Random(6)
    reports = [(f"v{source.randrange(4)}", DAY + dt.timedelta(minutes=source.randrange(6_000)), source.choice(["a", "b", "B", "gone", "free", None])) for _ in range(300)]
    reports += [("v0", DAY, "b"), ("v0", DAY, "a"), (None, DAY, "a")]
    trips = [(f"v{k % 5}", DAY + dt.timedelta(minutes=17 * k), source.choice([1, 5, 31, 200])) for k in range(400)] + [(None, DAY, 3), ("v0", DAY - dt.timedelta(days=9), 3)]
    polls = []
    for day in range(-2, 5):
        plans = [("a", 1.0 + day, [(0, 1, 0.5 + day), (30, 5, 2.0)][:: source.choice([1, -1])]), ("b", 2.0, [(0, 0, 1.0)]), ("free", 9.0, [])]
        plans = plans[: source.choice([2, 3])] if day else plans[1:]
        # 22:00 UTC is midnight in Warsaw.
        polls.append((f"f{day}", DAY + dt.timedelta(days=day, hours=-2), plans + [("a", 99.0, [(0, 1, 9.0)])] * (day == 1)))
    polls += [polls[3], ("f00", polls[3][1], [("b", 7.0, [(0, 1, 1.0)])])]
    utc = dt.timezone.utc
    got = fares_as_of_departure(
        spark.createDataFrame(trips, "vehicle_id string, departed_at timestamp_ntz, duration_min long"),
        spark.createDataFrame(reports, "vehicle_id string, measured_at timestamp_ntz, pricing_plan_id string"),
        spark.createDataFrame([(f, t.replace(tzinfo=utc), (p,)) for f, t, p in polls], f"poll_file string, fetched_at timestamp, data struct<plans: {PLANS}>")).collect()
    found = {(r["vehicle_id"], r["departed_at"]): r for r in got}
    assert len(got) == len(trips) == len(found)
    for vehicle, departed, minutes in trips:
        known = [(-(departed - t), p) for v, t, p in reports if v == vehicle and v and p and t <= departed]
        plan = min((-t, p) for t, p in known)[1] if known else None
        valid = [(t, f, next(e for e in plans if e[0] == plan)) for f, t, plans in polls
                 if t + dt.timedelta(hours=2) <= departed and any(e[0] == plan for e in plans)]
        row = found[vehicle, departed]
        assert row["pricing_plan_id"] == plan
        if valid:
            t, _, (_, price, tiers) = max(valid, key=lambda v: v[:2])
            assert row["tariff_fetched_at"].astimezone(utc).replace(tzinfo=None) == t
            assert row["fare_pln"] == pytest.approx(plain_fare(price, tiers, minutes))
        else:
            assert row["tariff_fetched_at"] is None and row["fare_pln"] == 0.0


def test_an_hour_with_a_single_plan_needs_one_report(spark):
    def at(minute):
        return DAY + dt.timedelta(minutes=minute)

    steady = [("v", at(m), "a") for m in range(5, 120)]
    switching = [("w", at(m), "a" if m < 30 else "b") for m in range(10, 50, 10)] + [("w", at(30), "a"), ("w", at(70), None), (None, at(1), "a")]
    reports = spark.createDataFrame(steady + switching, "vehicle_id string, measured_at timestamp_ntz, pricing_plan_id string")
    assert sorted(map(tuple, telling_reports(reports).collect())) == [
        ("v", at(5), "a"), ("v", at(60), "a"), ("w", at(10), "a"), ("w", at(20), "a"), ("w", at(30), "a"), ("w", at(40), "b")]
