"""Local time, feed flattening, hourly marts and dashboard reports on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.clock import epoch_to_local, minute_boundaries
from fleetlens.plans import bronze, gold, silver

STATION_DOC = ("poll_file string, data struct<stations: array<struct<station_id: string, "
               "is_installed: boolean, is_renting: boolean, is_returning: boolean, "
               "num_bikes_available: bigint, vehicle_types_available: "
               "array<struct<vehicle_type_id: string, count: bigint>>, last_reported: bigint>>>")
INFO_DOC = ("poll_file string, data struct<stations: array<struct<station_id: string, "
            "name: string, lat: double, lon: double, vehicle_capacity: map<string, bigint>>>>")


@pytest.mark.parametrize("epoch,local", [
    (1704151800, dt.datetime(2024, 1, 2, 0, 30)),
    (1711846740, dt.datetime(2024, 3, 31, 1, 59)),
    (1711846800, dt.datetime(2024, 3, 31, 3, 0)),
    (1729989000, dt.datetime(2024, 10, 27, 2, 30)),
    (1729992600, dt.datetime(2024, 10, 27, 2, 30)),
])
def test_local_wall_clock(spark, epoch, local):
    row = spark.range(1).select(epoch_to_local(F.lit(epoch)).alias("t")).first()
    assert row.t == local


def test_local_date_can_lead_the_utc_date(spark):
    df = spark.createDataFrame([(1704151800,)], "last_reported bigint")
    row = bronze.with_local_time(df, "last_reported").first()
    assert row.dt == dt.date(2024, 1, 2)
    assert row.reported_at_utc.timestamp() == 1704151800
    assert row.reported_at_local == dt.datetime(2024, 1, 2, 0, 30)


def test_minute_boundaries(spark):
    a, b = dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 1)
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minute_boundaries("a", "b").alias("m")).first().m == 1


def test_parked_vehicles_sum_known_counts(spark):
    def station(sid, counts):
        types = None if counts is None else [("t", c) for c in counts]
        return (sid, True, True, True, 1, types, 1704151800)
    doc = ("f", ([station("a", [2, 3]), station("b", [2, None]), station("c", []),
                  station("d", None)],))
    polls = spark.createDataFrame([doc], STATION_DOC)
    snaps = silver.fct_station_snapshots(bronze.bronze_station_status(polls))
    got = {r.station_id: r.vehicles_parked for r in snaps.collect()}
    assert got == {"a": 5, "b": 2, "c": 0, "d": 0}


def test_empty_and_null_station_arrays_give_no_rows(spark):
    polls = spark.createDataFrame([("f1", ([],)), ("f2", (None,)), ("f3", None)], STATION_DOC)
    assert bronze.bronze_station_status(polls).count() == 0


def test_hub_dimension_keeps_newest_and_absent_hubs(spark):
    old = ("x/static/2026-10-24/station_information_20261024T100000.json",
           ([("h1", "Old name", 50.0, 19.9, {"a": 2, "b": 3}),
             ("h2", "Gone later", 50.1, 19.9, {})],))
    new = ("x/static/2026-10-24/station_information_20261024T110000.json",
           ([("h1", "New name", 50.0, 19.9, None)],))
    polls = spark.createDataFrame([new, old], INFO_DOC)
    got = {r.station_id: r for r in bronze.dim_stations(polls).collect()}
    assert got["h1"].station_name == "New name" and got["h1"].capacity == 0
    assert got["h2"].station_name == "Gone later" and got["h2"].capacity == 0
    older = spark.createDataFrame([old], INFO_DOC)
    assert bronze.dim_stations(older).where("station_id = 'h1'").first().capacity == 5


def test_utilization_shares_keep_nulls_in_the_denominator(spark):
    t = dt.datetime(2026, 10, 24, 10, 5)
    rows = [("h", t, 0, True), ("h", t, 2, True), ("h", t, 4, False), ("h", t, None, None)]
    snaps = spark.createDataFrame(rows, "station_id string, measured_at timestamp_ntz, "
                                        "num_bikes_available bigint, is_renting boolean")
    r = gold.mart_station_utilization_hourly(snaps).first()
    assert (r.polls, r.avg_bikes_available, r.min_bikes_available, r.max_bikes_available) == \
        (4, 2.0, 0, 4)
    assert r.empty_share == 0.25 and r.renting_share == 0.5
    assert r.hour == dt.datetime(2026, 10, 24, 10, 0)


def test_fleet_health_battery_and_low_share(spark):
    t = dt.datetime(2026, 10, 24, 10, 5)
    rows = [("v1", "t", t, 0.1, 100.0, False, False), ("v2", "t", t, 0.2, None, True, False),
            ("v2", "t", t, 0.9, 300.0, False, True), ("v3", "t", t, None, None, False, None)]
    snaps = spark.createDataFrame(rows, "vehicle_id string, vehicle_type_id string, "
                                        "measured_at timestamp_ntz, current_fuel_percent double, "
                                        "current_range_meters double, is_disabled boolean, "
                                        "is_reserved boolean")
    r = gold.mart_fleet_health_hourly(snaps).first()
    assert r.observations == 4 and r.distinct_vehicles == 3
    assert r.avg_battery_pct == pytest.approx(0.4) and r.min_battery_pct == 0.1
    assert r.low_battery_share == 0.25 and r.avg_range_m == 200.0
    assert r.disabled_share == 0.25 and r.reserved_share == 0.25
