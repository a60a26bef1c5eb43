"""From the poller's JSON files to the gold tables, in a session zone with daylight saving."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from fleetlens import jobs
from fleetlens.plans.build import build_tables
from fleetlens.sources.warehouse import Warehouse

T0 = 1_792_900_000  # 2026-10-25 10:26:40 UTC
LAT, LON = 50.0614, 19.9366


def east(metres: float) -> float:
    return LON + metres / (111_320.0 * math.cos(math.radians(LAT)))


def write(root, system, folder, feed, epoch, doc):
    stamp = dt.datetime.fromtimestamp(epoch, dt.timezone.utc)
    path = root / system / folder / stamp.strftime("%Y-%m-%d")
    path.mkdir(parents=True, exist_ok=True)
    (path / f"{feed}_{stamp.strftime('%Y%m%dT%H%M%S')}.json").write_text(json.dumps(doc))


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    # Made-up poller output for the test: one city, one rider, two hubs, one tariff.
    raw = tmp_path_factory.mktemp("json")
    for p in range(10):
        epoch = T0 + 60 * p
        metres = 100 * min(max(p - 3, 0), 4)
        bikes = [{"bike_id": "rider", "lat": LAT, "lon": east(metres), "is_disabled": False,
                  "is_reserved": False, "vehicle_type_id": "t", "pricing_plan_id": "std",
                  "current_fuel_percent": 0.5, "last_reported": epoch},
                 {"bike_id": "parked", "lat": LAT + 0.001, "lon": LON, "is_disabled": False,
                  "is_reserved": False, "last_reported": T0}]
        write(raw, "sys-a", "free_bike_status", "free_bike_status", epoch,
              {"last_updated": epoch, "ttl": 60, "data": {"bikes": bikes}})
        stations = [{"station_id": "h1", "num_bikes_available": 0 if p > 3 else 1,
                     "is_installed": True, "is_renting": True, "is_returning": True,
                     "vehicle_types_available": [{"vehicle_type_id": "t", "count": 1}],
                     "last_reported": epoch}]
        write(raw, "sys-a", "station_status", "station_status", epoch,
              {"last_updated": epoch, "ttl": 60, "data": {"stations": stations}})
    write(raw, "sys-a", "static", "station_information", T0,
          {"last_updated": T0, "data": {"stations": [
              {"station_id": "h1", "name": "Start", "lat": LAT, "lon": LON,
               "vehicle_capacity": {"t": 5}},
              {"station_id": "h2", "name": "End", "lat": LAT, "lon": east(400)}]}})
    write(raw, "shared", "static", "system_pricing_plans", T0,
          {"last_updated": T0, "data": {"plans": [
              {"plan_id": "std", "name": "Standard", "currency": "PLN", "price": 1.99,
               "per_min_pricing": [{"start": 0, "interval": 1, "rate": 0.99}]}]}})
    write(raw, "shared", "static", "vehicle_types", T0,
          {"data": {"vehicle_types": [{"vehicle_type_id": "t", "form_factor": "scooter"}]}})
    (raw / "sys-a" / "free_bike_status" / "2026-10-25" /
     "free_bike_status_20261025T110000.json").write_text('{"data": {"bikes": [')
    root = tmp_path_factory.mktemp("landing")
    jobs.land_poll_files(spark, str(raw), str(root))
    return str(root)


def test_landed_tables_keep_every_entry(spark, landing):
    reports = spark.read.parquet(f"{landing}/vehicle_reports.parquet")
    assert reports.count() == 20
    row = reports.where("bike_id = 'rider'").orderBy("last_reported").first()
    assert row.system_id == "sys-a" and row.fetched_at.timestamp() == T0
    assert spark.read.parquet(f"{landing}/quarantine.parquet").count() == 1
    assert spark.read.parquet(f"{landing}/plan_polls.parquet").count() == 1


def test_json_files_to_gold_tables(spark, landing, tmp_path):
    built = build_tables(spark, landing, Warehouse(spark, str(tmp_path / "build")))
    trips = built["mart_trips_enriched"].collect()
    assert len(trips) == 1
    assert trips[0].vehicle_id == "rider" and trips[0].duration_min == 4
    assert trips[0].fare_pln == pytest.approx(6.94)
    flows = built["mart_station_od_flows_hourly"].collect()
    assert [(f.start_station_id, f.end_station_id, f.trips_count) for f in flows] == \
        [("h1", "h2", 1)]
    assert built["dim_stations"].where("station_id = 'h1'").first().capacity == 5
    utilization = built["mart_station_utilization_hourly"].collect()
    assert sum(u.polls for u in utilization) == 10
