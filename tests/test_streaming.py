"""Incremental ride and mart maintenance equals a full rebuild, late reports included."""

from __future__ import annotations

import datetime as dt
import re

from fleetlens.plans.bronze import bronze_station_status, bronze_vehicle_status
from fleetlens.plans.gold import mart_fleet_health_hourly, mart_station_utilization_hourly
from fleetlens.plans.silver import fct_station_snapshots, fct_vehicle_snapshots, fct_vehicle_trips
from fleetlens.streaming.alerts import EmptyAlerts
from fleetlens.streaming.marts import FleetHealthUpserts, UtilizationUpserts
from fleetlens.streaming.trips import TripMerger
from tests.helpers import assert_same_rows

REPORTS = ("poll_file string, system_id string, fetched_at timestamp, bike_id string, "
           "vehicle_type_id string, pricing_plan_id string, lat double, lon double, "
           "current_range_meters double, current_fuel_percent double, is_disabled boolean, "
           "is_reserved boolean, last_reported bigint")
T0 = 1_792_900_000
M = 1 / 111_320.0


def report(vid, epoch, lat, fetched_offset=0, fuel=0.5, disabled=False):
    fetched = dt.datetime.fromtimestamp(epoch + 30 + fetched_offset, dt.timezone.utc)
    return ("f", "sys", fetched, vid, "t", "p", lat, 19.9, 1000.0, fuel, disabled, False, epoch)


def track():
    """Vehicle a rides 400 m; its stationary mid-ride poll arrives hours late."""
    rows = [report("a", T0 + 60 * p, 50.0 + M * 100 * min(max(p - 2, 0), 4)) for p in range(9)]
    rows += [report("b", T0 + 60 * p, 50.1 + M * 60 * p, fuel=None) for p in range(6)]
    late = report("a", T0 + 60 * 4 + 30, 50.0 + M * 200, fetched_offset=4 * 3600)
    return rows, late


def test_late_report_splits_a_ride_as_a_rebuild_would(spark, tmp_path):
    rows, late = track()
    merger = TripMerger(str(tmp_path / "trips"))
    merger(spark.createDataFrame(rows, REPORTS), 0)
    before = merger.read(spark).where("vehicle_id = 'a'").count()
    merger(spark.createDataFrame([late], REPORTS), 1)
    merger(spark.createDataFrame([late], REPORTS), 1)  # a replayed batch changes nothing
    full = fct_vehicle_trips(fct_vehicle_snapshots(bronze_vehicle_status(
        spark.createDataFrame(rows + [late], REPORTS))))
    assert_same_rows(merger.read(spark).collect(), full.collect())
    assert before == 1 and merger.read(spark).where("vehicle_id = 'a'").count() == 2


def test_fleet_upserts_reopen_late_hours(spark, tmp_path):
    rows, late = track()
    upserts = FleetHealthUpserts(str(tmp_path / "fleet"))
    upserts(spark.createDataFrame(rows[:5], REPORTS), 0)
    upserts(spark.createDataFrame(rows[5:], REPORTS), 1)
    upserts(spark.createDataFrame([late, late], REPORTS), 2)
    full = mart_fleet_health_hourly(fct_vehicle_snapshots(bronze_vehicle_status(
        spark.createDataFrame(rows + [late, late], REPORTS))))
    assert_same_rows(upserts.read(spark).collect(), full.collect())


def test_utilization_upserts_count_copies(spark, tmp_path):
    schema = ("poll_file string, fetched_at timestamp, data struct<stations: array<struct<"
              "station_id: string, is_installed: boolean, is_renting: boolean, "
              "is_returning: boolean, num_bikes_available: bigint, vehicle_types_available: "
              "array<struct<vehicle_type_id: string, count: bigint>>, last_reported: bigint>>>")

    def doc(p, bikes):
        at = dt.datetime.fromtimestamp(T0 + 60 * p, dt.timezone.utc)
        return (f"f{p}", at, ([("h1", True, True, True, bikes, None, T0 + 60 * p),
                               ("h2", True, bikes > 0, True, None, [], T0 + 60 * p)],))
    docs = [doc(p, p % 3) for p in range(8)]
    upserts = UtilizationUpserts(str(tmp_path / "util"))
    for i, part in enumerate((docs[:3], docs[3:6], docs[6:] + docs[6:])):
        upserts(spark.createDataFrame(part, schema), i)
    full = mart_station_utilization_hourly(fct_station_snapshots(bronze_station_status(
        spark.createDataFrame(docs + docs[6:], schema))))
    assert_same_rows(upserts.read(spark).collect(), full.collect())


STATUS = ("poll_file string, fetched_at timestamp, data struct<stations: array<struct<"
          "station_id: string, is_installed: boolean, is_renting: boolean, "
          "is_returning: boolean, num_bikes_available: bigint, vehicle_types_available: "
          "array<struct<vehicle_type_id: string, count: bigint>>, last_reported: bigint>>>")


def status(hub, epoch, bikes):
    at = dt.datetime.fromtimestamp(epoch, dt.timezone.utc)
    return (f"f{epoch}", at, ([(hub, True, True, True, bikes, None, epoch)],))


def test_a_late_report_splits_an_alerted_spell(spark, tmp_path):
    day = 86400
    alerts = EmptyAlerts(str(tmp_path / "alerts"))
    assert alerts.read(spark).count() == 0
    batches = [[status("h", T0, 3), status("h", T0 + 60, 0), status("h", T0 + day, 0)],
               [status("h", T0 + 2 * day, 4), status("g", T0, 0)],
               [status("h", T0 + 120, 2)]]  # late: the spell had ended, and began anew the next day
    for i, rows in enumerate(batches):
        alerts(spark.createDataFrame(rows, STATUS), i)
    alerts(spark.createDataFrame(batches[1], STATUS), 1)  # run again after a restart
    got = {(r.station_id, int(r.alert_at.timestamp()) - T0, r.kind) for r in alerts.read(spark).collect()}
    assert got == {("h", 60, "empty"), ("h", 120, "recovered"), ("h", day, "empty"),
                   ("h", 2 * day, "recovered"), ("g", 0, "empty")}
    assert alerts.read(spark).count() == 5


def test_no_rides_give_an_empty_table(spark, tmp_path):
    merger = TripMerger(str(tmp_path / "none"))
    assert merger.read(spark).count() == 0
    merger(spark.createDataFrame([report("a", T0, 50.0)], REPORTS), 0)
    assert merger.read(spark).count() == 0


def test_a_batch_reads_only_its_own_buckets(spark, tmp_path):
    merger = TripMerger(str(tmp_path / "buckets"))
    merger(spark.createDataFrame([report(v, T0, 50.0) for v in "abcdefgh"], REPORTS), 0)
    plan = merger._current_starts(spark, 1, [3])._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"PartitionFilters: \[([^\]]*)", plan)
    assert len(scans) >= 2 and all(re.search(r"_bucket#\d+ = 3", scan) for scan in scans), plan


def test_a_batch_may_follow_one_without_island_starts(spark, tmp_path):
    merger = TripMerger(str(tmp_path / "single"))
    for batch in range(2):
        merger(spark.createDataFrame([report("a", T0 + 60 * batch, 50.0 + M * 100 * batch)], REPORTS), batch)
    assert merger.read(spark).count() == 1


def test_a_new_poll_revises_only_the_tail_of_a_track(spark, tmp_path):
    # Two rides separated by a stop, then one more poll arrives at the end.
    offsets = [0, 100, 200, 300, 300, 300, 400, 500, 600]
    rows = [report("a", T0 + 60 * p, 50.0 + M * m) for p, m in enumerate(offsets)]
    extra = report("a", T0 + 60 * 9, 50.0 + M * 700)
    merger = TripMerger(str(tmp_path / "tail"))
    merger(spark.createDataFrame(rows, REPORTS), 0)
    merger(spark.createDataFrame([extra], REPORTS), 1)
    revised = spark.read.parquet(str(tmp_path / "tail" / "rides")).where("_batch = 1").collect()
    assert len(revised) == 1 and revised[0].departed_at > dt.datetime.fromtimestamp(T0 + 60 * 4)
    full = fct_vehicle_trips(fct_vehicle_snapshots(bronze_vehicle_status(
        spark.createDataFrame(rows + [extra], REPORTS))))
    assert_same_rows(merger.read(spark).collect(), full.collect())
    assert full.count() == 2


def test_one_island_start_an_hour_is_stored(spark, tmp_path):
    """A parked vehicle opens an island with every report; the merge needs to find only one of them again."""
    reports = spark.range(240).selectExpr(
        "'parked' as bike_id", "'t' as vehicle_type_id", "'p' as pricing_plan_id", "50.0D as lat", "19.9D as lon", "1.0D as current_range_meters",
        "0.5D as current_fuel_percent", "false as is_disabled", "false as is_reserved", "1789300800 + id * 60 as last_reported")
    TripMerger(str(tmp_path))(reports, 0)
    assert 3 <= spark.read.parquet(f"{tmp_path}/starts").count() <= 5
