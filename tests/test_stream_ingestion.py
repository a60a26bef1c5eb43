"""Stream ingestion survives a restart and re-delivery; the archive round-trips exactly."""

from __future__ import annotations

import datetime as dt
import json
from fleetlens.streaming.alerts import EmptyAlerts, hub_reports, start_empty_alerts
from fleetlens.streaming.ingest import start_document_ingestion, start_station_snapshot_stream

FILES = "path string, feed string, fetched_at timestamp, body string"
T = dt.datetime(2026, 10, 24, 12, tzinfo=dt.timezone.utc)


def bikes_doc(ids) -> str:
    return json.dumps({"data": {"bikes": [{"bike_id": i, "lat": 50.0, "lon": 19.9,
                                           "is_disabled": False, "is_reserved": False,
                                           "last_reported": 1792864000} for i in ids]}})


def land(spark, folder, rows):
    spark.createDataFrame(rows, FILES).coalesce(1).write.mode("overwrite").parquet(folder)


def run(spark, landing, out):
    stream = (spark.readStream.schema(FILES).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(landing))
    queries = start_document_ingestion(stream, "free_bike_status", f"{out}/rows",
                                       f"{out}/quarantine", f"{out}/checkpoints",
                                       {"availableNow": True})
    for q in queries:
        q.awaitTermination()


def test_ingestion_restart_neither_loses_nor_repeats(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Made-up poll documents for the test; the third one is deliberately cut short.
    first = ("x/free_bike_status/d/free_bike_status_20261024T120000.json", "free_bike_status", T,
             bikes_doc(["a", "b"]))
    second = ("x/free_bike_status/d/free_bike_status_20261024T120100.json", "free_bike_status",
              T, bikes_doc(["c"]))
    broken = ("x/free_bike_status/d/free_bike_status_20261024T120200.json", "free_bike_status",
              T, bikes_doc(["d"])[:20])
    land(spark, f"{landing}/b0", [first])
    run(spark, landing, out)
    land(spark, f"{landing}/b1", [second, broken, first])   # `first` is delivered again
    land(spark, f"{landing}/b2", [second])
    run(spark, landing, out)
    rows = spark.read.parquet(f"{out}/rows").collect()
    assert sorted(r.vehicle_id for r in rows) == ["a", "b", "c"]
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r.path for r in bad] == [broken[0]]


def test_alert_stream_emits_each_transition_once(spark, tmp_path):
    schema = ("poll_file string, fetched_at timestamp, data struct<stations: array<struct<"
              "station_id: string, is_installed: boolean, is_renting: boolean, "
              "is_returning: boolean, num_bikes_available: bigint, vehicle_types_available: "
              "array<struct<vehicle_type_id: string, count: bigint>>, last_reported: bigint>>>")

    def doc(p, bikes):
        return (f"f{p}", T, ([("h", True, True, True, bikes, None, 1792864000 + 60 * p)],))
    landing, kept = str(tmp_path / "landing"), EmptyAlerts(str(tmp_path / "alerts"))
    batches = [[doc(0, 2), doc(1, 0)], [doc(1, 0), doc(2, 0)], [doc(3, 4), doc(4, 0)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/b{i}")
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", True).parquet(landing))
        start_empty_alerts(stream, kept, f"{tmp_path}/checkpoint", {"availableNow": True}) \
            .awaitTermination()
    alerts = sorted((r.kind, int(r.alert_at.timestamp())) for r in kept.read(spark).collect())
    assert alerts == [("empty", 1792864060), ("empty", 1792864240), ("recovered", 1792864180)]
    assert hub_reports(spark.createDataFrame(batches[0], schema)).count() == 2

    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(landing))
    start_station_snapshot_stream(stream, str(tmp_path / "snaps"), str(tmp_path / "snap-ckpt"),
                                  {"availableNow": True}).awaitTermination()
    snaps = spark.read.parquet(str(tmp_path / "snaps"))
    assert snaps.count() == 6 and snaps.where("vehicles_parked != 0").count() == 0
