"""The full build: layered tables written in order, repeatable, and described by the catalogue."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans.build import LAYERED_TABLES, build_all, build_tables, built_table_catalog
from fleetlens.plans.pipeline import FleetPipeline
from fleetlens.plans.quality import check_rules, duplicate_keys, null_violations
from fleetlens.sources.warehouse import TableNotBuiltError, Warehouse
from tests.helpers import bag


def test_second_build_gives_the_same_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    store = Warehouse(spark, str(tmp_path / "build"))
    first = {r.table_name: r.rows for r in build_all(spark, root, store).collect()}
    snapshot = {name: bag(df.collect()) for name, df in
                build_tables(spark, root, store).items() if name != "bronze_vehicle_status"}
    second = {r.table_name: r.rows for r in build_all(spark, root, store).collect()}
    assert first == second and list(first) == list(LAYERED_TABLES)
    pipeline = FleetPipeline(spark, root)
    for name, rows in snapshot.items():
        layer, _ = LAYERED_TABLES[name]
        assert bag(store.read(layer, name, getattr(pipeline, name).schema).collect()) == rows
        assert first[name] == sum(rows.values())


def test_catalogue_lists_columns_and_names_missing_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    pipeline = FleetPipeline(spark, root)
    schemas = {name: [(f.name, f.dataType.simpleString()) for f in getattr(pipeline, name).schema]
               for name in LAYERED_TABLES}
    store = Warehouse(spark, str(tmp_path / "empty"))
    with pytest.raises(TableNotBuiltError, match="bronze_vehicle_status"):
        built_table_catalog(spark, store, schemas)
    build_all(spark, root, store)
    rows = built_table_catalog(spark, store, schemas).collect()
    got = {(r.table_name, r.position): (r.column_name, r.data_type) for r in rows}
    assert got[("fct_vehicle_snapshots", 5)] == ("dt", "date")
    assert got[("bronze_station_status", 6)] == (
        "vehicle_types_available", "array<struct<vehicle_type_id:string,count:bigint>>")
    assert all(want == got[(t, i + 1)] for t, cols in schemas.items() for i, want in enumerate(cols))


#: Made up: older raw documents whose fields differ from those of the polls, one cut off, one delivered twice, one also polled.
DOCUMENTS = [
    ("s/free_bike_status/2026-10-23/free_bike_status_20261023T100000.json", '{"last_updated": 1, "ttl": 60, "data": {"bikes": ['
     '{"bike_id": "old", "lat": 50.0, "lon": "east", "is_disabled": false, "last_reported": 1792749600, "colour": "red"}]}}'),
    ("s/free_bike_status/2026-10-23/free_bike_status_20261023T100100.json", '{"last_updated": 1, "data": {"bikes": [{"bike_id": "cut'),
    ("s/static/2026-10-23/station_information_20261023T100000.json",
     '{"last_updated": 1, "data": {"stations": [{"station_id": "old hub", "name": "Old", "lat": 50.0, "lon": 20.0}]}}'),
]


def test_full_history_adds_older_documents(spark, data_dir, tmp_path):
    root, given = str(tmp_path / "landing"), os.path.join(data_dir, "sf0.001")
    for table in ("vehicle_reports", "station_status_polls", "station_info_polls", "plan_polls"):
        spark.read.parquet(f"{given}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    polled = spark.read.parquet(f"{given}/vehicle_reports.parquet").first()["poll_file"]
    files = [*DOCUMENTS, DOCUMENTS[0], (polled, DOCUMENTS[0][1])]
    kinds = {"free": "free_bike_status", "stat": "station_information"}
    rows = [(p, "s", kinds[p.rsplit("/", 1)[1][:4]], b) for p, b in files[:4]] + [(polled, "s", "free_bike_status", files[4][1])]
    (spark.createDataFrame(rows, "path string, system_id string, feed string, body string")
     .selectExpr("path", "system_id", "feed", "timestamp '2026-10-23 10:00:00 UTC' as fetched_at", "body").write.parquet(f"{root}/feed_files.parquet"))
    found = {r["table_name"]: r for r in jobs.build_from_full_history(spark, root).collect()}
    plain = {r["table_name"]: r["rows"] for r in build_all(spark, given, Warehouse(spark, str(tmp_path / "plain"))).collect()}
    assert list(found) == list(LAYERED_TABLES)
    assert {t: r["rows"] - plain[t] for t, r in found.items() if r["rows"] != plain[t]} == {"bronze_vehicle_status": 1, "dim_stations": 1, "fct_vehicle_snapshots": 1, "mart_fleet_health_hourly": 1}
    assert found["bronze_vehicle_status"]["starts_at"] == found["fct_vehicle_snapshots"]["starts_at"] == dt.datetime(2026, 10, 23, 12)
    assert found["dim_stations"]["starts_at"] is None


def test_dashboard_reads_only_written_marts(spark, data_dir, tmp_path):
    root = str(tmp_path / "nothing landed")
    with pytest.raises(TableNotBuiltError, match="mart_station_utilization_hourly"):
        jobs.dashboard_tables(spark, root)
    given = os.path.join(data_dir, "sf0.001")
    build_all(spark, given, jobs.warehouse_for(spark, root))
    first = jobs.dashboard_tables(spark, root).collect()
    assert first == jobs.dashboard_tables(spark, root).collect()
    trips = jobs.revenue_by_hour_of_day(spark, given).collect()
    revenue = next(r for r in first if r["dataset"] == "revenue_by_hour_of_day")
    assert revenue["rows"] == len(trips) and revenue["total"] == pytest.approx(sum(r["revenue_pln"] or 0 for r in trips))
    assert [r["dataset"] for r in first if r["total"] is None] == [r["dataset"] for r in first if r["data_until"] is None] == ["station_names"]


def test_rules_count_nulls_and_repeated_keys(spark):
    table = spark.createDataFrame([("a", 1), ("a", None), ("b", None), (None, 2), (None, 2)], "k string, v int")
    assert null_violations(table, ["k", "v"]) == {"k": 2, "v": 2}
    assert [tuple(r) for r in duplicate_keys(table, ["k"]).collect()] == [("a", 2)]
    rules = [("t", "k", "not_null"), ("t", "k", "unique"), ("t", "v", "unique")]
    expected = [("t", "k", "not_null", 2, False), ("t", "k", "unique", 1, False), ("t", "v", "unique", 1, False)]
    assert [tuple(r) for r in check_rules(spark, {"t": table}, rules).collect()] == expected
    assert [tuple(r) for r in check_rules(spark, {"t": table}, rules, {"t": {"rows": 5, "k": 2}}).collect()] == expected


def test_partitioned_tables_are_written_without_a_shuffle(spark, tmp_path):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(0, 8_000, 1, 4).selectExpr("id", "id % 2 as day")
    written = Warehouse(spark, str(tmp_path)).write(rows, "bronze", "rows", ["day"])
    spans = written.groupBy(F.input_file_name()).agg((F.max("id") - F.min("id")).alias("span"), F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in spans) == 8_000 and max(r["span"] for r in spans) < 2_000  # each file holds rows of one task
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
