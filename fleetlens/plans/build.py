"""Full refresh: raw feed tables to the eleven layered tables, then the data rules.

Each table is written (replacing earlier output) and read back, and later
steps read the written tables - so every step starts from durable files and
a lost executor never forces recomputation of earlier layers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clock import LOCAL_TZ
from fleetlens.plans import bronze, gold, silver
from fleetlens.plans.quality import check_rules, null_counts
from fleetlens.sources.landed import FullHistory, Landing
from fleetlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERED_TABLES: dict[str, tuple[str, list[str] | None]] = {
    "bronze_vehicle_status": ("bronze", ["dt"]),
    "bronze_station_status": ("bronze", ["dt"]),
    "bronze_pricing_plans": ("bronze", None),
    "dim_stations": ("silver", None),
    "fct_vehicle_snapshots": ("silver", ["dt"]),
    "fct_station_snapshots": ("silver", ["dt"]),
    "fct_vehicle_trips": ("silver", None),
    "mart_trips_enriched": ("gold", None),
    "mart_station_utilization_hourly": ("gold", None),
    "mart_fleet_health_hourly": ("gold", None),
    "mart_station_od_flows_hourly": ("gold", None),
}
"""The layered tables in build order: layer and partition columns."""


def build_tables(spark: SparkSession, root: str, warehouse: Warehouse, tz: str = LOCAL_TZ,
                 landing: Landing | None = None) -> dict[str, DataFrame]:
    """Write all eleven tables in dependency order; return them as read back.

    They are built from ``landing``, by default the landed tables under ``root``. Rows, and nulls where there should be none, are counted in one pass over each written table (``warehouse.measured``).
    """
    landing = landing or Landing(spark, root)
    built: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        layer, partition_by = LAYERED_TABLES[name]
        built[name] = warehouse.write(df, layer, name, partition_by, null_counts(name))
        return built[name]

    vehicles = put("bronze_vehicle_status",
                   bronze.bronze_vehicle_status(landing.vehicle_reports(), tz))
    stations_raw = put("bronze_station_status",
                       bronze.bronze_station_status(landing.station_status_polls(), tz))
    plans = put("bronze_pricing_plans", bronze.bronze_pricing_plans(landing.plan_polls()))
    hubs = put("dim_stations", bronze.dim_stations(landing.station_info_polls()))
    snapshots = put("fct_vehicle_snapshots", silver.fct_vehicle_snapshots(vehicles))
    station_snapshots = put("fct_station_snapshots", silver.fct_station_snapshots(stations_raw))
    trips = put("fct_vehicle_trips", silver.fct_vehicle_trips(snapshots))
    put("mart_trips_enriched", gold.mart_trips_enriched(trips, snapshots, plans))
    put("mart_station_utilization_hourly",
        gold.mart_station_utilization_hourly(station_snapshots))
    put("mart_fleet_health_hourly", gold.mart_fleet_health_hourly(snapshots))
    put("mart_station_od_flows_hourly", gold.mart_station_od_flows_hourly(trips, hubs))
    return built


def build_all(spark: SparkSession, root: str, warehouse: Warehouse,
              tz: str = LOCAL_TZ) -> DataFrame:
    """Build every table, run the data rules, and return (table_name, rows) per table.

    A failing data rule is logged, not raised.
    """
    built = build_tables(spark, root, warehouse, tz)
    checks = check_rules(spark, built, measured=warehouse.measured)
    for row in checks.where("not passed").collect():
        log.warning("data rule failed: %s.%s %s (%d rows)", row.table_name, row.column_name,
                    row.rule, row.failures)
    counts = [(name, warehouse.measured[name]["rows"]) for name in built]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def build_from_full_history(landing: Landing, warehouse: Warehouse, tz: str = LOCAL_TZ) -> DataFrame:
    """Build every table from raw documents and polls together; (table_name, rows, starts_at) per table.

    ``starts_at`` is the earliest local time in the table, null for catalogues.
    """
    built = build_tables(landing.spark, landing.root, warehouse, tz, FullHistory(landing))
    found = []
    for name, df in built.items():
        times = [c for c in ("reported_at_local", "measured_at", "departed_at", "hour") if c in df.columns]
        start = df.agg(F.min(times[0])).first()[0] if times and name not in ("bronze_pricing_plans", "dim_stations") else None
        found.append((name, warehouse.measured[name]["rows"], start))
    return landing.spark.createDataFrame(found, "table_name string, rows bigint, starts_at timestamp_ntz")


def built_table_catalog(spark: SparkSession, warehouse: Warehouse,
                        schemas: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """One row per column of each built table: name, 1-based position, column, type.

    ``schemas`` gives each table's columns in their defined order. Opening a
    table that was not built raises an error naming it.
    """
    rows = []
    for name, columns in schemas.items():
        layer, _ = LAYERED_TABLES[name]
        written = warehouse.read(layer, name)
        types = {f.name: f.dataType.simpleString() for f in written.schema.fields}
        for position, (column, _) in enumerate(columns, start=1):
            rows.append((name, position, column, types.get(column)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")
