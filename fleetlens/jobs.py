"""Runnable jobs: each takes a SparkSession and a landing root and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs for the eleven
layered tables write their table (replacing earlier output) under the build
folder and return the table read back; report jobs return lazy DataFrames
composed over the landed tables.

The build folder is a stable folder under the session's
``spark.checkpoint.dir`` (see :mod:`fleetlens.sources.warehouse`).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clock import wallclock_literal
from fleetlens.operators.devices import ids_of_several_devices, reports_by_device, tracks_of_shared_ids
from fleetlens.plans import analytics, demand, forecast, geofencing, monitoring, rentals, reports, silver
from fleetlens.plans.build import LAYERED_TABLES, build_all as _build_all
from fleetlens.plans.build import build_from_full_history as _build_from_full_history
from fleetlens.plans.build import built_table_catalog as _catalog
from fleetlens.plans.devices import device_rides
from fleetlens.plans.fares import fares_as_of_departure as _fares_as_of_departure
from fleetlens.plans.ingest import (
    archive_rows,
    dim_stations_from_documents,
    feed_documents,
    feed_schema_drift as _feed_schema_drift,
    ingest_station_documents,
    ingest_vehicle_documents,
    landing_summary,
)
from fleetlens.plans.pipeline import FleetPipeline
from fleetlens.plans.quality import check_rules, duplicate_keys, null_counts
from fleetlens.plans.rebalancing import hub_stocks, rebalancing_plan as _rebalancing_plan
from fleetlens.sources.documents import (
    document_entries,
    feed_files_from_json,
    landed_tables,
    quarantine,
    system_of,
)
from fleetlens.sources.landed import Landing
from fleetlens.sources.schemas import FEED_DOCUMENTS
from fleetlens.sources.warehouse import TableNotBuiltError, Warehouse, default_root, kept, settled

log = logging.getLogger(__name__)

UNIQUE_AFTER_WRITE = {"dim_stations": ["station_id"]}
"""Keys that must not repeat, checked after the write."""


class BuiltTables:
    """The written layered tables as attributes; a missing one raises ``TableNotBuiltError``."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LAYERED_TABLES:
            raise AttributeError(name)
        return self._warehouse.read(LAYERED_TABLES[name][0], name)


def warehouse_for(spark: SparkSession, root: str) -> Warehouse:
    """The build folder for the landing ``root`` under the session's shared folder."""
    return Warehouse(spark, default_root(spark, root))


def publish(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Write a layered table, log its not-null and uniqueness checks, and return it read back."""
    layer, partition_by = LAYERED_TABLES[name]
    warehouse = warehouse_for(spark, root)
    written = warehouse.write(df, layer, name, partition_by, null_counts(name))
    for column, failures in warehouse.measured[name].items():
        if failures and column != "rows":
            log.warning("%s.%s has %d null values", name, column, failures)
    if keys := UNIQUE_AFTER_WRITE.get(name):
        if failures := duplicate_keys(written, keys).count():
            log.warning("%s has %d repeated values of %s", name, failures, ", ".join(keys))
    return written


def _model(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return publish(spark, root, name, getattr(FleetPipeline(spark, root), name))
    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"Build ``{name}`` from the landed tables under ``root``, write it, read it back."
    return job


# -- layered tables ---------------------------------------------------------

bronze_vehicle_status = _model("bronze_vehicle_status")
bronze_station_status = _model("bronze_station_status")
bronze_pricing_plans = _model("bronze_pricing_plans")
dim_stations = _model("dim_stations")
fct_vehicle_snapshots = _model("fct_vehicle_snapshots")
fct_station_snapshots = _model("fct_station_snapshots")
fct_vehicle_trips = _model("fct_vehicle_trips")
mart_trips_enriched = _model("mart_trips_enriched")
mart_station_utilization_hourly = _model("mart_station_utilization_hourly")
mart_fleet_health_hourly = _model("mart_fleet_health_hourly")
mart_station_od_flows_hourly = _model("mart_station_od_flows_hourly")


def vehicle_type_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current vehicle type catalogue, newest entry per type."""
    return FleetPipeline(spark, root).vehicle_type_catalog


def vehicle_trips_utc_clock(spark: SparkSession, root: str) -> DataFrame:
    """Rides rebuilt on the UTC clock, so the autumn repeated hour keeps report order."""
    return FleetPipeline(spark, root, tz="UTC").fct_vehicle_trips


# -- build, rules, catalogue ------------------------------------------------

def build_all(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of all eleven tables, then the data rules; rows per table."""
    return _build_all(spark, root, warehouse_for(spark, root))


def build_from_full_history(spark: SparkSession, root: str) -> DataFrame:
    """All eleven tables from raw documents and polls together, beside those of ``build_all``; lists broken documents."""
    landing = Landing(spark, root)
    _write_quarantine(spark, root, landing.feed_files(), "quarantine_full_history")
    return _build_from_full_history(landing, Warehouse(spark, f"{default_root(spark, root)}/full_history"))


def data_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The seven data rules with failing row counts."""
    p = FleetPipeline(spark, root)
    tables = {name: getattr(p, name) for name in
              ("bronze_station_status", "bronze_vehicle_status", "dim_stations",
               "fct_vehicle_trips")}
    return check_rules(spark, tables)


def built_table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the eleven built tables; builds them first when any is missing."""
    p = FleetPipeline(spark, root)
    schemas = {name: [(f.name, f.dataType.simpleString())
                      for f in getattr(p, name).schema.fields]
               for name in LAYERED_TABLES}
    warehouse = warehouse_for(spark, root)
    try:
        return _catalog(spark, warehouse, schemas)
    except TableNotBuiltError as missing:
        log.info("%s; building all tables", missing)
        _build_all(spark, root, warehouse)
        return _catalog(spark, warehouse, schemas)


# -- dashboard reports ------------------------------------------------------

def _tables(spark: SparkSession, root: str, built: bool) -> FleetPipeline | BuiltTables:
    """The source of a report: the tables written by ``build_all``, or a fresh build."""
    return BuiltTables(warehouse_for(spark, root)) if built else FleetPipeline(spark, root)


def fleet_battery_trend(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """Hourly fleet battery, vehicle types weighted by observations."""
    return reports.fleet_battery_trend(_tables(spark, root, built).mart_fleet_health_hourly)


def trip_summary(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """One-row summary of priced rides."""
    return reports.trip_summary(_tables(spark, root, built).mart_trips_enriched)


def revenue_by_hour_of_day(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """Rides and revenue per local hour of day."""
    return reports.revenue_by_hour_of_day(_tables(spark, root, built).mart_trips_enriched)


def revenue_by_hour(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """Revenue per calendar hour."""
    return reports.revenue_by_hour(_tables(spark, root, built).mart_trips_enriched)


def latest_utilization(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """Each hub's most recent hourly utilization."""
    return reports.latest_utilization(
        _tables(spark, root, built).mart_station_utilization_hourly)


def station_board(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """Hub map board with empty flag and label."""
    p = _tables(spark, root, built)
    return reports.station_board(reports.latest_utilization(p.mart_station_utilization_hourly),
                                 p.dim_stations)


def station_by_name(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """Hub id per distinct hub name."""
    return reports.station_by_name(_tables(spark, root, built).dim_stations)


def driest_stations(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """The 15 hubs that run dry most often."""
    return reports.driest_stations(_tables(spark, root, built).mart_station_utilization_hourly)


def station_names(spark: SparkSession, root: str, built: bool = False) -> DataFrame:
    """Sorted distinct hub names."""
    return reports.station_names(_tables(spark, root, built).dim_stations)


def station_history(spark: SparkSession, root: str, name: str | None = None, built: bool = False) -> DataFrame:
    """One hub's hourly history (default: the first hub name)."""
    p = _tables(spark, root, built)
    return reports.station_history(p.mart_station_utilization_hourly, p.dim_stations, name)


def register_built_tables(spark: SparkSession, root: str) -> None:
    """Make the tables written by ``build_all`` known to ``spark.sql`` by their names."""
    tables = BuiltTables(warehouse_for(spark, root))
    for name in LAYERED_TABLES:
        getattr(tables, name).createOrReplaceTempView(name)


def daily_operations_report(spark: SparkSession, root: str) -> DataFrame:
    """Key figures of each local day, from the marts that ``build_all`` wrote."""
    built = _tables(spark, root, built=True)
    return reports.daily_operations_report(built.mart_trips_enriched, built.mart_fleet_health_hourly,
                                           built.mart_station_utilization_hourly, built.mart_station_od_flows_hourly)


# -- feed monitoring --------------------------------------------------------

def duplicate_poll_files(spark: SparkSession, root: str) -> DataFrame:
    """Poll documents delivered more than once, per source table."""
    landing = Landing(spark, root)
    return monitoring.duplicate_poll_files({
        "station_status_polls": (landing.station_status_polls(), "poll_file"),
        "station_info_polls": (landing.station_info_polls(), "poll_file"),
        "plan_polls": (landing.plan_polls(), "poll_file"),
        "vehicle_type_polls": (landing.vehicle_type_polls(), "poll_file"),
        "feed_files": (landing.feed_files(), "path"),
    })


def missing_polls(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in minute-by-minute polling per system and dynamic feed."""
    landing = Landing(spark, root)
    return monitoring.missing_polls(landing.vehicle_reports(), landing.station_status_polls())


def shared_vehicle_ids(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle ids used by several devices within one poll."""
    return monitoring.shared_vehicle_ids(Landing(spark, root).vehicle_reports())


def gps_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Reports with missing, (0, 0) or far-away positions."""
    p = FleetPipeline(spark, root)
    return monitoring.gps_outliers(p.landing.vehicle_reports(), p.dim_stations)


def out_of_order_reports(spark: SparkSession, root: str) -> DataFrame:
    """Late entries older than a report already seen."""
    return monitoring.out_of_order_reports(Landing(spark, root).vehicle_reports())


def report_staleness_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Report age per system and UTC hour."""
    return monitoring.report_staleness_hourly(Landing(spark, root).vehicle_reports())


def trip_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ride keys occurring more than once in the priced rides."""
    return monitoring.trip_key_duplicates(FleetPipeline(spark, root).mart_trips_enriched)


def implausible_fast_trips(spark: SparkSession, root: str) -> DataFrame:
    """Priced rides faster than 30 km/h."""
    return monitoring.implausible_fast_trips(FleetPipeline(spark, root).mart_trips_enriched)


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest fetch, documents and entries per system and feed."""
    landing = Landing(spark, root)
    return monitoring.feed_freshness(landing.vehicle_reports(), landing.station_status_polls(),
                                     landing.station_info_polls())


def fleet_size_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles seen, rentable and disabled per system and UTC hour."""
    return monitoring.fleet_size_hourly(Landing(spark, root).vehicle_reports())


# -- operational analytics --------------------------------------------------

def fare_quote_table(spark: SparkSession, root: str) -> DataFrame:
    """Fare of 1..60-minute rides under every current tariff."""
    return analytics.fare_quote_table(FleetPipeline(spark, root).bronze_pricing_plans)


def station_empty_spells(spark: SparkSession, root: str) -> DataFrame:
    """Episodes when a hub had no vehicle."""
    return analytics.station_empty_spells(FleetPipeline(spark, root).bronze_station_status)


def hub_net_flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net inflow per hub and hour."""
    return analytics.hub_net_flow_hourly(FleetPipeline(spark, root).snapped_trips)


def vehicle_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Rides, minutes, distance and revenue per vehicle and local day."""
    return analytics.vehicle_daily_usage(FleetPipeline(spark, root).mart_trips_enriched)


def vehicle_last_position(spark: SparkSession, root: str) -> DataFrame:
    """Last known position and state of every vehicle id."""
    return analytics.vehicle_last_position(Landing(spark, root).vehicle_reports())


def idle_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles without a ride in the last 24 hours of the data."""
    p = FleetPipeline(spark, root)
    return analytics.idle_vehicles(p.fct_vehicle_snapshots, p.fct_vehicle_trips)


def low_battery_vehicles_by_hub(spark: SparkSession, root: str) -> DataFrame:
    """Battery-swap work list with the nearest hub."""
    p = FleetPipeline(spark, root)
    return analytics.low_battery_vehicles_by_hub(
        analytics.vehicle_last_position(p.landing.vehicle_reports()), p.dim_stations)


def station_capacity_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fill ratio of each hub."""
    p = FleetPipeline(spark, root)
    return analytics.station_capacity_utilization(p.mart_station_utilization_hourly,
                                                  p.dim_stations)


def od_top_flows_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten strongest hub-to-hub flows of each local day."""
    return analytics.od_top_flows_daily(FleetPipeline(spark, root).mart_station_od_flows_hourly)


def station_turnover_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rides out and in, polls, availability and empty share per hub and day."""
    p = FleetPipeline(spark, root)
    return analytics.station_turnover_daily(p.snapped_trips, p.fct_station_snapshots)


def revenue_by_plan_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rides and revenue per matched tariff and local day."""
    return analytics.revenue_by_plan_daily(FleetPipeline(spark, root).priced_ride_plans)


def vehicle_density_grid_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rentable vehicles per map cell and hour."""
    return analytics.vehicle_density_grid_hourly(FleetPipeline(spark, root).fct_vehicle_snapshots)


def unsnapped_trip_ends_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rides starting or ending away from every hub, per hour."""
    return analytics.unsnapped_trip_ends_hourly(FleetPipeline(spark, root).snapped_trips)


def vehicle_dwell_between_rides(spark: SparkSession, root: str) -> DataFrame:
    """Idle time between consecutive rides of each vehicle."""
    return analytics.vehicle_dwell_between_rides(FleetPipeline(spark, root).fct_vehicle_trips)


def station_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of hub names, positions and capacities."""
    return analytics.station_history_scd2(Landing(spark, root).station_info_polls())


def plan_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every tariff version."""
    return analytics.plan_price_history(Landing(spark, root).plan_polls())


def approx_distinct_vehicles_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vehicles per hour and type."""
    return analytics.approx_distinct_vehicles_hourly(
        FleetPipeline(spark, root).fct_vehicle_snapshots)


def approx_trip_quantiles_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ride duration and distance quantiles per hour of day."""
    return analytics.approx_trip_quantiles_by_hour_of_day(
        FleetPipeline(spark, root).mart_trips_enriched)


def vehicle_battery_drain(spark: SparkSession, root: str) -> DataFrame:
    """Battery used while riding, per vehicle and day, and per kilometre."""
    p = FleetPipeline(spark, root)
    # Rides are needed for their readings and for themselves, so they are computed first and kept.
    return analytics.vehicle_battery_drain(kept(p.fct_vehicle_trips), p.fct_vehicle_snapshots)


def hub_rebalancing_moves(spark: SparkSession, root: str) -> DataFrame:
    """For each hub-hour that ran mostly empty, the nearest hub with spare vehicles."""
    p = FleetPipeline(spark, root)
    return analytics.hub_rebalancing_moves(p.mart_station_utilization_hourly, p.dim_stations)


def new_hub_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Proposed hub sites where many rides start or end away from every hub."""
    p = FleetPipeline(spark, root)
    return analytics.new_hub_candidates(p.snapped_trips, p.dim_stations)


def station_empty_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability per hub and hour that the hub is empty in the next hour."""
    p = FleetPipeline(spark, root)
    return forecast.station_empty_forecast(p.mart_station_utilization_hourly, p.dim_stations)


def vehicle_state_history(spark: SparkSession, root: str) -> DataFrame:
    """When each vehicle was disabled, reserved or rentable."""
    return analytics.vehicle_state_history(Landing(spark, root).vehicle_reports())


def unmet_demand_by_hub(spark: SparkSession, root: str) -> DataFrame:
    """Estimated rides each hub loses while it is empty."""
    p = FleetPipeline(spark, root)
    return analytics.unmet_demand_by_hub(p.mart_station_utilization_hourly,
                                         analytics.hub_net_flow_hourly(p.snapped_trips))


def hub_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles each hub claims against those located at it."""
    p = FleetPipeline(spark, root)
    return monitoring.hub_count_reconciliation(p.landing.vehicle_reports(), p.landing.station_status_polls(),
                                               p.dim_stations)


def ride_paths(spark: SparkSession, root: str) -> DataFrame:
    """The reported positions of every ride, their length and the ride's detour."""
    return silver.ride_paths(FleetPipeline(spark, root).fct_vehicle_snapshots)


def no_ride_zone_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Rides that passed through zones closed to riding."""
    p = FleetPipeline(spark, root)
    return geofencing.no_ride_zone_crossings(p.fct_vehicle_trips, p.landing.vehicle_reports(),
                                             p.landing.geofencing_polls())


def misparked_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles that stand where parking is forbidden, or off a hub where one is compulsory."""
    p = FleetPipeline(spark, root)
    return geofencing.misparked_vehicles(p.landing.vehicle_reports(), p.dim_stations, p.landing.geofencing_polls())


def ride_reconstruction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, how well reconstructed rides agree with the operator's rental records.

    Writes the matched pairs, rides without a rental and rentals without a ride.
    """
    p, warehouse = FleetPipeline(spark, root), warehouse_for(spark, root)
    rides = warehouse.write(rentals.distinct_rides(p.mart_trips_enriched), "gold", "distinct_rides")
    records = rentals.ended_rentals(p.landing.rental_records())
    pairs = warehouse.write(rentals.matched_rentals(rides, records), "gold", "rides_with_rental")
    alone = rides.join(pairs, [rides[c].eqNullSafe(pairs[c]) for c in ("vehicle_id", "departed_at")], "left_anti")
    return rentals.reconstruction_accuracy(
        pairs, warehouse.write(alone, "gold", "rides_without_rental"),
        warehouse.write(records.join(pairs, "rental_id", "left_anti"), "gold", "rentals_without_ride"))


def dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the dashboard's four data sets from the written marts; their rows, a control total and how current they are.

    Raises ``TableNotBuiltError`` for a mart that ``build_all`` hasn't written.
    """
    warehouse, marts = warehouse_for(spark, root), BuiltTables(warehouse_for(spark, root))
    sets = {"station_board": (station_board, "avg_bikes_available", "hour"), "station_names": (station_names, None, None),
            "fleet_battery_trend": (fleet_battery_trend, "n", "hour"), "revenue_by_hour_of_day": (revenue_by_hour_of_day, "revenue_pln", None)}
    rows = []
    for name, (report, value, time) in sets.items():
        written = warehouse.write(report(spark, root, built=True), "dashboard", name)
        total = F.coalesce(F.sum(value).cast("double"), F.lit(0.0)) if value else F.lit(None).cast("double")
        rows.append(written.agg(F.lit(name).alias("dataset"), F.count("*").alias("rows"), total.alias("total"),
                                (F.max(time) if time else F.lit(None)).cast("timestamp_ntz").alias("data_until")))
    ridden = marts.mart_trips_enriched.agg(F.max("departed_at")).first()[0]
    found = reduce(DataFrame.unionAll, rows)
    return found.withColumn("data_until", F.when(F.col("dataset") == "revenue_by_hour_of_day", wallclock_literal(ridden)).otherwise(F.col("data_until")))


# -- landed JSON documents --------------------------------------------------

def _write_quarantine(spark: SparkSession, root: str, files: DataFrame, name: str) -> DataFrame:
    return warehouse_for(spark, root).write(quarantine(files), "bronze", name)


def ingest_bike_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Bronze vehicle rows parsed from landed free_bike_status files."""
    files = feed_documents(Landing(spark, root).feed_files(), "free_bike_status")
    _write_quarantine(spark, root, files, "quarantine_free_bike_status")
    return warehouse_for(spark, root).write(ingest_vehicle_documents(files), "bronze",
                                            "ingested_vehicle_status", ["dt"])


def ingest_station_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Bronze hub rows parsed from landed station_status files."""
    files = feed_documents(Landing(spark, root).feed_files(), "station_status")
    _write_quarantine(spark, root, files, "quarantine_station_status")
    return warehouse_for(spark, root).write(ingest_station_documents(files), "bronze",
                                            "ingested_station_status", ["dt"])


def feed_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that are not complete JSON, of every feed."""
    return _write_quarantine(spark, root, Landing(spark, root).feed_files(),
                             "feed_file_quarantine")


def archive_polls(spark: SparkSession, root: str) -> DataFrame:
    """Raw payloads archived by feed and UTC fetch date, one copy per file."""
    rows = archive_rows(Landing(spark, root).feed_files())
    written = warehouse_for(spark, root).write(rows, "archive", "polls", ["feed", "fetch_date"])
    return written.select("feed", "fetch_date", "path", "body")


def land_poll_files(spark: SparkSession, json_dir: str, landing_root: str) -> dict[str, DataFrame]:
    """Compact the poller's JSON files under ``json_dir`` into the landed Parquet tables.

    Writes ``<landing_root>/<table>.parquet`` for every landed table (replacing
    earlier output), all raw documents to ``<landing_root>/feed_files.parquet`` and the documents that are not complete JSON to
    ``<landing_root>/quarantine.parquet``; returns the tables read back. The
    result is a landing root every other job reads.
    """
    files = feed_files_from_json(spark, json_dir)
    written = {}
    for table, df in landed_tables(files).items():
        df.write.mode("overwrite").parquet(f"{landing_root.rstrip('/')}/{table}.parquet")
        written[table] = spark.read.parquet(f"{landing_root.rstrip('/')}/{table}.parquet")
    raw = files.select("path", system_of("path").alias("system_id"), "feed", "fetched_at", "body")
    raw.write.mode("overwrite").parquet(f"{landing_root.rstrip('/')}/feed_files.parquet")
    quarantine(files).write.mode("overwrite").parquet(
        f"{landing_root.rstrip('/')}/quarantine.parquet")
    return written


def dim_stations_from_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """The hub dimension straight from landed station_information files."""
    files = feed_documents(Landing(spark, root).feed_files(), "station_information")
    return warehouse_for(spark, root).write(dim_stations_from_documents(files), "silver",
                                            "dim_stations_from_feed_files")


def land_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write the entries of all six feeds as one typed table each; files and entries per feed.

    Files that are not complete JSON are listed in a quarantine table. The raw files stay
    as they are for jobs that read bodies. Tables are replaced, so a rerun adds nothing.
    """
    files, warehouse = Landing(spark, root).feed_files(), warehouse_for(spark, root)
    for feed in FEED_DOCUMENTS:
        warehouse.write(document_entries(feed_documents(files, feed), feed), "bronze", f"entries_{feed}")
    _write_quarantine(spark, root, files, "feed_file_quarantine")
    return landing_summary(files)


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that each feed's entries carried, and when."""
    return _feed_schema_drift(Landing(spark, root).feed_files())


# -- devices, fares at departure, van tours -----------------------------------

def device_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Rides of every device, also where several share one vehicle id; writes each report with its device."""
    reports, warehouse = Landing(spark, root).vehicle_reports(), warehouse_for(spark, root)
    shared = warehouse.write(ids_of_several_devices(reports), "silver", "ids_of_several_devices")
    tracks = warehouse.write(tracks_of_shared_ids(reports, shared), "silver", "shared_id_tracks")
    return device_rides(warehouse.write(reports_by_device(reports, shared, tracks), "silver", "vehicle_reports_by_device"))


def fares_as_of_departure(spark: SparkSession, root: str) -> DataFrame:
    """Every ride under the plan last reported and the tariff in force when it began."""
    p = FleetPipeline(spark, root)
    return _fares_as_of_departure(p.fct_vehicle_trips, p.fct_vehicle_snapshots, p.landing.plan_polls())


def rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """The shortest moves that bring a vehicle to every empty hub."""
    p = FleetPipeline(spark, root)
    return _rebalancing_plan(hub_stocks(p.landing.station_status_polls(), p.dim_stations))


# -- demand and supply in space and time --------------------------------------

def parking_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Places where many rentals end; writes each of these rentals with its place."""
    rentals = demand.clustered_rentals(Landing(spark, root).rental_records())
    return demand.parking_clusters(warehouse_for(spark, root).write(rentals, "gold", "clustered_rentals"))


def demand_cube(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and revenue at every level of system, start hub, plan and day."""
    p = FleetPipeline(spark, root)
    return demand.demand_cube(p.landing.rental_records(), p.dim_stations)


def vehicle_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Moves of vehicles between two rentals."""
    p = FleetPipeline(spark, root)
    return demand.vehicle_relocations(p.landing.rental_records(), p.dim_stations)


def hub_importance(spark: SparkSession, root: str) -> DataFrame:
    """Hubs ranked by the rides that reach them, directly and over other hubs."""
    return demand.hub_importance(settled(FleetPipeline(spark, root).mart_station_od_flows_hourly))


def time_weighted_availability(spark: SparkSession, root: str) -> DataFrame:
    """Hourly supply of each hub, weighted by time instead of by polls."""
    return demand.time_weighted_availability(FleetPipeline(spark, root).bronze_station_status)


def demand_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a hub's demand left its usual daily and weekly course."""
    departures = settled(demand.hourly_departures(FleetPipeline(spark, root, tz="UTC").snapped_trips))
    return demand.demand_anomalies(departures, departures.agg(F.max("hour")).first()[0])
