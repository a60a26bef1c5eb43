"""The layered fleet pipeline over one landing root, as lazy DataFrames.

:class:`FleetPipeline` composes the bronze, silver and gold functions over the
landed tables. Nothing runs until an action: every property returns a
logical plan that Catalyst optimises as a whole (column pruning reaches the
Parquet scans). :func:`fleetlens.plans.build.build_all` is the variant that
writes each table and reads it back for the next step.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.clock import LOCAL_TZ
from fleetlens.plans import bronze, gold, silver
from fleetlens.sources.landed import Landing
from fleetlens.sources.warehouse import kept


class FleetPipeline:
    """Lazy datasets of the fleet pipeline for the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tz: str = LOCAL_TZ):
        self.spark = spark
        self.root = root
        self.tz = tz
        self.landing = Landing(spark, root)

    # bronze
    @cached_property
    def bronze_vehicle_status(self) -> DataFrame:
        return bronze.bronze_vehicle_status(self.landing.vehicle_reports(), self.tz)

    @cached_property
    def bronze_station_status(self) -> DataFrame:
        return bronze.bronze_station_status(self.landing.station_status_polls(), self.tz)

    @cached_property
    def bronze_pricing_plans(self) -> DataFrame:
        return bronze.bronze_pricing_plans(self.landing.plan_polls())

    @cached_property
    def dim_stations(self) -> DataFrame:
        return bronze.dim_stations(self.landing.station_info_polls())

    @cached_property
    def vehicle_type_catalog(self) -> DataFrame:
        return bronze.vehicle_type_catalog(self.landing.vehicle_type_polls())

    # silver
    @cached_property
    def fct_vehicle_snapshots(self) -> DataFrame:
        return silver.fct_vehicle_snapshots(self.bronze_vehicle_status)

    @cached_property
    def fct_station_snapshots(self) -> DataFrame:
        return silver.fct_station_snapshots(self.bronze_station_status)

    @cached_property
    def fct_vehicle_trips(self) -> DataFrame:
        return silver.fct_vehicle_trips(self.fct_vehicle_snapshots)

    # gold
    @cached_property
    def priced_ride_plans(self) -> DataFrame:
        # Rides are needed twice, so they are computed first and kept.
        return gold.priced_ride_plans(kept(self.fct_vehicle_trips), self.fct_vehicle_snapshots,
                                      self.bronze_pricing_plans)

    @cached_property
    def mart_trips_enriched(self) -> DataFrame:
        return self.priced_ride_plans.select(*gold.ENRICHED_COLUMNS)

    @cached_property
    def mart_station_utilization_hourly(self) -> DataFrame:
        return gold.mart_station_utilization_hourly(self.fct_station_snapshots)

    @cached_property
    def mart_fleet_health_hourly(self) -> DataFrame:
        return gold.mart_fleet_health_hourly(self.fct_vehicle_snapshots)

    @cached_property
    def snapped_trips(self) -> DataFrame:
        return gold.snap_trip_ends(self.fct_vehicle_trips, self.dim_stations)

    @cached_property
    def mart_station_od_flows_hourly(self) -> DataFrame:
        return gold.mart_station_od_flows_hourly(self.fct_vehicle_trips, self.dim_stations)
