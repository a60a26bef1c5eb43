"""Bronze layer: poll documents flattened into typed rows, plus current catalogues.

* :func:`bronze_vehicle_status`  - one row per vehicle entry per poll
* :func:`bronze_station_status`  - one row per hub entry per poll
* :func:`bronze_pricing_plans`   - current tariff per plan
* :func:`dim_stations`           - current hub dimension
* :func:`vehicle_type_catalog`   - current vehicle type per id

Flattening uses ``inline``/``explode`` (not the outer forms), so a null or
empty array contributes no rows. All time columns are independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import LOCAL_TZ, epoch_to_instant, epoch_to_local
from fleetlens.operators.latest import latest_per_key

SNAPSHOT_STAMP = r"\d{8}T\d{6}"
"""Pattern of the UTC fetch stamp in a poll file name, e.g. 20261024T174803."""

VEHICLE_COLUMNS = ("vehicle_id", "vehicle_type_id", "pricing_plan_id", "lat", "lon",
                   "current_range_meters", "current_fuel_percent", "is_disabled",
                   "is_reserved")


def with_local_time(df: DataFrame, epoch_col: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Add reported_at_utc, reported_at_local and dt from an epoch-seconds column."""
    local = epoch_to_local(epoch_col, tz)
    return (df
            .withColumn("reported_at_utc", epoch_to_instant(epoch_col))
            .withColumn("reported_at_local", local)
            .withColumn("dt", local.cast("date")))


def snapshot_stamp(path: str | Column) -> Column:
    """The first ``yyyyMMddTHHmmss`` token of a poll file path, or null."""
    c = F.col(path) if isinstance(path, str) else path
    token = F.regexp_extract(c, SNAPSHOT_STAMP, 0)
    return F.when(token != F.lit(""), token)


def capacity_total(capacity_map: Column) -> Column:
    """Sum of the non-null values of a capacity map; 0 when null, empty or all null."""
    return F.coalesce(
        F.aggregate(F.map_values(capacity_map), F.lit(0).cast("bigint"),
                    lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"))


def bronze_vehicle_status(vehicle_reports: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One typed row per vehicle entry of every poll; repeats and stale rows stay."""
    rows = vehicle_reports.select(
        F.col("bike_id").alias("vehicle_id"), "vehicle_type_id", "pricing_plan_id",
        "lat", "lon", "current_range_meters", "current_fuel_percent",
        "is_disabled", "is_reserved", "last_reported")
    return with_local_time(rows, "last_reported", tz).drop("last_reported")


def flatten_station_status(station_status_polls: DataFrame) -> DataFrame:
    """One row per element of ``data.stations``; the document header is dropped."""
    return station_status_polls.select(F.inline("data.stations"))


def bronze_station_status(station_status_polls: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One typed row per hub entry of every station_status document."""
    rows = flatten_station_status(station_status_polls).select(
        "station_id", "is_installed", "is_renting", "is_returning",
        "num_bikes_available", "vehicle_types_available", "last_reported")
    return with_local_time(rows, "last_reported", tz).drop("last_reported")


def bronze_pricing_plans(plan_polls: DataFrame) -> DataFrame:
    """Current tariff catalogue: each plan's entry from the newest document listing it."""
    candidates = plan_polls.select("poll_file", F.explode("data.plans").alias("p")).select(
        "poll_file",
        F.col("p.plan_id").alias("plan_id"),
        F.col("p.name").alias("plan_name"),
        F.col("p.currency").alias("currency"),
        F.col("p.price").alias("unlock_price"),
        F.col("p.per_min_pricing").alias("per_min_pricing"),
        F.col("p.description").alias("description"))
    latest = latest_per_key(candidates, ["plan_id"], ["poll_file"],
                            tie_break=["plan_name", "currency", "unlock_price",
                                       "per_min_pricing", "description"])
    return latest.drop("poll_file")


def station_info_candidates(station_info_polls: DataFrame, path_col: str = "poll_file"
                            ) -> DataFrame:
    """Every hub listed in every station_information document, stamped and sized."""
    return (station_info_polls
            .select(snapshot_stamp(path_col).alias("stamp"),
                    F.explode("data.stations").alias("s"))
            .select("stamp",
                    F.col("s.station_id").alias("station_id"),
                    F.col("s.name").alias("station_name"),
                    F.col("s.lat").alias("latitude"),
                    F.col("s.lon").alias("longitude"),
                    capacity_total(F.col("s.vehicle_capacity")).alias("capacity")))


def latest_stations(candidates: DataFrame) -> DataFrame:
    """Per station_id the candidate with the greatest stamp (the hub dimension)."""
    latest = latest_per_key(candidates, ["station_id"], ["stamp"],
                            tie_break=["station_name", "latitude", "longitude", "capacity"])
    return latest.select("station_id", "station_name", "latitude", "longitude", "capacity")


def dim_stations(station_info_polls: DataFrame) -> DataFrame:
    """Current hub dimension: name, position and capacity from the newest snapshot."""
    return latest_stations(station_info_candidates(station_info_polls))


def vehicle_type_catalog(vehicle_type_polls: DataFrame) -> DataFrame:
    """Current vehicle type catalogue: newest entry per vehicle_type_id."""
    candidates = (vehicle_type_polls
                  .select("poll_file", F.explode("data.vehicle_types").alias("t"))
                  .select("poll_file",
                          F.col("t.vehicle_type_id").alias("vehicle_type_id"),
                          F.col("t.form_factor").alias("form_factor"),
                          F.col("t.propulsion_type").alias("propulsion_type"),
                          F.col("t.max_range_meters").alias("max_range_meters"),
                          F.col("t.name").alias("name")))
    latest = latest_per_key(candidates, ["vehicle_type_id"], ["poll_file"],
                            tie_break=["form_factor", "propulsion_type",
                                       "max_range_meters", "name"])
    return latest.drop("poll_file")
