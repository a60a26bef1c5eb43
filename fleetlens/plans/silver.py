"""Silver layer: telemetry facts and reconstructed rides.

* :func:`fct_vehicle_snapshots` - vehicle telemetry keyed by local report time
* :func:`fct_station_snapshots` - hub availability per poll
* :func:`fct_vehicle_trips`     - rides rebuilt from position polls

Ride reconstruction (gaps and islands):

1. identical observations (vehicle, time, position, flags) count once;
2. per vehicle, in time order, a row opens an island when it is the first,
   follows a row without latitude, or lies within ``jitter_m`` of the
   previous row - so an island is the last stationary row plus the moving
   rows after it;
3. disabled or reserved rows (or rows with a null flag) are dropped *after*
   numbering, trimming rides at their ends without splitting them;
4. islands with at least two remaining rows become candidate rides;
5. a ride is kept when its net displacement exceeds ``min_trip_m``, it
   crosses at least one minute boundary, and its mean speed reaches
   ``min_speed_kmh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import minute_boundaries
from fleetlens.functions.geo import haversine_m
from fleetlens.operators.tracks import (
    MOST_ROWS,
    collapse_islands,
    island_path,
    moving_islands,
    number_islands,
    path_length_m,
    runs_in_chunks,
)

JITTER_M = 15.0
"""Largest step, in metres, still read as GPS noise of a parked vehicle."""
MIN_TRIP_M = 50.0
"""Smallest net displacement of a ride, in metres (exclusive)."""
MIN_SPEED_KMH = 1.0
"""Smallest mean speed of a ride, in km/h (inclusive)."""

SNAPSHOT_COLUMNS = ("vehicle_id", "vehicle_type_id", "pricing_plan_id", "measured_at", "dt",
                    "lat", "lon", "current_range_meters", "current_fuel_percent",
                    "is_disabled", "is_reserved")
TRIP_COLUMNS = ("vehicle_id", "start_lat", "start_lon", "end_lat", "end_lon",
                "departed_at", "arrived_at", "duration_min", "distance_m")


def fct_vehicle_snapshots(bronze_vehicle: DataFrame) -> DataFrame:
    """Vehicle telemetry: local report time becomes ``measured_at``; duplicates stay."""
    return bronze_vehicle.select(
        "vehicle_id", "vehicle_type_id", "pricing_plan_id",
        F.col("reported_at_local").alias("measured_at"), "dt",
        "lat", "lon", "current_range_meters", "current_fuel_percent",
        "is_disabled", "is_reserved")


def parked_vehicle_count(types_available) -> F.Column:
    """Sum of non-null per-type counts; 0 when the array is null, empty or all null."""
    return F.coalesce(
        F.aggregate(types_available, F.lit(0).cast("bigint"),
                    lambda acc, t: acc + F.coalesce(t["count"], F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"))


def fct_station_snapshots(bronze_station: DataFrame) -> DataFrame:
    """Hub availability per poll with vehicles parked summed over vehicle types."""
    return bronze_station.select(
        "station_id", F.col("reported_at_local").alias("measured_at"), "dt",
        "is_installed", "is_renting", "is_returning", "num_bikes_available",
        parked_vehicle_count(F.col("vehicle_types_available")).alias("vehicles_parked"))


def distinct_observations(snapshots: DataFrame) -> DataFrame:
    """Observations that differ in vehicle, time, position or a flag; repeats count once."""
    return snapshots.select("vehicle_id", "measured_at", "lat", "lon",
                            "is_disabled", "is_reserved").distinct()


def serving() -> F.Column:
    """Whether a row is neither disabled nor reserved; null when a flag is."""
    return ~F.col("is_disabled") & ~F.col("is_reserved")


def in_service(df: DataFrame) -> DataFrame:
    """Rows neither disabled nor reserved; a null flag drops the row."""
    return df.where(serving())


def with_trip_metrics(rides: DataFrame) -> DataFrame:
    """Add duration_min (minute boundaries crossed) and distance_m (net displacement)."""
    return (rides
            .withColumn("duration_min", minute_boundaries("departed_at", "arrived_at"))
            .withColumn("distance_m", haversine_m("start_lat", "start_lon", "end_lat", "end_lon")))


def plausible_trips(rides: DataFrame, min_trip_m: float = MIN_TRIP_M,
                    min_speed_kmh: float = MIN_SPEED_KMH) -> DataFrame:
    """Keep rides longer than ``min_trip_m``, at least a minute, at ``min_speed_kmh`` or more."""
    speed_ok = (F.try_divide(F.col("distance_m"), F.col("duration_min") / F.lit(60.0))
                >= F.lit(min_speed_kmh * 1000.0))
    return rides.where((F.col("distance_m") > F.lit(min_trip_m))
                       & (F.col("duration_min") > 0) & speed_ok)


def fct_vehicle_trips(snapshots: DataFrame, jitter_m: float = JITTER_M,
                      min_trip_m: float = MIN_TRIP_M,
                      min_speed_kmh: float = MIN_SPEED_KMH,
                      chunk_seconds: int = 3600, most_rows: int = MOST_ROWS) -> DataFrame:
    """Rides reconstructed from vehicle snapshots (see the module docstring)."""
    rides = moving_islands(runs_in_chunks(snapshots, jitter_m, chunk_seconds, most_rows), serving(), jitter_m)
    return plausible_trips(with_trip_metrics(rides), min_trip_m, min_speed_kmh) \
        .select(*TRIP_COLUMNS)


def ride_paths(snapshots: DataFrame) -> DataFrame:
    """Every ride with the positions it was reported at, their length, and the detour it took."""
    islands = in_service(number_islands(distinct_observations(snapshots), JITTER_M))
    rides = plausible_trips(with_trip_metrics(collapse_islands(islands, extra={"path": island_path()})))
    length = path_length_m(F.col("path"))
    return rides.select("vehicle_id", "departed_at", "arrived_at", F.size("path").cast("bigint").alias("points"),
                        "path", length.alias("path_m"), "distance_m", (length / F.col("distance_m")).alias("detour"))
