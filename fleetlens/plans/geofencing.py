"""Reports on the operator's geofencing zones: closed zones ridden through, forbidden parking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import LOCAL_TZ, epoch_to_local, wallclock_seconds
from fleetlens.operators.spatial import SNAP_RADIUS_M, hub_cells, snap_points
from fleetlens.operators.zones import boxes_closed_to_riding, current_zones, deciding_rule, in_box
from fleetlens.plans.silver import in_service

HOUR_S = 3600


def _with_rule(reports: DataFrame, geofencing_polls: DataFrame) -> DataFrame:
    """``reports`` inside a zone with a rule for them, with ``rule`` (name, rule)."""
    placed = reports.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    rule = deciding_rule(F.col("zones"), F.col("lat"), F.col("lon"), F.col("vehicle_type_id"))
    return (placed.join(current_zones(geofencing_polls), "system_id")
            .withColumn("rule", rule).drop("zones").where(F.col("rule").isNotNull()))


def _near_closed_zones(reports: DataFrame, geofencing_polls: DataFrame) -> DataFrame:
    """``reports`` in the bounding box of a zone that has a rule against riding through it."""
    boxes = current_zones(geofencing_polls).select("system_id", boxes_closed_to_riding(F.col("zones")).alias("_boxes"))
    # There is one row for each city system: few enough to be sent to every task.
    return (reports.join(F.broadcast(boxes.where(F.size("_boxes") > 0)), "system_id")
            .where(F.exists("_boxes", lambda box: in_box(box, F.col("lat"), F.col("lon")))).drop("_boxes"))


def no_ride_zone_crossings(trips: DataFrame, vehicle_reports: DataFrame,
                           geofencing_polls: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Rides with a report in a zone closed to riding: how many reports, and the first.

    Zones are looked up first, so only the few reports inside closed zones meet the
    rides, by vehicle and hour. Reports far from every closed zone are left out before
    repeated ones are dropped and outlines are tested.
    """
    reports = (in_service(_near_closed_zones(vehicle_reports, geofencing_polls))
               .where(F.col("bike_id").isNotNull() & F.col("last_reported").isNotNull())
               .select(F.col("bike_id").alias("vehicle_id"), "system_id", "last_reported", "lat", "lon", "vehicle_type_id")
               .distinct())
    inside = (_with_rule(reports, geofencing_polls)
              .where(~F.col("rule.rule.ride_through_allowed"))
              .select("vehicle_id", epoch_to_local("last_reported", tz).alias("at"))
              .withColumn("_hour", F.floor(wallclock_seconds("at") / HOUR_S)))
    hours = F.sequence(F.floor(wallclock_seconds("departed_at") / HOUR_S),
                       F.floor(wallclock_seconds("arrived_at") / HOUR_S))
    rides = trips.select("vehicle_id", "departed_at", "arrived_at", F.explode(hours).alias("_hour"))
    return (rides.join(inside, ["vehicle_id", "_hour"])
            .where((F.col("at") >= F.col("departed_at")) & (F.col("at") <= F.col("arrived_at")))
            .groupBy("vehicle_id", "departed_at", "arrived_at")
            .agg(F.count("*").alias("reports_inside"), F.min("at").alias("first_inside_at")))


def misparked_vehicles(vehicle_reports: DataFrame, stations: DataFrame,
                       geofencing_polls: DataFrame, radius_m: float = SNAP_RADIUS_M) -> DataFrame:
    """Vehicles whose newest report lies where parking is forbidden, or off a hub where one is needed.

    Of equally new reports the later poll counts, then the greater position, then the
    smaller system and vehicle type.
    """
    known = vehicle_reports.where(F.col("bike_id").isNotNull() & F.col("last_reported").isNotNull())
    newest = (known.groupBy("bike_id", "last_reported", "fetched_at", "lat", "lon")
              .agg(F.min(F.struct("system_id", F.col("vehicle_type_id").isNull().alias("untyped"),
                                  "vehicle_type_id")).alias("of"))
              .groupBy("bike_id")
              .agg(F.max(F.struct("last_reported", "fetched_at", "lat", "lon", "of")).alias("at")))
    last = newest.select(F.col("bike_id").alias("vehicle_id"), "at.last_reported", "at.lat", "at.lon",
                         "at.of.system_id", "at.of.vehicle_type_id")
    ruled = _with_rule(last, geofencing_polls)
    snapped = snap_points(ruled, hub_cells(stations, radius_m), "lat", "lon", "_hub", radius_m)
    reason = (F.when(~F.col("rule.rule.ride_allowed"), "no_parking")
              .when(F.col("rule.rule.station_parking") & F.col("_hub").isNull(), "not_at_hub"))
    return (snapped.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("vehicle_id", F.timestamp_seconds("last_reported").alias("last_reported_utc"),
                    "lat", "lon", F.col("rule.name").alias("zone_name"), "reason"))
