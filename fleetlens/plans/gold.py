"""Gold layer: priced rides and hourly marts.

* :func:`mart_trips_enriched`             - rides with speed and fare
* :func:`mart_station_utilization_hourly` - hourly hub supply
* :func:`mart_fleet_health_hourly`        - hourly fleet health per vehicle type
* :func:`mart_station_od_flows_hourly`    - hourly hub-to-hub ride flows

Hourly buckets are wall-clock hours of the local time columns. In shares a
null input counts as not satisfying and stays in the denominator; plain means
skip nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import floor_hour
from fleetlens.operators.pricing import plan_tiers, tier_charge
from fleetlens.operators.spatial import SNAP_RADIUS_M, hub_cells, snap_points
from fleetlens.plans.silver import TRIP_COLUMNS

LOW_BATTERY = 0.2
"""Battery fraction below which a vehicle counts as low on charge."""

ENRICHED_COLUMNS = (*TRIP_COLUMNS, "speed_kmh", "fare_pln")


def share(cond: Column) -> Column:
    """Fraction of rows where ``cond`` is true; null counts as false."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def plan_price_lists(plans: DataFrame) -> DataFrame:
    """Per plan: unlock price and its tiers (with their ends) as one array.

    Plans without tiers are absent, so rides under them price at 0.0.
    """
    tiers = plan_tiers(plans)
    return (tiers.groupBy("plan_id")
            .agg(F.min("unlock_price").alias("unlock_price"),
                 F.collect_list(F.struct("tier_start", "tier_interval", "tier_rate",
                                         "tier_end")).alias("tiers")))


def plans_at_departure(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each ride once per distinct plan the vehicle reported exactly at departure.

    The plan column is ``pricing_plan_id``; it is null when the vehicle
    reported nothing at that instant. Only the snapshots of a departure are
    grouped; where the rides are few, Spark sends them to the snapshots,
    which then aren't shuffled.
    """
    departures = trips.select(F.col("vehicle_id"), F.col("departed_at").alias("measured_at")).distinct()
    reported = (snapshots.join(departures, ["vehicle_id", "measured_at"], "left_semi")
                .groupBy(F.col("vehicle_id").alias("_v"), F.col("measured_at").alias("_at"))
                .agg(F.collect_set(F.struct(F.col("pricing_plan_id").alias("plan")))
                     .alias("_plans")))
    joined = trips.join(reported,
                        (trips["vehicle_id"] == reported["_v"])
                        & (trips["departed_at"] == reported["_at"]), how="left")
    return (joined
            .withColumn("_plan", F.explode_outer("_plans"))
            .withColumn("pricing_plan_id", F.col("_plan.plan"))
            .drop("_v", "_at", "_plans", "_plan"))


def price_matched_rides(trip_plans: DataFrame, plans: DataFrame) -> DataFrame:
    """Add fare_pln to ride-and-plan rows: the charges of every plan matched to the ride.

    All copies of a ride (one per matched plan) carry the ride's total: one
    unlock price plus the charges of all of its matched plans.
    """
    prices = plan_price_lists(plans)
    priced = trip_plans.join(prices, trip_plans["pricing_plan_id"] == prices["plan_id"], "left")
    d = F.col("duration_min")
    charge = F.aggregate(
        F.col("tiers"), F.lit(0.0),
        lambda acc, t: acc + F.coalesce(
            tier_charge(d, t["tier_start"], t["tier_interval"], t["tier_rate"], t["tier_end"]),
            F.lit(0.0)))
    ride = Window.partitionBy("vehicle_id", "departed_at")
    return (priced
            .withColumn("_charge", charge)
            .withColumn("fare_pln",
                        F.coalesce(F.min("unlock_price").over(ride), F.lit(0.0))
                        + F.coalesce(F.sum("_charge").over(ride), F.lit(0.0)))
            .drop("plan_id", "unlock_price", "tiers", "_charge"))


def with_speed(trips: DataFrame) -> DataFrame:
    """Mean speed in km/h; null for a zero duration."""
    return trips.withColumn(
        "speed_kmh",
        F.try_divide(F.col("distance_m") / F.lit(1000.0), F.col("duration_min") / F.lit(60.0)))


def priced_ride_plans(trips: DataFrame, snapshots: DataFrame, plans: DataFrame) -> DataFrame:
    """Rides with their matched plan (``pricing_plan_id``), speed and fare."""
    return with_speed(price_matched_rides(plans_at_departure(trips, snapshots), plans))


def mart_trips_enriched(trips: DataFrame, snapshots: DataFrame, plans: DataFrame) -> DataFrame:
    """Every ride priced under the plan(s) its vehicle reported at departure, with speed."""
    return priced_ride_plans(trips, snapshots, plans).select(*ENRICHED_COLUMNS)


def mart_station_utilization_hourly(station_snapshots: DataFrame) -> DataFrame:
    """Per hub and local hour: polls, availability stats, empty and renting shares."""
    bikes = F.col("num_bikes_available")
    return (station_snapshots
            .groupBy("station_id", floor_hour("measured_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.avg(bikes).alias("avg_bikes_available"),
                 F.min(bikes).alias("min_bikes_available"),
                 F.max(bikes).alias("max_bikes_available"),
                 share(bikes == 0).alias("empty_share"),
                 share(F.col("is_renting")).alias("renting_share")))


def mart_fleet_health_hourly(snapshots: DataFrame, low_battery: float = LOW_BATTERY) -> DataFrame:
    """Per local hour and vehicle type: observations, exact distinct vehicles, health shares."""
    fuel = F.col("current_fuel_percent")
    return (snapshots
            .groupBy(floor_hour("measured_at").alias("hour"), "vehicle_type_id")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("vehicle_id").alias("distinct_vehicles"),
                 F.avg(fuel).alias("avg_battery_pct"),
                 F.min(fuel).alias("min_battery_pct"),
                 share(fuel < F.lit(low_battery)).alias("low_battery_share"),
                 F.avg("current_range_meters").alias("avg_range_m"),
                 share(F.col("is_disabled")).alias("disabled_share"),
                 share(F.col("is_reserved")).alias("reserved_share")))


def snap_trip_ends(trips: DataFrame, stations: DataFrame,
                   radius_m: float = SNAP_RADIUS_M) -> DataFrame:
    """Add start_station_id and end_station_id: nearest hub strictly within the radius."""
    cells = hub_cells(stations, radius_m)
    started = snap_points(trips, cells, "start_lat", "start_lon", "start_station_id", radius_m)
    return snap_points(started, cells, "end_lat", "end_lon", "end_station_id", radius_m)


def mart_station_od_flows_hourly(trips: DataFrame, stations: DataFrame,
                                 radius_m: float = SNAP_RADIUS_M) -> DataFrame:
    """Per departure hour, origin hub and destination hub: rides and mean ride distance."""
    snapped = snap_trip_ends(trips, stations, radius_m)
    return (snapped
            .where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                   & (F.col("start_station_id") != F.col("end_station_id")))
            .groupBy(floor_hour("departed_at").alias("hour"), "start_station_id",
                     "end_station_id")
            .agg(F.count(F.lit(1)).alias("trips_count"),
                 F.avg("distance_m").alias("avg_distance_m")))
