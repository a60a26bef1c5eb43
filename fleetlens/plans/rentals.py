"""Reconstructed rides held against the operator's own rental records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import LOCAL_TZ, floor_hour, instant_to_local

SAME_FARE = 0.005
"""Fares closer than this, in currency units, are equal."""


def ended_rentals(rental_records: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Finished rentals of known vehicles, each booking once, with local and elapsed times."""
    known = rental_records.where("bike_id is not null and started_at is not null and ended_at is not null")
    return known.dropDuplicates(["rental_id"]).select(
        "rental_id", F.col("bike_id").alias("vehicle_id"),
        instant_to_local("started_at", tz).alias("started_at"),
        instant_to_local("ended_at", tz).alias("ended_at"),
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 6e7).alias("minutes"),
        F.col("fare_pln").alias("fare_charged"))


def distinct_rides(enriched: DataFrame) -> DataFrame:
    """Each ride once, whatever number of plans it was priced under."""
    return (enriched.groupBy("vehicle_id", "departed_at")
            .agg(F.max("arrived_at").alias("arrived_at"), F.max("duration_min").alias("duration_min"),
                 F.max("fare_pln").alias("fare_estimated")))


def matched_rentals(rides: DataFrame, rentals: DataFrame) -> DataFrame:
    """Pairs of a ride and a rental of one vehicle that are each other's longest overlap.

    Both are listed under every day they touch and meet on the first day they share.
    Ties go to the earlier start, then to the smaller rental id.
    """
    def by_day(df: DataFrame, start: str, end: str) -> DataFrame:
        days = F.sequence(F.col(start).cast("date"), F.greatest(F.col(start), F.col(end)).cast("date"))
        return df.withColumn("_day", F.explode(days))

    begin, end = F.greatest("departed_at", "started_at"), F.least("arrived_at", "ended_at")
    pairs = (by_day(rides, "departed_at", "arrived_at")
             .join(by_day(rentals, "started_at", "ended_at"), ["vehicle_id", "_day"])
             .where((end > begin) & (F.col("_day") == begin.cast("date")))
             .withColumn("_overlap", end - begin))
    longest = F.col("_overlap").desc()
    of_ride = Window.partitionBy("vehicle_id", "departed_at").orderBy(longest, "started_at", "rental_id")
    of_rental = Window.partitionBy("rental_id").orderBy(longest, "departed_at")
    return (pairs.withColumn("_a", F.row_number().over(of_ride)).withColumn("_b", F.row_number().over(of_rental))
            .where("_a = 1 and _b = 1").drop("_a", "_b", "_day", "_overlap"))


def reconstruction_accuracy(pairs: DataFrame, rides_alone: DataFrame, rentals_alone: DataFrame) -> DataFrame:
    """Per local hour: rentals and rides that started, those matched, and how far the matched are off."""
    charged = F.col("fare_charged").isNotNull()
    off = F.abs(F.col("duration_min") - F.col("minutes"))
    rentals = pairs.select(
        floor_hour("started_at").alias("hour"), F.lit(1).alias("rental"), F.lit(1).alias("rental_matched"), off.alias("off"),
        F.when(charged, F.col("fare_estimated")).alias("estimated"), F.col("fare_charged").alias("charged"),
        (F.abs(F.col("fare_estimated") - F.col("fare_charged")) < SAME_FARE).alias("right"))
    rides = pairs.select(floor_hour("departed_at").alias("hour"), F.lit(1).alias("ride"), F.lit(1).alias("ride_matched"))
    started = (rentals.unionByName(rides, allowMissingColumns=True)
               .unionByName(rentals_alone.select(floor_hour("started_at").alias("hour"), F.lit(1).alias("rental")), True)
               .unionByName(rides_alone.select(floor_hour("departed_at").alias("hour"), F.lit(1).alias("ride")), True))
    return started.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.count("rental").alias("rentals"), F.count("rental_matched").alias("rentals_matched"),
        F.count("ride").alias("rides"), F.count("ride_matched").alias("rides_matched"),
        F.avg("off").alias("mean_minutes_off"), F.avg("estimated").alias("mean_fare_estimated"),
        F.avg("charged").alias("mean_fare_charged"), F.count_if("right").alias("fares_right"))
