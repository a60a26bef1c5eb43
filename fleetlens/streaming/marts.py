"""Live hourly marts: upsert the hours that each micro-batch touches.

Every micro-batch (streaming ``foreachBatch``, or an increment of a batch
job) does three things:

1. stores its mergeable partial aggregates per (hour, group) - counts, sums,
   minima, maxima, flag counts - and, for the fleet mart, its distinct
   (hour, type, vehicle) ids, under ``_hour=<hour>/_batch=<batch id>``;
2. finds the hours it touched, late reports' hours included;
3. recomputes those hours from the stored partials of those hours only (it
   reads just their folders) and rewrites exactly those hour partitions of
   the mart (dynamic partition overwrite).

Writes are keyed by batch id and overwrite their own partitions, so a replayed
batch after a failure or restart gives the same stores and mart. The stores
grow with (hour, group) pairs and vehicles per hour, not with feed rows, and
the distinct-vehicle count stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.clock import LOCAL_TZ, floor_hour
from fleetlens.plans.bronze import bronze_station_status, bronze_vehicle_status
from fleetlens.plans.gold import LOW_BATTERY
from fleetlens.plans.silver import fct_station_snapshots, fct_vehicle_snapshots

FLEET_COLUMNS = ("hour", "vehicle_type_id", "observations", "distinct_vehicles",
                 "avg_battery_pct", "min_battery_pct", "low_battery_share", "avg_range_m",
                 "disabled_share", "reserved_share")
UTILIZATION_COLUMNS = ("station_id", "hour", "polls", "avg_bikes_available",
                       "min_bikes_available", "max_bikes_available", "empty_share",
                       "renting_share")


def hour_partition(hour: str = "hour") -> F.Column:
    """Partition value of an hour: 'h' + yyyyMMddHH, or 'none' for a null hour.

    The letter keeps partition discovery from reading the values as numbers.
    """
    return F.coalesce(F.concat(F.lit("h"), F.date_format(F.col(hour), "yyyyMMddHH")),
                      F.lit("none"))


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _touched_hours(snaps: DataFrame) -> list[str]:
    """The hour partitions a batch touched: a handful of keys, never the batch's rows."""
    return [r._hour for r in snaps.select("_hour").distinct().collect()]


def _read_hours(spark: SparkSession, path: str, hours: list[str]) -> DataFrame:
    """Only the given hour partitions of a store, so a batch never lists the whole history."""
    return (spark.read.option("basePath", path)
            .parquet(*[f"{path}/_hour={h}" for h in hours]))


class FleetHealthUpserts:
    """Keeps the hourly fleet-health mart under ``root`` current, batch by batch."""

    def __init__(self, root: str, tz: str = LOCAL_TZ, low_battery: float = LOW_BATTERY):
        self.root = root.rstrip("/")
        self.tz = tz
        self.low_battery = low_battery

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart"

    def __call__(self, reports: DataFrame, batch_id: int) -> None:
        spark = reports.sparkSession
        snaps = (fct_vehicle_snapshots(bronze_vehicle_status(reports, self.tz))
                 .withColumn("hour", floor_hour("measured_at"))
                 .withColumn("_hour", hour_partition())
                 .persist())
        fuel = F.col("current_fuel_percent")
        partials = (snaps.groupBy("_hour", "hour", "vehicle_type_id")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count(fuel).alias("fuel_n"),
                         F.sum(fuel).alias("fuel_sum"),
                         F.min(fuel).alias("fuel_min"),
                         F.count_if(fuel < F.lit(self.low_battery)).alias("low"),
                         F.count("current_range_meters").alias("range_n"),
                         F.sum("current_range_meters").alias("range_sum"),
                         F.count_if(F.coalesce(F.col("is_disabled"), F.lit(False))).alias("disabled"),
                         F.count_if(F.coalesce(F.col("is_reserved"), F.lit(False))).alias("reserved"))
                    .withColumn("_batch", F.lit(batch_id)))
        ids = (snaps.where(F.col("vehicle_id").isNotNull())
               .select("_hour", "hour", "vehicle_type_id", "vehicle_id").distinct()
               .withColumn("_batch", F.lit(batch_id)))
        _overwrite(partials, f"{self.root}/partials", ["_hour", "_batch"])
        _overwrite(ids, f"{self.root}/ids", ["_hour", "_batch"])

        hours = _touched_hours(snaps)
        if not hours:
            snaps.unpersist()
            return
        stored = _read_hours(spark, f"{self.root}/partials", hours)
        stored_ids = _read_hours(spark, f"{self.root}/ids", hours)
        group = ["_hour", "hour", "vehicle_type_id"]
        sums = (stored.groupBy(*group)
                .agg(F.sum("rows").alias("rows"), F.sum("fuel_n").alias("fuel_n"),
                     F.sum("fuel_sum").alias("fuel_sum"), F.min("fuel_min").alias("fuel_min"),
                     F.sum("low").alias("low"), F.sum("range_n").alias("range_n"),
                     F.sum("range_sum").alias("range_sum"), F.sum("disabled").alias("disabled"),
                     F.sum("reserved").alias("reserved")))
        vehicles = (stored_ids.groupBy(*group)
                    .agg(F.count_distinct("vehicle_id").alias("distinct_vehicles")))
        keys = [sums[c].eqNullSafe(vehicles[c]) for c in group]
        merged = sums.join(vehicles, keys, "left").select(
            sums["_hour"], sums["hour"], sums["vehicle_type_id"],
            F.col("rows").cast("bigint").alias("observations"),
            F.coalesce(F.col("distinct_vehicles"), F.lit(0)).cast("bigint")
            .alias("distinct_vehicles"),
            F.try_divide(F.col("fuel_sum"), F.col("fuel_n").cast("double")).alias("avg_battery_pct"),
            F.col("fuel_min").alias("min_battery_pct"),
            (F.col("low") / F.col("rows")).alias("low_battery_share"),
            F.try_divide(F.col("range_sum"), F.col("range_n").cast("double")).alias("avg_range_m"),
            (F.col("disabled") / F.col("rows")).alias("disabled_share"),
            (F.col("reserved") / F.col("rows")).alias("reserved_share"))
        _overwrite(merged, self.mart_path, ["_hour"])
        snaps.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored mart, as the batch mart's columns."""
        return spark.read.parquet(self.mart_path).select(*FLEET_COLUMNS)


class UtilizationUpserts:
    """Keeps the hourly hub utilization mart under ``root`` current, batch by batch."""

    def __init__(self, root: str, tz: str = LOCAL_TZ):
        self.root = root.rstrip("/")
        self.tz = tz

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart"

    def __call__(self, polls: DataFrame, batch_id: int) -> None:
        spark = polls.sparkSession
        snaps = (fct_station_snapshots(bronze_station_status(polls, self.tz))
                 .withColumn("hour", floor_hour("measured_at"))
                 .withColumn("_hour", hour_partition())
                 .persist())
        bikes = F.col("num_bikes_available")
        partials = (snaps.groupBy("_hour", "hour", "station_id")
                    .agg(F.count(F.lit(1)).alias("polls"), F.count(bikes).alias("bikes_n"),
                         F.sum(bikes).alias("bikes_sum"), F.min(bikes).alias("bikes_min"),
                         F.max(bikes).alias("bikes_max"),
                         F.count_if(F.coalesce(bikes == 0, F.lit(False))).alias("empty"),
                         F.count_if(F.coalesce(F.col("is_renting"), F.lit(False))).alias("renting"))
                    .withColumn("_batch", F.lit(batch_id)))
        _overwrite(partials, f"{self.root}/partials", ["_hour", "_batch"])
        hours = _touched_hours(snaps)
        if not hours:
            snaps.unpersist()
            return
        stored = _read_hours(spark, f"{self.root}/partials", hours)
        merged = (stored.groupBy("_hour", "hour", "station_id")
                  .agg(F.sum("polls").cast("bigint").alias("polls"),
                       F.try_divide(F.sum("bikes_sum").cast("double"),
                                    F.sum("bikes_n").cast("double")).alias("avg_bikes_available"),
                       F.min("bikes_min").alias("min_bikes_available"),
                       F.max("bikes_max").alias("max_bikes_available"),
                       (F.sum("empty") / F.sum("polls")).alias("empty_share"),
                       (F.sum("renting") / F.sum("polls")).alias("renting_share")))
        _overwrite(merged, self.mart_path, ["_hour"])
        snaps.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.mart_path).select(*UTILIZATION_COLUMNS)


def start_upserts(stream: DataFrame, upserts, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run an upsert handler on every micro-batch of ``stream``."""
    return (stream.writeStream.foreachBatch(upserts)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())
