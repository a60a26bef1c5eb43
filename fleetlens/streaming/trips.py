"""Rides kept current as vehicle polls stream in, late reports included.

Each micro-batch (streaming ``foreachBatch``, or an increment of a batch job)
revises only the *tail* of each vehicle it touches:

1. it stores its observations under ``_bucket=<vehicle bucket>/_batch=<id>``
   - this store is the per-vehicle state kept across batches;
2. per touched vehicle it finds the *cut*: the latest stored island start
   that precedes the vehicle's earliest new observation (one start an hour is
   stored, as any start will do). Islands before the
   cut cannot change (their rows and predecessors are unchanged), and the cut
   row still opens an island, so only observations from the cut on are
   re-numbered - for a vehicle without such a start, all of them;
3. it rebuilds rides and island starts of those tails with the same chunked
   reconstruction as the batch table and stores them, with the cut, as the
   batch's *revision* of the vehicle.

A revision's rides stay valid until a later revision of the same vehicle cuts
before them: a ride departs before a cut exactly when its island lies before
the cut (a ride lasts at least a minute and ends at its island's last row).
So the current ride table is the union of each revision's rides departing
before the earliest later cut of that vehicle; rides of vehicles a batch did
not touch are never rewritten. Writes are keyed by batch id and a batch reads
only earlier revisions, so a replayed batch gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.clock import LOCAL_TZ
from fleetlens.operators.tracks import ORDER_COLUMNS, island_starts, moving_islands, order_key, runs_in_chunks, vehicle_key
from fleetlens.plans.bronze import bronze_vehicle_status
from fleetlens.plans.silver import (
    JITTER_M,
    MIN_SPEED_KMH,
    MIN_TRIP_M,
    TRIP_COLUMNS,
    fct_vehicle_snapshots,
    plausible_trips,
    serving,
    with_trip_metrics,
)

VEHICLE_BUCKETS = 64
"""Buckets of the observation store; a batch reads only its vehicles' buckets."""

_BEFORE_ALL = dt.datetime(1, 1, 1)
_AFTER_ALL = dt.datetime(9999, 12, 31)


_RIDES = ("vehicle_id string, start_lat double, start_lon double, end_lat double, end_lon double, "
          "departed_at timestamp_ntz, arrived_at timestamp_ntz, duration_min long, distance_m double, "
          "_vk string, _batch int")


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    # Rows of a partition meet in few tasks, so that few files are written; large ones are split.
    (df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


class TripMerger:
    """Keeps the ride table under ``root`` equal to a full rebuild, batch by batch."""

    def __init__(self, root: str, tz: str = LOCAL_TZ, jitter_m: float = JITTER_M,
                 min_trip_m: float = MIN_TRIP_M, min_speed_kmh: float = MIN_SPEED_KMH,
                 buckets: int = VEHICLE_BUCKETS):
        self.root = root.rstrip("/")
        self.tz = tz
        self.jitter_m = jitter_m
        self.min_trip_m = min_trip_m
        self.min_speed_kmh = min_speed_kmh
        self.buckets = buckets

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, spark: SparkSession, name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(self._path(name))
        except AnalysisException as exc:
            # A folder to which no batch has written a row has no schema.
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _revisions(self, spark: SparkSession, before_batch: int | None = None,
                   buckets: list[int] | None = None) -> DataFrame | None:
        """Revisions with the bounds later revisions of the same vehicle put on them."""
        revisions = self._read(spark, "revisions")
        if revisions is None:
            return None
        if before_batch is not None:
            revisions = revisions.where((F.col("_batch") < before_batch) & F.col("_bucket").isin(buckets))
        later = (Window.partitionBy("_vk").orderBy(F.col("_batch").desc())
                 .rowsBetween(Window.unboundedPreceding, -1))
        return (revisions
                .withColumn("_later_full", F.max(F.col("_cut").isNull().cast("int")).over(later))
                .withColumn("_upper_key", F.min("_cut").over(later))
                .withColumn("_upper_time", F.min("_cut_time").over(later)))

    def _current_starts(self, spark: SparkSession, before_batch: int,
                        buckets: list[int]) -> DataFrame | None:
        revisions = self._revisions(spark, before_batch, buckets)
        starts = self._read(spark, "starts")
        if revisions is None or starts is None:
            return None
        valid = (F.coalesce(F.col("_later_full"), F.lit(0)) == 0) & (
            F.col("_upper_key").isNull() | (F.col("_start") < F.col("_upper_key")))
        return (starts.where((F.col("_batch") < before_batch) & F.col("_bucket").isin(buckets))
                .join(revisions, ["_bucket", "_vk", "_batch"], "inner").where(valid)
                .select("_vk", "_start"))

    def __call__(self, reports: DataFrame, batch_id: int) -> None:
        spark = reports.sparkSession
        obs = fct_vehicle_snapshots(bronze_vehicle_status(reports, self.tz)).select("vehicle_id", *ORDER_COLUMNS)
        key = vehicle_key(F.col("vehicle_id"))
        bucket = F.pmod(F.xxhash64("_vk"), F.lit(self.buckets)).alias("_bucket")
        _overwrite(obs.withColumn("_vk", key).select("vehicle_id", *ORDER_COLUMNS, bucket, F.lit(batch_id).alias("_batch")),
                   self._path("observations"), ["_bucket", "_batch"])
        earliest = (obs.groupBy(key.alias("_vk"))
                    .agg(F.min(F.coalesce("measured_at", F.lit(_AFTER_ALL).cast("timestamp_ntz"))).alias("_first_new"))
                    .select(bucket, "*").persist())

        # Only the vehicle buckets this batch touched (a handful of keys) are read.
        buckets = [r._bucket for r in earliest.select("_bucket").distinct().collect()]
        if not buckets:
            earliest.unpersist()
            return
        starts = self._current_starts(spark, batch_id, buckets)
        if starts is None:
            cuts = earliest.withColumn("_cut", F.lit(None).cast(obs.select(order_key()).schema[0].dataType))
        else:
            cuts = (earliest.join(starts, "_vk", "left")
                    .groupBy("_bucket", "_vk")
                    .agg(F.max(F.when(F.col("_start.measured_at") < F.col("_first_new"), F.col("_start")))
                         .alias("_cut")))
        cuts = cuts.select("_bucket", "_vk", "_cut").persist()

        store = self._path("observations")
        stored = (spark.read.option("basePath", store)
                  .parquet(*[f"{store}/_bucket={b}" for b in buckets]))
        # There is one cut for each vehicle: few enough to be sent to every task, so that the stored rows aren't shuffled.
        tail = (stored.withColumn("_vk", key).join(F.broadcast(cuts), ["_bucket", "_vk"], "inner")
                .where(F.col("_cut").isNull() | (order_key() >= F.col("_cut"))))
        runs = runs_in_chunks(tail, self.jitter_m).persist()
        rides = (plausible_trips(with_trip_metrics(moving_islands(runs, serving(), self.jitter_m)),
                                 self.min_trip_m, self.min_speed_kmh)
                 .select(*TRIP_COLUMNS)
                 .withColumn("_vk", key)
                 .withColumn("_batch", F.lit(batch_id)))
        starts = island_starts(runs).select("_vk", "_start", bucket, F.lit(batch_id).alias("_batch"))
        cut_time = (F.when(F.col("_cut").isNull(), F.lit(_BEFORE_ALL).cast("timestamp_ntz"))
                    .when(F.col("_cut.measured_at").isNull(),
                          F.lit(_AFTER_ALL).cast("timestamp_ntz"))
                    .otherwise(F.col("_cut.measured_at")))
        revision = cuts.select("_bucket", "_vk", "_cut", cut_time.alias("_cut_time"),
                               F.lit(batch_id).alias("_batch"))
        _overwrite(rides, self._path("rides"), ["_batch"])
        _overwrite(starts, self._path("starts"), ["_bucket", "_batch"])
        _overwrite(revision, self._path("revisions"), ["_bucket", "_batch"])
        for frame in (runs, cuts, earliest):
            frame.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rides: each revision's rides before the next cut of their vehicle."""
        revisions = self._revisions(spark)
        if revisions is None:
            return spark.createDataFrame([], _RIDES).select(*TRIP_COLUMNS)
        valid = (F.coalesce(F.col("_later_full"), F.lit(0)) == 0) & (
            F.col("_upper_time").isNull() | (F.col("departed_at") < F.col("_upper_time")))
        return (spark.read.schema(_RIDES).parquet(self._path("rides"))
                .join(revisions.select("_vk", "_batch", "_later_full", "_upper_time"),
                      ["_vk", "_batch"], "inner")
                .where(valid)
                .select(*TRIP_COLUMNS))


def start_trip_stream(vehicle_reports: DataFrame, merger: TripMerger, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge the rides of every micro-batch of vehicle feed rows into the ride table."""
    return (vehicle_reports.writeStream.foreachBatch(merger)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())
