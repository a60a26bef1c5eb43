"""Vehicles that stop sending, found as polls stream in.

A poll repeats a vehicle's last report until the vehicle sends a new one, or leaves the vehicle
out. Either way the vehicle is silent once its newest report is over five minutes old at some
poll of its city system, and is back at the first poll that shows a newer report. After a day of
silence it is forgotten.

Polls arrive in the order of their fetch times. A report that is older than one already seen
changes nothing, and neither does one over a day old when it was fetched. Between batches only
the newest report of each vehicle heard of within a day is kept, and each system's last poll.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.clock import epoch_to_instant
from fleetlens.streaming.carried import CarriedTables

SILENT_AFTER = timedelta(minutes=5)
FORGOTTEN_AFTER = timedelta(hours=24)
SPELL = "system_id string, vehicle_id string, silent_since timestamp, noticed_at timestamp, back_at timestamp"
NEWEST = "system_id string, vehicle_id string, reported timestamp, seen timestamp, noticed timestamp"
"""A vehicle's newest report, the first poll that showed it, and the first at which it was too old.

Without a vehicle id: the system's last poll, as ``seen``.
"""


def _newest_reports(before: DataFrame, vehicle_reports: DataFrame) -> DataFrame:
    """Every report that was a vehicle's newest at some poll, with the poll that showed a newer one.

    Reports are first reduced to one per vehicle and poll, so an id shared by many devices is no larger than others.
    """
    vehicle = ["system_id", "vehicle_id"]
    heard = (vehicle_reports.where("bike_id is not null and last_reported is not null")
             .select("system_id", F.col("bike_id").alias("vehicle_id"), epoch_to_instant("last_reported").alias("reported"),
                     F.col("fetched_at").alias("seen"), F.lit(None).cast("timestamp").alias("noticed"))
             .where(F.col("seen") <= F.col("reported") + FORGOTTEN_AFTER))
    by_poll = Window.partitionBy(*vehicle).orderBy("seen")
    return (heard.unionByName(before.where("vehicle_id is not null"))
            .groupBy(*vehicle, "seen").agg(F.max(F.struct("reported", "noticed")).alias("_newest"))
            .select(*vehicle, "seen", "_newest.*")
            .withColumn("_known", F.max("reported").over(by_poll.rowsBetween(Window.unboundedPreceding, -1)))
            .where("_known is null or reported > _known").drop("_known")
            .withColumn("back", F.lead("seen").over(by_poll)))


def _with_notice(newest: DataFrame, polls: DataFrame) -> DataFrame:
    """Add to each report the first poll at which it was too old; the search is by system and hour."""
    def hour(c):
        return F.floor(F.unix_seconds(c) / 3600)

    after = F.lag("seen").over(Window.partitionBy("system_id").orderBy("seen"))
    gaps = polls.select("system_id", F.col("seen").alias("_poll"), after.alias("_after")).where("_after is not null")
    hours = F.sequence(hour(F.greatest(F.col("_after"), F.col("_poll") - FORGOTTEN_AFTER)), hour(F.col("_poll")))
    gaps = gaps.withColumn("_hour", F.explode(hours))
    due = F.col("reported") + SILENT_AFTER
    first = F.coalesce("noticed", F.when(F.col("seen") > F.col("_due"), F.col("seen")), "_poll")
    in_time = (first <= F.col("reported") + FORGOTTEN_AFTER) & (F.col("back").isNull() | (first < F.col("back")))
    rows = newest.withColumn("_due", due).withColumn("_hour", hour(due)).alias("r")
    return (rows.join(gaps.alias("g"), (F.col("r.system_id") == F.col("g.system_id")) & (F.col("r._hour") == F.col("g._hour"))
                      & (F.col("_after") <= F.col("_due")) & (F.col("_due") < F.col("_poll")), "left")
            .select("r.system_id", "vehicle_id", "reported", "seen", F.when(in_time, first).alias("noticed"), "back"))


class SilentVehicles:
    """Keeps the silent spells of vehicles under ``root`` current, batch by batch."""

    def __init__(self, root: str):
        self.tables = CarriedTables(root, SPELL, newest=NEWEST)

    def __call__(self, vehicle_reports: DataFrame, batch_id: int) -> None:
        before = self.tables.before(vehicle_reports.sparkSession, "newest", batch_id)
        polls = (vehicle_reports.select("system_id", F.col("fetched_at").alias("seen"))
                 .union(before.where("vehicle_id is null").select("system_id", "seen")).distinct())
        last = polls.groupBy("system_id").agg(F.max("seen").alias("last"))
        # Most reports are followed by a newer one in time; only the others can be silent.
        newest = _newest_reports(before, vehicle_reports).where(
            F.col("back").isNull() | (F.col("back") > F.col("reported") + SILENT_AFTER))
        over = F.col("back").isNotNull() | (F.col("last") > F.col("reported") + FORGOTTEN_AFTER)
        rows = _with_notice(newest, polls).join(last, "system_id").withColumn("over", over).persist()
        known = rows.where("not over").select("system_id", "vehicle_id", "reported", "seen", "noticed")
        self.tables.write(batch_id, _spells(rows.where("over")), newest=known.unionByName(
            last.select("system_id", F.col("last").alias("seen")), allowMissingColumns=True))
        rows.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every silent spell so far; ``back_at`` is null while it lasts, and if it lasted over a day."""
        finished, carried = self.tables.latest(spark)
        return finished.unionByName(_spells(carried["newest"].withColumn("back", F.lit(None).cast("timestamp"))))


def _spells(newest: DataFrame) -> DataFrame:
    back = F.when(F.col("back") <= F.col("reported") + FORGOTTEN_AFTER, F.col("back"))
    return newest.where("noticed is not null").select(
        "system_id", "vehicle_id", F.col("reported").alias("silent_since"), F.col("noticed").alias("noticed_at"), back.alias("back_at"))


def start_silent_vehicles(vehicle_reports: DataFrame, silent: SilentVehicles, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep ``silent`` current with the stream of vehicle reports."""
    return (vehicle_reports.writeStream.foreachBatch(silent).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())
