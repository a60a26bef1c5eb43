"""Hubs that show vehicles although none stands there, found while both feeds stream in.

Every poll of a city system brings a list of hub counts and a list of vehicles, but one feed may
lag behind the other. Rows of polls wait until both feeds have sent a later poll of the system;
then the poll is compared hub by hub, its rows are forgotten, and copies that arrive later are
left out. Between batches only waiting polls and each hub's running spell are kept.

A spell is a run of consecutive comparisons in which a hub claims vehicles and none is located
there. Reading the spells compares the waiting polls as far as they have come, so the newest
poll counts at once, which a join on watermarks would hold back until the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.spatial import SNAP_RADIUS_M, hub_cells, snap_points
from fleetlens.streaming.carried import CarriedTables

SPELL = "station_id string, spell_start timestamp, spell_end timestamp, comparisons long"
WAITING = "system_id string, fetched_at timestamp, station_id string, reported long, in_hubs boolean, in_vehicles boolean"
"""What the feeds said of a hub in a poll: its count, and whether a vehicle stands there. Without a hub: which feeds sent the poll."""
POLL = ["system_id", "fetched_at"]


def both_feeds(vehicle_reports: DataFrame, station_status_polls: DataFrame) -> DataFrame:
    """One stream of both feeds: hub counts of a document, or the position of a vehicle free to rent."""
    free = F.col("bike_id").isNotNull() & ~F.col("is_disabled") & ~F.col("is_reserved")
    counts = F.transform("data.stations", lambda s: F.struct(
        s["station_id"].alias("station_id"), s["num_bikes_available"].alias("reported")))
    return (station_status_polls.select(*POLL, F.lit(True).alias("in_hubs"), counts.alias("hubs"))
            .unionByName(vehicle_reports.select(*POLL, F.lit(False).alias("in_hubs"), F.when(free, F.col("lat")).alias("lat"),
                                                F.when(free, F.col("lon")).alias("lon")), allowMissingColumns=True))


def phantom_spells(comparisons: DataFrame) -> DataFrame:
    """Runs of phantom rows per hub; rows are (station_id, at, phantom, comparisons)."""
    later = Window.partitionBy("station_id").orderBy(F.desc("at"))
    return (comparisons.withColumn("spell_end", F.min(F.when(~F.col("phantom"), F.col("at"))).over(later))
            .where("phantom").groupBy("station_id", "spell_end")
            .agg(F.min("at").alias("spell_start"), F.sum("comparisons").alias("comparisons"))
            .select("station_id", "spell_start", "spell_end", "comparisons"))


def _passed(waiting: DataFrame) -> DataFrame:
    """Per system, the newest poll that neither feed is behind; none while one feed is missing."""
    newest = [F.max(F.when(F.col(feed), F.col("fetched_at"))) for feed in ("in_hubs", "in_vehicles")]
    return (waiting.where("station_id is null").groupBy("system_id")
            .agg(F.when(newest[0].isNotNull() & newest[1].isNotNull(), F.least(*newest)).alias("passed")))


def _compared(waiting: DataFrame) -> DataFrame:
    """Hub by hub, the polls that both feeds have sent."""
    polls = waiting.where("station_id is null and in_vehicles").select(*POLL)
    return (waiting.where("station_id is not null and reported is not null").join(polls, POLL, "left_semi")
            .select("station_id", F.col("fetched_at").alias("at"), ((F.col("reported") > 0) & ~F.col("in_vehicles")).alias("phantom"),
                    F.lit(1).cast("long").alias("comparisons")))


def _running(spells: DataFrame) -> DataFrame:
    return spells.select("station_id", F.col("spell_start").alias("at"), F.lit(True).alias("phantom"), "comparisons")


class PhantomVehicles:
    """Keeps the phantom spells of the hubs in ``stations`` under ``root`` current, batch by batch."""

    def __init__(self, root: str, stations: DataFrame, radius_m: float = SNAP_RADIUS_M):
        self.tables = CarriedTables(root, SPELL, waiting=WAITING, running=SPELL)
        self.stations = stations
        self.radius_m = radius_m

    def _said(self, feeds: DataFrame) -> DataFrame:
        """The rows of a batch in the form of waiting ones, still repeated."""
        sent = feeds.select(*POLL, "in_hubs", (~F.col("in_hubs")).alias("in_vehicles"))
        counts = (feeds.where("in_hubs").select(*POLL, "in_hubs", F.inline("hubs")).where("reported is not null")
                  .join(self.stations.select("station_id"), "station_id", "left_semi"))
        located = (snap_points(feeds.where("not in_hubs and lat is not null"), hub_cells(self.stations, self.radius_m),
                               "lat", "lon", "station_id", self.radius_m)
                   .where("station_id is not null").select(*POLL, "station_id", F.lit(True).alias("in_vehicles")))
        return sent.unionByName(counts, allowMissingColumns=True).unionByName(located, allowMissingColumns=True)

    def __call__(self, feeds: DataFrame, batch_id: int) -> None:
        spark = feeds.sparkSession
        before = self.tables.before(spark, "waiting", batch_id)
        new = (self._said(feeds).join(_passed(before), "system_id", "left")
               .where("passed is null or fetched_at >= passed").drop("passed"))
        waiting = (before.unionByName(new).groupBy(*POLL, "station_id")
                   .agg(F.max("reported").alias("reported"), *(F.coalesce(F.bool_or(feed), F.lit(False)).alias(feed)
                                                               for feed in ("in_hubs", "in_vehicles"))).persist())
        by_age = waiting.join(_passed(waiting), "system_id", "left")
        ready = by_age.where("fetched_at < passed").drop("passed")
        spells = phantom_spells(_compared(ready).union(_running(self.tables.before(spark, "running", batch_id)))).persist()
        self.tables.write(batch_id, spells.where("spell_end is not null"), running=spells.where("spell_end is null"),
                          waiting=by_age.where("passed is null or fetched_at >= passed").drop("passed"))
        spells.unpersist()
        waiting.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every spell so far; ``spell_end`` is null while it lasts."""
        finished, carried = self.tables.latest(spark)
        return finished.unionByName(phantom_spells(_compared(carried["waiting"]).union(_running(carried["running"]))))


def start_phantom_vehicles(vehicle_reports: DataFrame, station_status_polls: DataFrame, phantoms: PhantomVehicles,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``phantoms`` current with both feeds, read as one stream, so that a batch takes in both or neither."""
    return (both_feeds(vehicle_reports, station_status_polls).writeStream.foreachBatch(phantoms)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start())
