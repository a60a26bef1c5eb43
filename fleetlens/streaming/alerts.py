"""Empty-hub alerts kept current as station_status polls stream in, late reports included.

A hub raises an ``empty`` alert at a report without vehicles that follows one with
vehicles (or none), and a ``recovered`` alert at the next report with vehicles. Reports
are the distinct (hub, instant, availability) of the feed, so stale repeats change nothing.

An alert depends only on a report and the one before it. Each micro-batch therefore
stores its distinct reports by day, and rewrites the *turns* of the days it touched: the
reports that are a hub's first of the day or differ from the one before in being empty.
Reading the alerts compares each turn with the hub's last one, across days. So a late
report corrects earlier alerts, and a batch reads its own days only. Writes are keyed by
day and batch id, so a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.clock import LOCAL_TZ
from fleetlens.plans.bronze import bronze_station_status

TURNS = "station_id string, epoch long, bikes long, _day string"


def hub_reports(station_status_polls: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """(station_id, epoch, bikes) of every hub entry with all three known."""
    rows = bronze_station_status(station_status_polls, tz)
    return (rows.select("station_id", F.unix_seconds("reported_at_utc").alias("epoch"),
                        F.col("num_bikes_available").alias("bikes"))
            .where(F.col("station_id").isNotNull() & F.col("epoch").isNotNull()
                   & F.col("bikes").isNotNull()))


def _turns(reports: DataFrame, *within: str) -> DataFrame:
    """Reports that are the first of their hub or differ from the one before in being empty."""
    before = F.lag("bikes").over(Window.partitionBy("station_id", *within).orderBy("epoch", "bikes"))
    return (reports.withColumn("_before", before)
            .where(F.col("_before").isNull() | ((F.col("_before") == 0) != (F.col("bikes") == 0))))


class EmptyAlerts:
    """Keeps the alerts under ``root`` equal to those over all reports, batch by batch."""

    def __init__(self, root: str, tz: str = LOCAL_TZ):
        self.root = root.rstrip("/")
        self.tz = tz

    def _overwrite(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(f"{self.root}/{name}"))

    def __call__(self, station_status_polls: DataFrame, batch_id: int) -> None:
        spark = station_status_polls.sparkSession
        # The letter keeps partition discovery from reading the day as a number.
        day = F.concat(F.lit("d"), F.floor(F.col("epoch") / 86400))
        reports = (hub_reports(station_status_polls, self.tz).distinct()
                   .withColumn("_day", day).withColumn("_batch", F.lit(batch_id)).persist())
        self._overwrite(reports, "reports", ["_day", "_batch"])
        days = [r._day for r in reports.select("_day").distinct().collect()]
        reports.unpersist()
        if days:
            store = f"{self.root}/reports"
            stored = (spark.read.option("basePath", store).parquet(*[f"{store}/_day={d}" for d in days])
                      .select("station_id", "epoch", "bikes", "_day").distinct())
            self._overwrite(_turns(stored, "_day").drop("_before"), "turns", ["_day"])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current alerts: station_id, alert_at, kind. None before the first batch."""
        try:
            turns = spark.read.schema(TURNS).parquet(f"{self.root}/turns")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            turns = spark.createDataFrame([], TURNS)
        empty = F.col("bikes") == 0
        return (_turns(turns).where(empty | F.col("_before").isNotNull())
                .select("station_id", F.timestamp_seconds("epoch").alias("alert_at"),
                        F.when(empty, "empty").otherwise("recovered").alias("kind")))


def start_empty_alerts(station_status_polls: DataFrame, alerts: EmptyAlerts, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Correct ``alerts`` with every micro-batch of the station_status stream."""
    return (station_status_polls.writeStream.foreachBatch(alerts)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())
