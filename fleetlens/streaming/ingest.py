"""Continuous ingestion of landed poll documents and vehicle polls.

Each job is a Structured Streaming query over a streaming DataFrame - landed
JSON documents (path, feed, fetched_at, body) or vehicle feed rows - that
appends to a Parquet table through the file sink. The sink commits each
micro-batch atomically in its ``_spark_metadata`` log and the checkpoint
records the source offsets, so a stop and restart neither loses nor repeats
rows. A document path delivered twice is ingested once: ``dropDuplicates`` on
the path keeps the seen paths in the query's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.clock import LOCAL_TZ
from fleetlens.plans.bronze import bronze_station_status, bronze_vehicle_status
from fleetlens.plans.ingest import ingest_station_documents, ingest_vehicle_documents
from fleetlens.plans.silver import fct_station_snapshots, fct_vehicle_snapshots
from fleetlens.sources.documents import quarantine_rows

DEFAULT_TRIGGER = {"processingTime": "1 minute"}
"""Micro-batch cadence matching the one-minute polls of the dynamic feeds."""


def landed_document_stream(spark: SparkSession, landing_dir: str, feed: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON files of ``feed`` as a stream of (path, feed, fetched_at, body).

    Files are matched by name (``<feed>_*.json``) anywhere below ``landing_dir``
    and read whole; ``fetched_at`` is the file's modification time.
    """
    reader = (spark.readStream
              .option("wholetext", True)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", f"{feed}_*.json"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.text(landing_dir)
            .select(F.col("_metadata.file_path").alias("path"), F.lit(feed).alias("feed"),
                    F.col("_metadata.file_modification_time").alias("fetched_at"),
                    F.col("value").alias("body")))


def _start(df: DataFrame, path: str, checkpoint: str, trigger: dict | None,
           partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def start_document_ingestion(documents: DataFrame, feed: str, table_path: str,
                             quarantine_path: str, checkpoint_root: str,
                             trigger: dict | None = None, tz: str = LOCAL_TZ
                             ) -> list[StreamingQuery]:
    """Stream ``feed`` documents into bronze rows (by dt) and unparsable ones into quarantine.

    ``feed`` is ``free_bike_status`` or ``station_status``. Returns the two
    running queries (rows, quarantine), each with its own checkpoint.
    """
    parse = {"free_bike_status": ingest_vehicle_documents,
             "station_status": ingest_station_documents}[feed]
    unique = documents.where(F.col("feed") == F.lit(feed)).dropDuplicates(["path"])
    rows = _start(parse(unique, tz), table_path, f"{checkpoint_root}/rows", trigger, ["dt"])
    bad = _start(quarantine_rows(unique), quarantine_path, f"{checkpoint_root}/quarantine",
                 trigger)
    return [rows, bad]


def start_vehicle_snapshot_stream(vehicle_reports: DataFrame, table_path: str, checkpoint: str,
                                  trigger: dict | None = None, tz: str = LOCAL_TZ
                                  ) -> StreamingQuery:
    """Stream vehicle feed rows into the snapshot table (by dt); repeats stay repeated."""
    snapshots = fct_vehicle_snapshots(bronze_vehicle_status(vehicle_reports, tz))
    return _start(snapshots, table_path, checkpoint, trigger, ["dt"])


def start_station_snapshot_stream(station_status_polls: DataFrame, table_path: str,
                                  checkpoint: str, trigger: dict | None = None,
                                  tz: str = LOCAL_TZ) -> StreamingQuery:
    """Stream station_status documents into the hub availability table (by dt)."""
    snapshots = fct_station_snapshots(bronze_station_status(station_status_polls, tz))
    return _start(snapshots, table_path, checkpoint, trigger, ["dt"])
