"""Feed health and data anomaly monitors over the landed tables and rides.

These jobs watch the feeds themselves: re-delivered and missing polls, ids
shared by several devices, impossible positions, late and stale reports,
freshness, and rides that look like van moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import utc_hour_instant
from fleetlens.functions.geo import cube_cell, haversine_m, neighbour_cells
from fleetlens.operators.sequences import day_chunk, running_max_before, with_previous
from fleetlens.operators.spatial import SNAP_RADIUS_M, hub_cells, snap_points

POLL_GAP_S = 90
"""A gap between consecutive polls longer than this many seconds is a missed poll."""
STALE_AGE_S = 300
"""A report older than this many seconds when polled is stale."""
FAR_FROM_HUBS_M = 20_000.0
"""A position at least this far from every hub is implausible."""
FAST_TRIP_KMH = 30.0
"""Rides faster than this are too fast for a scooter or e-bike."""

ENTRY_COLUMNS = ("bike_id", "vehicle_type_id", "pricing_plan_id", "lat", "lon",
                 "current_range_meters", "current_fuel_percent", "is_disabled",
                 "is_reserved", "last_reported")
"""Columns of one vehicle entry in a free_bike_status document."""


def duplicate_poll_files(documents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Documents delivered more than once, per source table.

    ``documents`` maps a table name to (table, name of its document column).
    """
    parts = [df.select(F.lit(table).alias("source_table"), F.col(col).alias("document"))
             for table, (df, col) in documents.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (union.groupBy("source_table", "document")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def poll_instants(vehicle_reports: DataFrame, station_status_polls: DataFrame) -> DataFrame:
    """Distinct (system_id, feed, fetched_at) of the two dynamic feeds."""
    bikes = vehicle_reports.select("system_id", F.lit("free_bike_status").alias("feed"),
                                   "fetched_at")
    stations = station_status_polls.select("system_id", F.lit("station_status").alias("feed"),
                                           "fetched_at")
    return bikes.unionByName(stations).distinct()


def missing_polls(vehicle_reports: DataFrame, station_status_polls: DataFrame,
                  max_gap_s: int = POLL_GAP_S) -> DataFrame:
    """Gaps longer than ``max_gap_s`` between consecutive polls per system and feed.

    Each distinct poll instant is paired with the previous one of its system
    and feed through a day-chunked window, so even a system holding most of
    the polls is ordered one day at a time.
    """
    polls = (poll_instants(vehicle_reports, station_status_polls)
             .withColumn("_key", F.concat_ws("|", F.col("feed"), F.col("system_id"))))
    paired = with_previous(polls, "_key", day_chunk("fetched_at"), [F.col("fetched_at")],
                           ["fetched_at"])
    gaps = (paired.where(F.col("_has_previous"))
            .withColumn("gap_seconds",
                        F.unix_seconds("fetched_at") - F.unix_seconds("previous_fetched_at"))
            .where(F.col("gap_seconds") > max_gap_s))
    return gaps.select(
        "system_id", "feed", F.col("previous_fetched_at").alias("gap_start"),
        F.col("fetched_at").alias("gap_end"),
        F.col("gap_seconds").cast("bigint").alias("gap_seconds"),
        (F.floor((F.col("gap_seconds") + F.lit(30)) / F.lit(60)) - F.lit(1))
        .cast("bigint").alias("missed_polls"))


def shared_vehicle_ids(vehicle_reports: DataFrame) -> DataFrame:
    """Ids reported with two or more different entries inside one poll document."""
    entry = F.struct(*[F.col(c) for c in ENTRY_COLUMNS])
    # An id's entries of a poll meet first, so that counting distinct ones shuffles them once instead of twice.
    per_poll = (vehicle_reports.where(F.col("bike_id").isNotNull())
                .repartition("poll_file", "bike_id")
                .groupBy("poll_file", "bike_id")
                .agg(F.count_distinct(entry).alias("entries"))
                .where(F.col("entries") >= 2))
    return (per_poll.groupBy("bike_id")
            .agg(F.count(F.lit(1)).alias("polls_affected"),
                 F.max("entries").cast("bigint").alias("max_entries")))


def gps_outliers(vehicle_reports: DataFrame, stations: DataFrame,
                 far_m: float = FAR_FROM_HUBS_M) -> DataFrame:
    """Reports with a missing position, at (0, 0), or at least ``far_m`` from every hub."""
    lat, lon = F.col("lat"), F.col("lon")
    missing = lat.isNull() | lon.isNull()
    null_island = (lat == F.lit(0.0)) & (lon == F.lit(0.0))
    hubs = stations.where("latitude is not null and longitude is not null")
    # Two points in a cube of half the distance are always nearer than that distance.
    beside = hubs.select(cube_cell("latitude", "longitude", far_m / 2).alias("_cell")).distinct()
    rows = vehicle_reports.select(
        "poll_file", "bike_id", "last_reported", "lat", "lon",
        F.when(missing, "missing").when(null_island, "null_island").alias("reason"))
    rest = (rows.withColumn("_cell", F.when(F.col("reason").isNull(), cube_cell("lat", "lon", far_m / 2)))
            .join(beside, "_cell", "left_anti").drop("_cell"))
    listed = hubs.select("latitude", "longitude", F.explode(neighbour_cells("latitude", "longitude", far_m)).alias("_cell"))
    near = (rest.where("reason is null").select("lat", "lon").distinct()
            .withColumn("_cell", cube_cell("lat", "lon", far_m)).join(listed, "_cell")
            .where(haversine_m("lat", "lon", "latitude", "longitude") < far_m)
            .select("lat", "lon", F.lit(True).alias("_near")).distinct())
    return (rest.join(near, ["lat", "lon"], "left")
            .where(F.col("reason").isNotNull() | F.col("_near").isNull())
            .select("poll_file", "bike_id", "last_reported", "lat", "lon",
                    F.coalesce("reason", F.lit("far")).alias("reason")))


def out_of_order_reports(vehicle_reports: DataFrame) -> DataFrame:
    """Entries older than a report the same id already showed in an earlier poll.

    The running maximum is taken over one row per (id, poll), so an id shared
    by many devices still orders only its polls, not all of its entries, and
    the polls are ordered per (id, day) with a per-day summary carried over.
    """
    rows = vehicle_reports.where(F.col("bike_id").isNotNull()
                                 & F.col("last_reported").isNotNull())
    per_poll = rows.groupBy("bike_id", "fetched_at").agg(F.max("last_reported").alias("_poll_max"))
    prior = running_max_before(per_poll, "bike_id", day_chunk("fetched_at"), [F.col("fetched_at")],
                               F.col("_poll_max"), "prior_max").drop("_poll_max")
    return (rows.join(prior, on=["bike_id", "fetched_at"], how="inner")
            .where(F.col("last_reported") < F.col("prior_max"))
            .select("poll_file", "bike_id", "last_reported", "prior_max",
                    (F.col("prior_max") - F.col("last_reported")).alias("behind_seconds")))


def report_staleness_hourly(vehicle_reports: DataFrame, stale_s: int = STALE_AGE_S) -> DataFrame:
    """Per system and UTC hour: rows, stale rows, oldest and mean report age."""
    age = F.unix_seconds("fetched_at") - F.col("last_reported")
    return (vehicle_reports
            .groupBy("system_id", utc_hour_instant("fetched_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(age > F.lit(stale_s)).alias("stale_rows"),
                 F.max(age).alias("max_age_s"),
                 F.avg(age).alias("mean_age_s")))


def trip_key_duplicates(enriched: DataFrame) -> DataFrame:
    """Ride keys (vehicle_id, departed_at) that occur in more than one priced row."""
    return (enriched.where(F.col("vehicle_id").isNotNull() & F.col("departed_at").isNotNull())
            .groupBy("vehicle_id", "departed_at").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def implausible_fast_trips(enriched: DataFrame, max_kmh: float = FAST_TRIP_KMH) -> DataFrame:
    """Priced rides faster than ``max_kmh``."""
    return enriched.where(F.col("speed_kmh") > F.lit(max_kmh))


def _nested_freshness(polls: DataFrame, feed: str, array_field: str) -> DataFrame:
    # The array's size is taken first, so that no array is shuffled.
    polls = polls.select("system_id", "poll_file", "fetched_at",
                         F.coalesce(F.size(f"data.{array_field}"), F.lit(0)).alias("_size"))
    documents = polls.dropDuplicates(["poll_file"])
    newest = polls.groupBy("system_id").agg(F.max("fetched_at").alias("last_fetched_at"))
    counts = (documents.groupBy("system_id")
              .agg(F.count(F.lit(1)).alias("documents"),
                   F.sum("_size").cast("bigint").alias("entries")))
    return (newest.join(counts, on="system_id", how="inner")
            .select("system_id", F.lit(feed).alias("feed"), "last_fetched_at",
                    "documents", "entries"))


def feed_freshness(vehicle_reports: DataFrame, station_status_polls: DataFrame,
                   station_info_polls: DataFrame) -> DataFrame:
    """Per system and feed: newest fetch, documents and entries."""
    bikes = (vehicle_reports.groupBy("system_id")
             .agg(F.max("fetched_at").alias("last_fetched_at"),
                  F.count_distinct("poll_file").alias("documents"),
                  F.count(F.lit(1)).alias("entries"))
             .select("system_id", F.lit("free_bike_status").alias("feed"), "last_fetched_at",
                     "documents", "entries"))
    return (bikes
            .unionByName(_nested_freshness(station_status_polls, "station_status", "stations"))
            .unionByName(_nested_freshness(station_info_polls, "station_information",
                                           "stations")))


def fleet_size_hourly(vehicle_reports: DataFrame) -> DataFrame:
    """Per system and UTC hour: distinct vehicles seen, rentable at least once, disabled at least once."""
    rentable = F.coalesce(~F.col("is_disabled") & ~F.col("is_reserved"), F.lit(False))
    disabled = F.coalesce(F.col("is_disabled"), F.lit(False))
    per_vehicle = (vehicle_reports
                   .groupBy("system_id", utc_hour_instant("fetched_at").alias("hour"), "bike_id")
                   .agg(F.max(rentable).alias("_rentable"), F.max(disabled).alias("_disabled")))
    known = F.col("bike_id").isNotNull()
    return (per_vehicle.groupBy("system_id", "hour")
            .agg(F.count("bike_id").alias("vehicles_seen"),
                 F.count_if(known & F.col("_rentable")).alias("available_vehicles"),
                 F.count_if(known & F.col("_disabled")).alias("disabled_vehicles")))


def hub_count_reconciliation(vehicle_reports: DataFrame, station_status_polls: DataFrame,
                             stations: DataFrame, radius_m: float = SNAP_RADIUS_M) -> DataFrame:
    """Per hub and UTC hour: vehicles the hub claims against those located at it in the same poll.

    Only polls present in both feeds and hubs of the current catalogue are compared.
    """
    poll = ["system_id", "fetched_at"]
    free = vehicle_reports.where(F.col("bike_id").isNotNull() & ~F.col("is_disabled") & ~F.col("is_reserved"))
    located = (snap_points(free.select(*poll, "bike_id", "lat", "lon"), hub_cells(stations, radius_m),
                           "lat", "lon", "station_id", radius_m)
               .where(F.col("station_id").isNotNull())
               .groupBy(*poll, "station_id").agg(F.count_distinct("bike_id").alias("located")))
    claimed = (station_status_polls
               .select(*poll, "poll_file", F.transform("data.stations", lambda s: F.struct(
                   s["station_id"].alias("station_id"), s["num_bikes_available"].alias("reported"))).alias("hubs"))
               .dropDuplicates(["poll_file"])
               .select(*poll, F.inline("hubs")).where(F.col("reported").isNotNull())
               .join(stations.select("station_id"), "station_id", "left_semi")
               .join(vehicle_reports.select(*poll).distinct(), poll, "left_semi")
               .join(located, [*poll, "station_id"], "left")
               .withColumn("located", F.coalesce("located", F.lit(0))))
    return (claimed.groupBy("station_id", utc_hour_instant("fetched_at").alias("hour"))
            .agg(F.count("*").alias("comparisons"), F.avg("reported").alias("avg_reported"),
                 F.avg("located").alias("avg_located"),
                 F.max(F.abs(F.col("reported") - F.col("located"))).alias("max_gap")))
