"""Gaps and islands over vehicle tracks, split so that no vehicle is one task.

A vehicle's polls are ordered by (measured_at, lat, lon, is_disabled,
is_reserved), nulls last. A row *opens* an island when it is the vehicle's
first row, when the previous row has no latitude, or when it lies within the
jitter distance of the previous row. Islands are numbered by a running sum of
openings.

Done naively this is one window partitioned by vehicle, which puts every row
of a vehicle in one task. One id can be shared by many devices (a placeholder
id can hold a large share of all rows), so the track is cut into time chunks:

1. a window per (vehicle, chunk) gives each row its in-chunk predecessor;
2. a small per-chunk summary (first row, last row, openings inside the chunk)
   is ordered per vehicle to find each chunk's predecessor row and the number
   of islands opened before the chunk;
3. that summary is joined back, so each row's island number is the islands
   opened before its chunk plus those opened in the chunk up to the row.

Only the summary (one row per vehicle and chunk) is ordered per vehicle. Where many
devices share an id, its chunks are cut further by the number of their rows.

Where only the islands are needed, not their rows, ``moving_islands`` puts the rows of
a chunk together before anything is shuffled again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions.clock import wallclock_seconds
from fleetlens.functions.geo import haversine_m

ORDER_COLUMNS = ("measured_at", "lat", "lon", "is_disabled", "is_reserved")
"""Total order of a vehicle's observations (ascending, nulls last)."""

_LAST_CHUNK = 2**62

MOST_ROWS = 200_000
"""Rows of a vehicle that a chunk may hold before it is cut further."""


def order_key(columns=ORDER_COLUMNS) -> Column:
    """A struct that sorts like ``columns`` ascending with nulls last."""
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull().alias(f"{c}_missing"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def _ordering(columns=ORDER_COLUMNS) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def track_chunk(measured_at: str = "measured_at", chunk_seconds: int = 3600) -> Column:
    """Chunk number of a wall-clock time; null times go to a last chunk."""
    secs = wallclock_seconds(measured_at)
    return F.coalesce(F.floor(secs / F.lit(chunk_seconds)).cast("bigint"),
                      F.lit(_LAST_CHUNK).cast("bigint"))


def _opens(prev_lat: Column, prev_lon: Column, lat: Column, lon: Column,
           jitter_m: float) -> Column:
    return (F.when(prev_lat.isNull(), F.lit(1))
            .when(haversine_m(prev_lat, prev_lon, lat, lon) <= F.lit(float(jitter_m)), F.lit(1))
            .otherwise(F.lit(0)))


def vehicle_key(vehicle_id: Column) -> Column:
    """An injective, never-null string key: 'V' + id, or 'N' for a null id.

    A null id is one vehicle, and a plain string key keeps hashing, sorting
    and joins cheap (no null-safe join rewrite, no struct comparison).
    """
    return F.when(vehicle_id.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), vehicle_id))


def vehicle_from_key(key: Column) -> Column:
    """Inverse of :func:`vehicle_key`."""
    return F.when(key == F.lit("N"), F.lit(None).cast("string")).otherwise(F.substring(key, 2, 1 << 30))


def _cut_large_chunks(rows: DataFrame, chunk_seconds: int, most_rows: int) -> DataFrame:
    """``rows`` with ``_chunk`` cut further for vehicles that have more than ``most_rows`` in a chunk.

    Chunks are numbered by the second they begin with, so finer ones fall between the others. There is at most one
    large chunk for every ``most_rows`` rows, few enough to be sent to every task. Rows without a time are in
    order of latitude, and are cut by it.
    """
    large = (rows.groupBy("_vk", "_chunk").count().where(F.col("count") > most_rows)
             .select("_vk", "_chunk", F.greatest(F.lit(1), F.floor(F.lit(chunk_seconds * most_rows) / F.col("count"))).alias("_span")))
    start = F.col("_chunk") * chunk_seconds
    inside = F.floor((wallclock_seconds("measured_at") - start) / F.col("_span")) * F.col("_span")
    by_latitude = F.lit(_LAST_CHUNK) + F.coalesce(F.floor((F.col("lat") + 90) * 10_000), F.lit(10_000_000))
    return (rows.join(F.broadcast(large), ["_vk", "_chunk"], "left")
            .withColumn("_chunk", F.when(F.col("_chunk") < _LAST_CHUNK, start + F.coalesce(inside, F.lit(0)))
                        .otherwise(F.when(F.col("_span").isNull(), F.lit(_LAST_CHUNK)).otherwise(by_latitude)).cast("bigint"))
            .drop("_span"))


def _along_chunk() -> WindowSpec:
    return Window.partitionBy("_vk", "_chunk").orderBy(*_ordering())


def _ordered_in_chunks(rows: DataFrame, jitter_m: float) -> DataFrame:
    """Order the rows of each chunk and compare each with the rows beside it, in one pass.

    Adds ``_pos`` (place in the chunk), ``_repeat`` (equal to the row before), ``_inner_open`` (whether the row opens an
    island; null in a chunk's first row, which depends on the chunk before) and ``_next_open`` (the same of the next row;
    null in a chunk's last row).
    """
    in_chunk = _along_chunk()
    # Plain columns are taken from the rows beside, as a struct of them would be shuffled and sorted along with every row.
    beside = {f"_{side}_{c}": at(c).over(in_chunk) for side, at in (("before", F.lag), ("after", F.lead)) for c in ORDER_COLUMNS}

    def same(side: str) -> Column:
        return reduce(and_, [F.col(f"_{side}_{c}").eqNullSafe(F.col(c)) for c in ORDER_COLUMNS])

    here = (F.col("lat"), F.col("lon"))
    before, after = ((F.col(f"_{side}_lat"), F.col(f"_{side}_lon")) for side in ("before", "after"))
    first, last = F.col("_pos") == 1, F.col("_last")
    return (rows
            .withColumns({"_pos": F.row_number().over(in_chunk), "_last": F.lead("_chunk").over(in_chunk).isNull(), **beside})
            .withColumns({
                "_repeat": ~first & same("before"),
                "_inner_open": F.when(~first, F.when(same("before"), F.lit(0)).otherwise(_opens(*before, *here, jitter_m))),
                "_next_open": F.when(~last, F.when(same("after"), F.lit(0)).otherwise(_opens(*here, *after, jitter_m)))})
            .drop("_last", *beside))


def _with_runs(rows: DataFrame) -> DataFrame:
    """Add ``_inner_run``, from 0: the number of the run, the part of an island that lies in the chunk."""
    so_far = _along_chunk().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_inner_run", F.sum(F.coalesce(F.col("_inner_open"), F.lit(0))).over(so_far))


def number_islands(obs: DataFrame, jitter_m: float = 15.0,
                   chunk_seconds: int = 3600, most_rows: int = MOST_ROWS) -> DataFrame:
    """Add ``island`` (bigint, per vehicle) to distinct observations.

    ``obs`` needs vehicle_id, measured_at, lat, lon, is_disabled, is_reserved
    and must hold each distinct observation once. A null vehicle_id is one
    vehicle. The result keeps every input row and adds ``_vk`` (the vehicle
    key), ``_chunk`` and ``_pos`` (the row's place in the vehicle's order is
    ``(_chunk, _pos)``) and ``island``.
    """
    # The vehicle travels only as its key, so the per-row branch and the
    # per-chunk summary below read identical columns and share one shuffle.
    rows = (obs
            .withColumn("_vk", vehicle_key(F.col("vehicle_id")))
            .withColumn("_chunk", track_chunk("measured_at", chunk_seconds))
            .drop("vehicle_id"))
    rows = _cut_large_chunks(rows, chunk_seconds, most_rows)
    rows = _with_runs(_ordered_in_chunks(rows, jitter_m)).drop("_next_open")

    point = F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    summary = rows.groupBy("_vk", "_chunk").agg(
        F.max(F.when(F.col("_pos") == 1, point)).alias("_first"),
        F.max_by(point, F.col("_pos")).alias("_last"),
        F.coalesce(F.sum("_inner_open"), F.lit(0)).cast("bigint").alias("_inner_opens"),
    )
    per_vehicle = Window.partitionBy("_vk").orderBy("_chunk")
    before = per_vehicle.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary
               .withColumn("_prev_last", F.lag("_last").over(per_vehicle))
               .withColumn("_first_open",
                           F.when(F.col("_prev_last").isNull(), F.lit(1))
                           .otherwise(_opens(F.col("_prev_last.lat"), F.col("_prev_last.lon"),
                                             F.col("_first.lat"), F.col("_first.lon"),
                                             jitter_m)))
               .withColumn("_chunk_opens", F.col("_first_open") + F.col("_inner_opens"))
               .withColumn("_offset",
                           F.coalesce(F.sum("_chunk_opens").over(before), F.lit(0)).cast("bigint"))
               .select("_vk", "_chunk", "_first_open", "_offset"))

    # Islands opened up to a row: those before its chunk, the chunk's first row
    # if it opens one, and the in-chunk openings up to the row (from the first
    # window pass), so no second pass over the rows is needed after the join.
    joined = rows.join(summary, on=["_vk", "_chunk"], how="inner")
    return (joined
            .withColumn("island", (F.col("_offset") + F.col("_first_open")
                                   + F.col("_inner_run")).cast("bigint"))
            .drop("_repeat", "_inner_open", "_inner_run", "_first_open", "_offset"))


def runs_in_chunks(obs: DataFrame, jitter_m: float = 15.0, chunk_seconds: int = 3600, most_rows: int = MOST_ROWS) -> DataFrame:
    """The observations in order within their chunks, for :func:`moving_islands` and :func:`island_starts`; shuffled once."""
    rows = obs.select(vehicle_key(F.col("vehicle_id")).alias("_vk"), track_chunk("measured_at", chunk_seconds).alias("_chunk"), *ORDER_COLUMNS)
    return _ordered_in_chunks(_cut_large_chunks(rows, chunk_seconds, most_rows), jitter_m)


def island_starts(runs: DataFrame) -> DataFrame:
    """Some observations that open an island: (_vk, _start), ``_start`` as by :func:`order_key`.

    They are a vehicle's very first one and, in every chunk, the first that opens an island by the row before it.
    """
    opening = (runs.where(F.col("_inner_open") == 1).groupBy("_vk", "_chunk")
               .agg(F.min_by(order_key(), F.col("_pos")).alias("_start")).select("_vk", "_start"))
    return opening.unionByName(runs.where(F.col("_pos") == 1).groupBy("_vk").agg(F.min(order_key()).alias("_start")))


def moving_islands(runs: DataFrame, used: Column, jitter_m: float = 15.0, min_points: int = 2) -> DataFrame:
    """The islands of :func:`number_islands` that have ``min_points`` rows (2 or more) with ``used``, as by :func:`collapse_islands`.

    ``runs`` comes from :func:`runs_in_chunks` with the same ``jitter_m``; repeated observations count once. Most
    islands are a single row of a parked vehicle and are left out before runs are numbered. An island inside a chunk is
    whole; only the first and the last of a chunk may go on in another one, and are put together per vehicle.
    """
    moving = runs.where(F.col("_inner_open").isNull() | F.col("_next_open").isNull() | (F.col("_inner_open") + F.col("_next_open") < 2))
    rows = _with_runs(moving).withColumn("_used", F.coalesce(used, F.lit(False)))
    ends = F.col("_next_open").isNull()

    def placed(c: str) -> Column:
        return F.when(F.col("_used") & F.col(c).isNotNull(), F.col("_pos"))

    parts = rows.groupBy("_vk", "_chunk", "_inner_run").agg(
        F.count(F.when(F.col("_used") & ~F.col("_repeat"), 1)).alias("_points"),
        F.min(F.when(F.col("_used"), F.col("measured_at"))).alias("departed_at"),
        F.max(F.when(F.col("_used"), F.col("measured_at"))).alias("arrived_at"),
        *[F.min_by(c, placed(c)).alias(f"start_{c}") for c in ("lat", "lon")],
        *[F.max_by(c, placed(c)).alias(f"end_{c}") for c in ("lat", "lon")],
        *[F.max(F.when(F.col("_pos") == 1, F.col(c))).alias(f"_first_{c}") for c in ("lat", "lon")],
        *[F.max(F.when(ends, F.col(c))).alias(f"_last_{c}") for c in ("lat", "lon")],
        F.max(ends).alias("_ends"))
    inside = (F.col("_inner_run") > 0) & ~F.col("_ends")
    place = F.struct("_chunk", "_inner_run")
    parts = parts.where(~inside | (F.col("_points") >= min_points)).withColumn("_whole", F.when(inside, place))
    along = Window.partitionBy("_vk", "_whole").orderBy("_chunk", "_inner_run")
    opens = F.when(F.col("_inner_run") > 0, F.lit(1)).otherwise(
        _opens(F.lag("_last_lat").over(along), F.lag("_last_lon").over(along), F.col("_first_lat"), F.col("_first_lon"), jitter_m))
    return (parts.withColumn("_opens", opens).withColumn("_island", F.sum("_opens").over(along))
            .groupBy("_vk", "_whole", "_island")
            .agg(F.sum("_points").alias("_points"), F.min("departed_at").alias("departed_at"), F.max("arrived_at").alias("arrived_at"),
                 *[F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in ("start_lat", "start_lon")],
                 *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in ("end_lat", "end_lon")])
            .where(F.col("_points") >= min_points)
            .select(vehicle_from_key(F.col("_vk")).alias("vehicle_id"), "start_lat", "start_lon",
                    "end_lat", "end_lon", "departed_at", "arrived_at"))


def island_path() -> Column:
    """Aggregate: the positions of an island's rows in the vehicle's order, those without one left out."""
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rows = F.sort_array(F.collect_list(F.when(placed, F.struct("_chunk", "_pos", "lat", "lon"))))
    return F.transform(rows, lambda r: F.struct(r["lat"].alias("lat"), r["lon"].alias("lon")))


def path_length_m(path: Column) -> Column:
    """Sum of the great-circle distances between successive points; 0.0 with fewer than two."""
    later = F.slice(path, F.lit(2), F.greatest(F.size(path) - 1, F.lit(0)))
    steps = F.zip_with(F.slice(path, F.lit(1), F.size(later)), later,
                       lambda a, b: haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]))
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)


def collapse_islands(islands: DataFrame, min_points: int = 2,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per island with at least ``min_points`` rows: first/last time and position.

    ``extra`` names further aggregates to keep.

    Each coordinate comes from the first (last) row of the island where that
    coordinate is not null, in the vehicle's order ``(_chunk, _pos)``.
    """
    place = F.struct("_chunk", "_pos")

    def first_non_null(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), place))

    def last_non_null(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), place))

    return (islands
            .groupBy("_vk", "island")
            .agg(F.count(F.lit(1)).alias("_points"),
                 F.min("measured_at").alias("departed_at"),
                 F.max("measured_at").alias("arrived_at"),
                 first_non_null("lat").alias("start_lat"),
                 first_non_null("lon").alias("start_lon"),
                 last_non_null("lat").alias("end_lat"),
                 last_non_null("lon").alias("end_lon"),
                 *[column.alias(name) for name, column in (extra or {}).items()])
            .where(F.col("_points") >= min_points)
            .select(vehicle_from_key(F.col("_vk")).alias("vehicle_id"), "start_lat", "start_lon",
                    "end_lat", "end_lon", "departed_at", "arrived_at", *(extra or {})))
