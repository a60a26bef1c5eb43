"""Telling apart the devices that report under one vehicle id.

A poll lists every device once, so the id's entries of one poll are different devices. The entries
of two successive polls are paired at the least total distance, and a chain of pairs is one device.

An id's polls are cut into chunks of some hours: each chunk is followed by itself, in parallel. The
devices in its last poll are then paired with those in the first poll of the next chunk; that takes one
pass over a few rows for each id and chunk. Ids that never have two entries in one poll, nearly all of
them, are one device and skip all of this.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import distances_m
from fleetlens.operators.assignment import least_total_pairs

CHUNK_SECONDS = 6 * 3600
"""Time span of an id's polls that one task follows."""
ID = ("system_id", "bike_id")
OBSERVED = ("last_reported", "lat", "lon", "is_disabled", "is_reserved")
_MOST_TRACKS = 1_000_000


def is_complete() -> Column:
    """Whether a report says when and where its device was."""
    return F.col("last_reported").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()


def ids_of_several_devices(reports: DataFrame) -> DataFrame:
    """(system_id, bike_id) of ids with different entries in one poll."""
    entry = ("last_reported", "lat", "lon")
    complete = reports.where(F.col("bike_id").isNotNull() & is_complete()).select(*ID, "fetched_at", *entry)
    # Nearly every id has one entry in a poll, so counting before the shuffle would only widen rows. Single numbers, unlike
    # structs of them, are compared without sorting the reports.
    polls = complete.repartition(*ID, "fetched_at").groupBy(*ID, "fetched_at").agg(
        *[F.min(c).alias(f"low_{c}") for c in entry], *[F.max(c).alias(f"high_{c}") for c in entry])
    return polls.where(reduce(or_, [F.col(f"low_{c}") != F.col(f"high_{c}") for c in entry])).select(*ID).distinct()


def followed(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each position of ``now`` (lat, lon), the one of ``before`` that its device left; -1 for a new device.

    Devices that stayed exactly where they were are paired first: by the triangle inequality some
    pairing of least total distance has these pairs.
    """
    found = np.full(len(now), -1)
    places: dict[tuple[float, float], list[int]] = {}
    for i, place in enumerate(map(tuple, before)):
        places.setdefault(place, []).append(i)
    for k, place in enumerate(map(tuple, now)):
        if places.get(place):
            found[k] = places[place].pop()
    left, right = np.setdiff1d(np.arange(len(before)), found), np.flatnonzero(found < 0)
    if len(left) and len(right):
        rows, columns = least_total_pairs(distances_m(*before[left].T, *now[right].T))
        found[right[columns]] = left[rows]
    return found


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """Add ``track``, a device's number within the chunk, and ``edge``: 1 in its first poll, 2 in its last, 3 in both."""
    entry = ["fetched_at", "last_reported", "lat", "lon"]
    rows = rows.sort_values(entry, ignore_index=True)
    new = (rows[entry] != rows[entry].shift()).any(axis=1).to_numpy()
    entries, of = rows[new], np.cumsum(new) - 1
    places, times = entries[["lat", "lon"]].to_numpy(), entries["fetched_at"].to_numpy()
    starts = np.flatnonzero(np.append(True, times[1:] != times[:-1]))
    track, tracks = np.zeros(len(entries), np.int64), 0
    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(entries)])):
        last = slice(starts[k - 1], a) if k else slice(0, 0)
        source = followed(places[last], places[a:b])
        fresh = source < 0
        track[a:b][~fresh] = track[last][source[~fresh]]
        track[a:b][fresh] = tracks + np.arange(fresh.sum())
        tracks += int(fresh.sum())
    edge = (times == times[0]) + 2 * (times == times[-1])
    return rows.assign(track=track[of], edge=edge[of])


def _stitch(rows: pd.DataFrame) -> pd.DataFrame:
    """(chunk, track, device) of the tracks that go on from an earlier chunk, for one id's tracks at the edges of its chunks."""
    found: list[tuple[int, int, int]] = []
    places, devices = np.zeros((0, 2)), np.zeros(0, np.int64)
    for chunk, own in rows.sort_values(["chunk", "track"]).groupby("chunk"):
        first, last = own[own["edge"] % 2 == 1], own[own["edge"] >= 2]
        source = followed(places, first[["lat", "lon"]].to_numpy())
        known = {t: int(devices[s]) for t, s in zip(first["track"], source) if s >= 0}
        found += [(chunk, t, d) for t, d in known.items()]
        places, devices = last[["lat", "lon"]].to_numpy(), np.array([known.get(t, chunk * _MOST_TRACKS + t) for t in last["track"]], np.int64)
    return pd.DataFrame(found, columns=["chunk", "track", "device"]).assign(system_id=rows["system_id"].iloc[0], bike_id=rows["bike_id"].iloc[0])


def tracks_of_shared_ids(reports: DataFrame, shared: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The complete reports of the ids in ``shared``, each with its track within a chunk of time."""
    rows = reports.join(shared, [*ID], "left_semi").where(is_complete())
    chunk = F.floor(F.unix_seconds("fetched_at") / chunk_seconds)
    rows = rows.select(*ID, "fetched_at", *OBSERVED, chunk.alias("chunk"))
    schema = rows.select("*", F.lit(0).cast("long").alias("track"), F.lit(0).cast("long").alias("edge")).schema
    return rows.groupBy(*ID, "chunk").applyInPandas(_follow, schema)


def reports_by_device(reports: DataFrame, shared: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every report with its ``device``, a number within its id; ``tracks`` is what ``tracks_of_shared_ids`` returned.

    Incomplete reports belong to the id's device if it has only one, else to none and are left out, as are those without an id.
    """
    edges = tracks.where("edge > 0").select(*ID, "chunk", "track", "edge", "last_reported", "lat", "lon").distinct()
    moved = edges.groupBy(*ID).applyInPandas(_stitch, "chunk long, track long, device long, system_id string, bike_id string")
    several = tracks.join(moved, [*ID, "chunk", "track"], "left").withColumn(
        "device", F.coalesce("device", F.col("chunk") * _MOST_TRACKS + F.col("track")))
    single = reports.where(F.col("bike_id").isNotNull()).join(shared, [*ID], "left_anti").withColumn("device", F.lit(0).cast("long"))
    columns = [*ID, "device", "fetched_at", *OBSERVED]
    return single.select(*columns).unionByName(several.select(*columns))
