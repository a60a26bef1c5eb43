"""Silent vehicles and phantom hub counts against plain searches, on polls made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlens.streaming.phantoms import PhantomVehicles, both_feeds
from fleetlens.streaming.silence import SilentVehicles
from tests.helpers import assert_same_rows

T0 = 1_792_900_000
DAY = 86_400
REPORTS = ("system_id string, fetched_at timestamp, bike_id string, last_reported bigint, lat double, lon double, "
           "is_disabled boolean, is_reserved boolean")
DOCUMENTS = "system_id string, poll_file string, fetched_at timestamp, data struct<stations: array<struct<station_id: string, num_bikes_available: bigint>>>"
HUBS = [("h1", 50.0, 20.0), ("h2", 50.01, 20.0)]


def at(epoch):
    return dt.datetime.fromtimestamp(epoch, dt.timezone.utc)


def landed(spark, folder, rows, schema):
    """The rows as a file that each job of a batch reads anew, as a stream's batch is."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder))
    return spark.read.schema(schema).parquet(str(folder))


def silent_spells(rows):
    """Poll by poll, as the rule reads."""
    spells = {}
    for system in {r[0] for r in rows}:
        newest, polls = {}, sorted({r[1] for r in rows if r[0] == system})
        for poll in polls:
            for _, fetched, bike, reported in rows_of(rows, system, poll):
                if bike is None or reported is None or fetched - reported > DAY or newest.get(bike, -1) >= reported:
                    continue
                old = (system, bike, newest.get(bike))
                if old in spells and spells[old][1] is None and poll - old[2] <= DAY:
                    spells[old][1] = poll
                newest[bike] = reported
            for bike, reported in newest.items():
                if 300 < poll - reported <= DAY:
                    spells.setdefault((system, bike, reported), [poll, None])
    return [(s, b, at(r), at(n), back and at(back)) for (s, b, r), (n, back) in spells.items()]


def rows_of(rows, system, poll):
    """A poll's rows, newest report last, so that only the greatest leaves a spell."""
    found = [r for r in rows if r[:2] == (system, poll)]
    best = {}
    for r in found:
        if r[2] is not None and r[3] is not None and r[1] - r[3] <= DAY and r[3] > best.get(r[2], (0, 0, "", -1))[3]:
            best[r[2]] = r
    return best.values()


@pytest.mark.parametrize("seed", range(2))
def test_silent_vehicles_equal_a_search_poll_by_poll(spark, tmp_path, seed):
    pick = random.Random(seed)
    rows, now = [], T0
    for _ in range(60):
        now += pick.choice([60, 60, 60, 240, 300, 301, 4000, 50_000])
        for system in pick.choice([("a",), ("a", "b")]):
            for bike in ("v1", "v2", "v2", "v3", None):
                if pick.random() < 0.5:
                    age = pick.choice([0, 5, 299, 300, 301, 3000, DAY, DAY + 1])
                    rows.append((system, now, bike, pick.choice([now - age, now - age, now - age, None])))
    rows.append(("a", now + 3 * DAY, None, None))
    silent = SilentVehicles(str(tmp_path / "silent"))
    assert silent.read(spark).count() == 0
    cuts = [0, *sorted(pick.sample(sorted({r[1] for r in rows}), 2)), now + 4 * DAY]
    for batch, (start, end) in enumerate(zip(cuts, cuts[1:])):
        part = landed(spark, tmp_path / f"reports-{batch}", [(s, at(f), b, r, None, None, False, False) for s, f, b, r in rows if start <= f < end], REPORTS)
        silent(part, batch)
        if batch == 1:
            silent(part, batch)  # a batch that was cut off runs again
    assert_same_rows(silent.read(spark).collect(), silent_spells(rows))
    assert silent.tables.latest(spark)[1]["newest"].where("system_id = 'a' and vehicle_id is not null").count() == 0


def phantom_runs(vehicles, documents):
    """Hub by hub, over the polls that both feeds hold."""
    spots, spells = {hub: (lat, lon) for hub, lat, lon in HUBS}, []
    for hub, spot in spots.items():
        run = None
        for poll in sorted({v[1] for v in vehicles} & {d[2] for d in documents}):
            counts = [n for d in documents if d[2] == poll for h, n in (d[3][0] or []) if h == hub and n is not None]
            if not counts:
                continue
            located = any(v[1] == poll and v[2] and v[4:6] == spot and v[6:] == (False, False) for v in vehicles)
            if max(counts) > 0 and not located:
                run = run or [hub, poll, None, 0]
                run[3] += 1
            elif run:
                spells.append((*run[:2], poll, run[3]))
                run = None
        if run:
            spells.append(tuple(run))
    return spells


@pytest.mark.parametrize("seed", range(2))
def test_phantom_spells_equal_a_search_hub_by_hub(spark, tmp_path, seed):
    pick = random.Random(seed)
    vehicles, documents = [], []
    for poll in (at(T0 + 60 * k) for k in range(40)):
        if pick.random() < 0.9:
            vehicles.append(("a", poll, None, None, 50.0, 20.0, False, False))
            vehicles += [("a", poll, bike, None, *pick.choice([HUBS[0][1:], HUBS[1][1:], (51.0, 20.0), (None, None)]),
                          pick.random() < 0.3, pick.choice([False, False, True, None])) for bike in ("v1", "v2")]
        if pick.random() < 0.9:
            hubs = [(hub, pick.choice([0, 1, 2, 3, None])) for hub in ("h1", "h2", "h2", "unknown", None)]
            documents.append(("a", f"{poll}", poll, (pick.choice([hubs, hubs, hubs, [], None]),)))
    phantoms = PhantomVehicles(str(tmp_path / "phantoms"), landed(spark, tmp_path / "hubs", HUBS, "station_id string, latitude double, longitude double"))
    assert phantoms.read(spark).count() == 0
    v, d = len(vehicles) // 3, len(documents) // 3
    # Either feed runs ahead in turn, polls are cut in two, and old documents come again.
    steps = [(vehicles[:v], []), (vehicles[v:v + 5], documents[:2 * d]), (vehicles[v + 5:2 * v], documents[:5]), (vehicles[2 * v:], documents[2 * d:])]
    for batch, (some, others) in enumerate(steps):
        part = both_feeds(landed(spark, tmp_path / f"v-{batch}", some, REPORTS), landed(spark, tmp_path / f"d-{batch}", others, DOCUMENTS))
        phantoms(part, batch)
        if batch == 1:
            phantoms(part, batch)
    assert_same_rows(phantoms.read(spark).collect(), phantom_runs(vehicles, documents))
    waiting = phantoms.tables.latest(spark)[1]["waiting"]
    assert waiting.where("fetched_at < timestamp_seconds(%d)" % (T0 + 60 * 30)).count() == 0
