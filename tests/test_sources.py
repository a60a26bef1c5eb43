"""Landed sources: JSON documents, poll unions, the built-table store and the archive."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from fleetlens.sources.landed import union_polls
from fleetlens.sources.warehouse import TableNotBuiltError, Warehouse

FILES = "path string, feed string, fetched_at timestamp, body string"
T = dt.datetime(2026, 10, 24, 12, tzinfo=dt.timezone.utc)


def doc(bikes) -> str:
    return json.dumps({"last_updated": 1, "ttl": 60, "version": "2.3", "data": {"bikes": bikes}})


def test_union_polls_fills_missing_fields(spark):
    old = spark.createDataFrame([("f1", 1)], "poll_file string, ttl bigint")
    new = spark.createDataFrame([("f2", "2.3")], "poll_file string, version string")
    got = sorted(union_polls(old, new).collect(), key=lambda r: r.poll_file)
    assert [tuple(r) for r in got] == [("f1", 1, None), ("f2", None, "2.3")]


def test_warehouse_replaces_tables_and_names_missing_ones(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "x int, dt string")
    store.write(first, "silver", "t", ["dt"])
    again = store.write(first.limit(1), "silver", "t", ["dt"])
    assert again.count() == 1 and again.columns == ["x", "dt"]
    with pytest.raises(TableNotBuiltError, match="'absent'"):
        store.read("gold", "absent")
