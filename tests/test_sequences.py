"""Chunked sequence windows equal their plain, one-key-per-task definitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.sequences import running_max_before, running_sum_before, with_previous


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}"
        out.append((key, i, rng.randrange(10_000), rng.choice([None, 0, 1, 2, 5])))
    return out


def expected(rows):
    by_key = {}
    for key, uid, t, v in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        by_key.setdefault(key, []).append((uid, t, v))
    prev, sums, maxes = {}, {}, {}
    for seq in by_key.values():
        total, best = 0, None
        for i, (uid, t, v) in enumerate(seq):
            prev[uid] = seq[i - 1][2] if i else "none"
            sums[uid] = total
            maxes[uid] = best
            total += v or 0
            if v is not None:
                best = v if best is None else max(best, v)
    return prev, sums, maxes


def test_chunked_windows(spark, rows):
    df = spark.createDataFrame(rows, "key string, uid int, t int, v int")
    chunk = (F.col("t") / 250).cast("bigint")  # forty chunks per key
    order = [F.col("t"), F.col("uid")]
    prev, sums, maxes = expected(rows)
    got_prev = {r.uid: (r.previous_v if r._has_previous else "none")
                for r in with_previous(df, "key", chunk, order, ["v"]).collect()}
    got_sum = {r.uid: r.s for r in running_sum_before(df, "key", chunk, order, F.col("v"), "s")
               .collect()}
    got_max = {r.uid: r.m for r in running_max_before(df, "key", chunk, order, F.col("v"), "m")
               .collect()}
    assert got_prev == prev and got_sum == sums and got_max == maxes
