"""Intermediate tables in the folder that all executors share, and link components."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.warehouse import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared folder, so a lost executor repeats no earlier work."""
    folder = shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: its size is then known to the join planner."""
    path = f"{shared_dir(df.sparkSession)}/{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_digests(rows: DataFrame, keys: Sequence[str], order: str, text: str, separator: str) -> DataFrame:
    """Integer ``keys`` and ``sha256``: the digest of each key's texts, joined in ``order``. Null texts are skipped.

    The texts are sorted on disk and read one after the other, however many a key has.
    """
    def run(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for new, group in groupby(zip(*(batch[c].to_pylist() for c in keys), batch[text].to_pylist()), lambda row: row[:-1]):
                said = separator.join(row[-1] for row in group).encode()
                if new == key:
                    state.update(separator.encode() + said)
                else:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = new, hashlib.sha256(said)
            yield made(done)
        if key is not None:
            yield made([(*key, state.hexdigest())])

    def made(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * (len(keys) + 1)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * len(keys), pa.string()])], names=[*keys, "sha256"])

    rows = rows.where(f"{text} is not null").select(*keys, order, text).repartition(*keys).sortWithinPartitions(*keys, order)
    return rows.mapInArrow(run, ", ".join([*(f"{k} long" for k in keys), "sha256 string"]))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Rounds of large-star and small-star steps: every node's larger neighbours, then
    its smaller ones, are tied to the smallest node it knows. Each step is an
    aggregation and a join over at most as many rows as there were links.
    """
    edges = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))
        edges = settled(small.where("a <> b").distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the first one it can reach over the links (a, b)."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = np.minimum(new, new[new])
        if (new == low).all():
            return low
        low = new
