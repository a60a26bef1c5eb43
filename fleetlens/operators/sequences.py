"""Sequence windows (previous row, running sums and maxima) cut into chunks.

A window partitioned by a key puts all of the key's rows in one task; when one
key can hold a large share of the data (an id shared by many devices), that
task is the job. These helpers order rows per (key, chunk) instead - the chunk
being a coarse, order-preserving bucket such as the day - and carry what a
chunk needs from its predecessors through a summary of one row per (key,
chunk), which is the only thing ordered per key.

``key`` must be a non-null column name (wrap nullable ids first, for instance
with :func:`fleetlens.operators.tracks.vehicle_key`); ``chunk`` must not
decrease along ``order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST_CHUNK = 2**62
"""Chunk number for rows whose ordering time is unknown (they sort last)."""


def day_chunk(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp or NTZ value; unknown times sort last."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint"),
                      F.lit(LAST_CHUNK).cast("bigint"))


def with_previous(df: DataFrame, key: str, chunk: Column, order: Sequence[Column],
                  values: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Add ``<prefix><value>`` from the previous row per key, and ``_has_previous``."""
    rows = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    rows = rows.withColumn("_pos", F.row_number().over(in_chunk))
    for v in values:
        rows = rows.withColumn(f"_lag_{v}", F.lag(v).over(in_chunk))
    last = rows.groupBy(key, "_chunk").agg(
        F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), F.col("_pos")).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_chunk")
    carried = last.withColumn("_carry", F.lag("_last").over(per_key)).select(key, "_chunk", "_carry")
    out = rows.join(carried, [key, "_chunk"], "inner")
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(F.col("_pos") == 1, F.col(f"_carry.{v}"))
                             .otherwise(F.col(f"_lag_{v}")))
    return (out.withColumn("_has_previous", (F.col("_pos") > 1) | F.col("_carry").isNotNull())
            .drop("_chunk", "_pos", "_carry", *[f"_lag_{v}" for v in values]))


def running_sum_before(df: DataFrame, key: str, chunk: Column, order: Sequence[Column],
                       value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows strictly before each row."""
    rows = df.withColumn("_chunk", chunk).withColumn("_v", value)
    before = (Window.partitionBy(key, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_local", F.coalesce(F.sum("_v").over(before), F.lit(0)))
    totals = rows.groupBy(key, "_chunk").agg(F.coalesce(F.sum("_v"), F.lit(0)).alias("_total"))
    earlier = (Window.partitionBy(key).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
               .select(key, "_chunk", "_offset"))
    return (rows.join(offsets, [key, "_chunk"], "inner")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_chunk", "_v", "_local", "_offset"))


def running_max_before(df: DataFrame, key: str, chunk: Column, order: Sequence[Column],
                       value: Column, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the key's rows strictly before each row."""
    rows = df.withColumn("_chunk", chunk).withColumn("_v", value)
    before = (Window.partitionBy(key, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_local", F.max("_v").over(before))
    maxima = rows.groupBy(key, "_chunk").agg(F.max("_v").alias("_chunk_max"))
    earlier = (Window.partitionBy(key).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (maxima.withColumn("_carry", F.max("_chunk_max").over(earlier))
               .select(key, "_chunk", "_carry"))
    return (rows.join(carried, [key, "_chunk"], "inner")
            .withColumn(out, F.greatest(F.col("_carry"), F.col("_local")))
            .drop("_chunk", "_v", "_local", "_carry"))
