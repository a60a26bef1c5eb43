"""Validity intervals (slowly changing dimension, type 2) from periodic snapshots.

Given the list of snapshots (ordered per scope) and each entity's version in
the snapshots that list it, consecutive snapshots with an unchanged version
collapse into one interval. An interval ends at the next snapshot of the
scope where the version differs or the entity is absent; it stays open (null
end) when no such snapshot exists.

The windows run over one row per entity and snapshot, and the snapshot
sequence over one row per snapshot, so their sizes are bounded by the number
of snapshots, not by the feed's entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_snapshots(snapshots: DataFrame, scope: Sequence[str], time_col: str,
                     id_col: str) -> DataFrame:
    """Add ``_seq`` (1, 2, ...) to distinct snapshots, per scope, by time then id."""
    order = Window.partitionBy(*scope).orderBy(F.col(time_col), F.col(id_col))
    return snapshots.withColumn("_seq", F.row_number().over(order))


def validity_intervals(versions: DataFrame, snapshots: DataFrame, scope: Sequence[str],
                       key: Sequence[str], version_cols: Sequence[str], time_col: str,
                       id_col: str) -> DataFrame:
    """Collapse per-snapshot versions into validity intervals.

    ``versions`` has scope, ``id_col`` (the snapshot), key and version
    columns; ``snapshots`` has one row per snapshot with scope, ``id_col`` and
    ``time_col``. Returns key, version columns, valid_from, valid_to.
    """
    seq = number_snapshots(snapshots.select(*scope, id_col, time_col).distinct(),
                           scope, time_col, id_col)
    rows = (versions.select(*scope, id_col, *key, *version_cols).distinct()
            .join(seq, on=[*scope, id_col], how="inner"))
    version = F.struct(*[F.col(c) for c in version_cols])
    per_entity = Window.partitionBy(*scope, *key).orderBy("_seq", *version_cols)
    changed = ((F.lag("_seq").over(per_entity).isNull())
               | (F.lag("_seq").over(per_entity) != F.col("_seq") - 1)
               | ~F.lag(version).over(per_entity).eqNullSafe(version))
    running = per_entity.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grouped = (rows
               .withColumn("_new", F.when(changed, F.lit(1)).otherwise(F.lit(0)))
               .withColumn("_run", F.sum("_new").over(running))
               .groupBy(*scope, *key, "_run", *version_cols)
               .agg(F.min(time_col).alias("valid_from"), F.max("_seq").alias("_last_seq")))
    ends = seq.select(*scope, F.col("_seq").alias("_end_seq"), F.col(time_col).alias("valid_to"))
    closed = grouped.join(
        ends,
        on=[*[grouped[c].eqNullSafe(ends[c]) for c in scope],
            grouped["_last_seq"] + 1 == ends["_end_seq"]],
        how="left")
    return closed.select(*[grouped[c] for c in key], *[grouped[c] for c in version_cols],
                         "valid_from", "valid_to")
