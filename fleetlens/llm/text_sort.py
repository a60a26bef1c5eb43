"""Exact copies of whole texts, found by sorting the texts themselves.

Spark samples splitters, deals the normalised bytes to ranges and sorts each range on
disk, which puts equal texts side by side. Neighbours are then compared in full. The id is
part of the order, so a text that very many rows share is spread over several ranges; what
these hold of it is added up afterwards, from one row for each end of a range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.shared import written

#: Bytes of a text that splitters hold. A digest of the text follows them, since many texts begin alike.
HEAD = 32


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and null as empty: texts that agree in this are copies."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class _Runs:
    """Rows of equal texts in one sorted range: each with its run's first id and size.

    The runs at both ends can go on in other ranges. They get a number and, on their first row, the text.
    """

    def __init__(self, part: int):
        self.edge = 2 * part
        self.text: pa.Scalar | None = None
        self.held: list[pa.RecordBatch] = []

    def _made(self, rows: pa.RecordBatch, first: np.ndarray, sizes: np.ndarray, at_end: bool = False) -> pa.RecordBatch:
        leads = np.zeros(len(rows), bool)
        leads[first] = True
        texts = pa.array([self.text.as_py()] + [None] * (len(rows) - 1) if at_end else [None] * len(rows), pa.binary())
        return pa.RecordBatch.from_arrays(
            [rows["row"], rows["id"].take(pa.array(np.repeat(first, sizes))), pa.array(np.repeat(sizes, sizes), pa.int64()), pa.array(leads),
             pa.array([self.edge if at_end else None] * len(rows), pa.int64()), texts],
            names=["row", "keep_id", "group_size", "kept", "edge", "edge_text"])

    def _closed(self, at_end: bool) -> Iterator[pa.RecordBatch]:
        """The run held back, whose end is now known."""
        if self.held:
            rows = pa.Table.from_batches(self.held).combine_chunks().to_batches()[0]
            yield self._made(rows, np.zeros(1, np.int64), np.array([len(rows)]), at_end)
            self.edge |= 1
            self.held = []

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            texts, rows = batch["text"], batch.select(["row", "id"])
            starts = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
            starts = np.concatenate([[0], starts])
            if self.held and texts[0].equals(self.text):
                self.held.append(rows.slice(0, starts[1] if len(starts) > 1 else len(rows)))
                starts = starts[1:]
                if not len(starts):
                    continue
            yield from self._closed(at_end=not self.edge & 1)
            if len(starts) > 1 and not self.edge & 1:  # the first run of the range
                self.text, self.held = texts[0], [rows.slice(0, starts[1])]
                yield from self._closed(at_end=True)
                starts = starts[1:]
            if len(starts) > 1:
                yield self._made(rows.slice(starts[0], starts[-1] - starts[0]), starts[:-1] - starts[0], np.diff(starts))
            # The text is copied, so that it doesn't keep its batch in memory.
            self.text, self.held = pa.scalar(texts[int(starts[-1])].as_py(), texts.type), [rows.slice(starts[-1])]
        yield from self._closed(at_end=True)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", columns: Sequence[str] | None = None,
                 keep: str = "smallest") -> DataFrame:
    """``columns`` of every row (default: all), with ``keep_id``, ``group_size`` and ``kept``.

    Rows whose texts agree after ``normalised`` are one group, rows without a text
    included. One row of each group is kept: the one with the smallest or largest id, as
    ``keep`` says, and only one where ids repeat. Rows without an id are kept only if no row of
    their group has one. The added columns replace any of the same name.
    """
    columns = [c for c in (docs.columns if columns is None else columns) if c not in ("keep_id", "group_size", "kept")]
    text, order = normalised(F.col(text_column)), F.desc_nulls_last if keep == "largest" else F.asc_nulls_last
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(id_column).alias("id"), text.cast("binary").alias("text"))
    rows = rows.select("*", F.substring("text", 1, HEAD).alias("head"), F.md5("text").alias("digest"))
    rows = rows.repartitionByRange("head", "digest", order("id")).sortWithinPartitions("head", "digest", "text", order("id"))
    schema = rows.select("row", F.col("id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(True).alias("kept"),
                         F.lit(None).cast("long").alias("edge"), F.lit(None).cast("binary").alias("edge_text")).schema

    def runs(batches):
        return _Runs(TaskContext.get().partitionId())(batches)

    found = written(rows.select("row", "id", "text").mapInArrow(runs, schema))
    # At most two rows for each range, one where a text fills several.
    ends = found.where("edge_text is not null").groupBy("edge_text").agg(
        F.collect_list("edge").alias("edges"), F.min("edge").alias("first"), F.min_by(F.struct("keep_id"), "edge")["keep_id"].alias("id"),
        F.sum("group_size").alias("size"))
    ends = ends.select(F.explode("edges").alias("edge"), "first", "id", "size")
    at_end = F.col("first").isNotNull()
    return found.join(F.broadcast(ends), "edge", "left").select(
        *(F.col("row")[c].alias(c) for c in columns), F.when(at_end, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"), (F.col("kept") & (~at_end | (F.col("edge") == F.col("first")))).alias("kept"))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """One row for each different text of ``docs``, as ``exact_copies`` chooses it."""
    return exact_copies(docs, id_column, text_column, keep=keep).where("kept").select(*docs.columns)
