"""Where built tables live: write, read back and describe them.

Built tables are Parquet directories under ``<root>/<layer>/<name>``. Every
write replaces the table's earlier output. Reading a table that has not been
built raises :class:`TableNotBuiltError` naming it, never an empty result.

The default root lies under the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for durable intermediate data, so that written tables
survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


MOST_OPEN_FILES = 8
"""Partitions that one task writes to at a time; each holds a buffer."""
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class TableNotBuiltError(FileNotFoundError):
    """Raised when a built table is read before it was written."""

    def __init__(self, name: str, path: str):
        super().__init__(f"table {name!r} has not been built yet (no data at {path})")
        self.name = name
        self.path = path


def shared_dir(spark: SparkSession) -> str:
    """The session's shared durable folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode (one machine, as in
    tests), a fresh folder is created and set on the session. On a cluster an
    unset folder is an error: a machine-local folder would not be visible to
    every executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all "
                "executors before building tables")
        value = tempfile.mkdtemp(prefix="fleetlens-")
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared folder, so a lost executor repeats no earlier work."""
    folder = shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and of a size that the join planner knows."""
    path = f"{shared_dir(df.sparkSession)}/{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within this, tasks write to several partitions at a time, so rows needn't be sorted or shuffled by partition first.

    Feeds land in about the order of time, so a task meets few days. Where it meets more than ``MOST_OPEN_FILES``, Spark sorts the rest.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def default_root(spark: SparkSession, input_root: str) -> str:
    """A stable build folder for one input root, under the shared folder."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", input_root.strip("/"))[-40:]
    digest = hashlib.sha1(input_root.encode()).hexdigest()[:8]
    return f"{shared_dir(spark)}/fleetlens/{slug}_{digest}"


class Warehouse:
    """Built tables under ``root``, by layer and name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}
        self.measured: dict[str, dict[str, int]] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: list[str] | None = None, measures: Sequence[Column] = ()) -> DataFrame:
        """Replace the table with ``df`` and return the written table read back.

        ``measures`` are aggregates over the written rows, taken in one pass and kept in ``measured[name]``.
        """
        path = self.path(layer, name)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with partitions_side_by_side(self.spark):
            writer.parquet(path)
        self._schemas[f"{layer}/{name}"] = df.schema
        written = self.read(layer, name, schema=df.schema)
        if measures:
            self.measured[name] = written.agg(*measures).first().asDict()
        return written

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Open a built table; raise :class:`TableNotBuiltError` if it is missing."""
        path = self.path(layer, name)
        schema = schema or self._schemas.get(f"{layer}/{name}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        try:
            df = reader.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                raise TableNotBuiltError(name, path) from exc
            raise
        if schema is not None:
            df = df.select(*[f.name for f in schema.fields])
        return df
