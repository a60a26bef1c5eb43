"""Tables that a chain of micro-batches keeps: rows handed on to the next batch, and finished rows.

Handed-on tables have two places that batches take in turn: batch 7 reads what batch 6 wrote
and replaces what batch 5 wrote. Finished rows get a folder for each batch. A batch counts once
its number is written, after all else. So a batch that was cut off can run again, and readers
see the tables as the last whole batch left them. What is handed on is all that a batch reads,
so its cost doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows as long as nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class CarriedTables:
    """Finished rows and handed-on tables under ``root``; ``carried`` maps their names to schemas."""

    def __init__(self, root: str, finished: str, **carried: str):
        self.root = root.rstrip("/")
        self.finished_schema = finished
        self.carried = carried

    def before(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame:
        """Table ``name`` as the batch before ``batch_id`` left it."""
        if batch_id == 0:
            return spark.createDataFrame([], self.carried[name])
        return _stored(spark, f"{self.root}/{name}/{(batch_id - 1) % 2}", self.carried[name])

    def write(self, batch_id: int, finished: DataFrame, **carried: DataFrame) -> None:
        """Add the finished rows, replace the handed-on tables, then make the batch count."""
        finished.write.mode("overwrite").parquet(f"{self.root}/finished/_batch={batch_id}")
        for name, df in carried.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/{batch_id % 2}")
        done = finished.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch"))
        done.write.mode("overwrite").parquet(f"{self.root}/done/{batch_id % 2}")

    def latest(self, spark: SparkSession) -> tuple[DataFrame, dict[str, DataFrame]]:
        """The finished rows and the handed-on tables after the last whole batch."""
        done = [_stored(spark, f"{self.root}/done/{place}", "batch long").agg(F.max("batch")).first()[0] for place in (0, 1)]
        last = max((batch for batch in done if batch is not None), default=-1)
        finished = _stored(spark, f"{self.root}/finished", f"{self.finished_schema}, _batch long")
        return (finished.where(F.col("_batch") <= last).drop("_batch"),
                {name: self.before(spark, name, last + 1) for name in self.carried})
