"""Readers for the landed feed tables that the poller produces.

The landing zone holds one Parquet table per feed:

* ``vehicle_reports``       - ``free_bike_status`` entries, one row per vehicle per poll
* ``station_status_polls``  - ``station_status`` documents, one row per poll
* ``station_info_polls``    - ``station_information`` documents, hourly
* ``plan_polls``            - ``system_pricing_plans`` documents
* ``vehicle_type_polls``    - ``vehicle_types`` documents
* ``feed_files``            - raw JSON bodies as the poller wrote them
* ``rental_records``        - the operator's own bookings, one row per rental
* ``geofencing_polls``      - ``geofencing_zones`` documents, hourly

Readers only build scans; column pruning and filters reach the Parquet reader
through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.documents import landed_tables

LANDED_TABLES = (
    "vehicle_reports",
    "station_status_polls",
    "station_info_polls",
    "plan_polls",
    "vehicle_type_polls",
    "feed_files",
    "rental_records",
    "geofencing_polls",
)


def landed_path(root: str, table: str) -> str:
    """Location of a landed table under ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one landed table by name."""
    if table not in LANDED_TABLES:
        raise ValueError(f"unknown landed table {table!r}; expected one of {LANDED_TABLES}")
    return spark.read.parquet(landed_path(root, table))


class Landing:
    """The landed tables under one root, opened lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    def vehicle_reports(self) -> DataFrame:
        return self.table("vehicle_reports")

    def station_status_polls(self) -> DataFrame:
        return self.table("station_status_polls")

    def station_info_polls(self) -> DataFrame:
        return self.table("station_info_polls")

    def plan_polls(self) -> DataFrame:
        return self.table("plan_polls")

    def vehicle_type_polls(self) -> DataFrame:
        return self.table("vehicle_type_polls")

    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    def rental_records(self) -> DataFrame:
        return self.table("rental_records")

    def geofencing_polls(self) -> DataFrame:
        return self.table("geofencing_polls")


def union_polls(*polls: DataFrame) -> DataFrame:
    """Bag union of poll tables matched by column name; missing columns become null.

    Feed versions add or drop fields over time, so polls of one feed taken at
    different times need not share a schema. Nested structs are matched by
    field name as well.
    """
    if not polls:
        raise ValueError("union_polls needs at least one table")
    result = polls[0]
    for more in polls[1:]:
        result = result.unionByName(more, allowMissingColumns=True)
    return result


class FullHistory(Landing):
    """The landed tables with the raw documents of ``feed_files`` added to the polls of their feed.

    A document that is also a poll of the table counts once, as a poll. Fields are matched by name: those
    that a side lacks are null, those that the polls don't have are left out.
    """

    def __init__(self, landing: Landing):
        super().__init__(landing.spark, landing.root)
        self._documents = landed_tables(landing.feed_files())

    def table(self, name: str) -> DataFrame:
        polls = super().table(name)
        if name not in self._documents:
            return polls
        added = self._documents[name].join(polls.select("poll_file").distinct(), "poll_file", "left_anti")
        return union_polls(polls, added).select(polls.columns)
