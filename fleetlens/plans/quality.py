"""Data rules on built tables: not-null and uniqueness checks.

Each check is one aggregate over its table, so the whole table is read once
per table, not once per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

QUALITY_RULES: tuple[tuple[str, str, str], ...] = (
    ("bronze_station_status", "station_id", "not_null"),
    ("bronze_station_status", "reported_at_local", "not_null"),
    ("bronze_vehicle_status", "vehicle_id", "not_null"),
    ("dim_stations", "station_id", "not_null"),
    ("dim_stations", "station_id", "unique"),
    ("fct_vehicle_trips", "vehicle_id", "not_null"),
    ("fct_vehicle_trips", "departed_at", "not_null"),
)
"""The pipeline's data rules: (table, column, rule)."""


def null_counts(table: str, rules: Sequence[tuple[str, str, str]] = QUALITY_RULES) -> list[Column]:
    """``rows`` and, for each column that a rule says is never null, its number of nulls: aggregates for one pass over the table."""
    columns = [c for t, c, rule in rules if t == table and rule == "not_null"]
    return [F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(c).isNull()).alias(c) for c in columns)]


def null_violations(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of null values per column, in one pass."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null key values occurring in more than one row, with their counts."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return (df.where(cond).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def check_rules(spark: SparkSession, tables: Mapping[str, DataFrame],
                rules: Sequence[tuple[str, str, str]] = QUALITY_RULES,
                measured: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """One row per rule: table_name, column_name, rule, failures, passed.

    For not_null, failures counts null rows; for unique, the distinct
    non-null values that occur more than once. Tables in ``measured`` have had
    their nulls counted (see :func:`null_counts`) and are not read for it.
    """
    results = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, rule in rules:
        by_table.setdefault(table, []).append((column, rule))
    for table, checks in by_table.items():
        df = tables[table]
        columns = [c for c, r in checks if r == "not_null"]
        nulls = (measured or {}).get(table) or (null_violations(df, columns) if columns else {})
        for column, rule in checks:
            if rule == "not_null":
                failures = nulls[column]
            elif rule == "unique":
                failures = duplicate_keys(df, [column]).count()
            else:
                raise ValueError(f"unknown rule {rule!r}")
            results.append((table, column, rule, int(failures), failures == 0))
    order = {r: i for i, r in enumerate(rules)}
    results.sort(key=lambda r: order[(r[0], r[1], r[2])])
    return spark.createDataFrame(
        results,
        "table_name string, column_name string, rule string, failures bigint, passed boolean")
