"""Helpers for tests: row normalisation, multiset comparison, small frames."""

from __future__ import annotations

import collections
import datetime
import math

def norm(value):
    """A hashable, engine-neutral form of a value; doubles rounded to 6 places."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value + 1e-9, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted(((k, norm(v)) for k, v in value.items()), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, other_rows):
    left, right = bag(spark_rows), bag(other_rows)
    only_left = list((left - right).items())[:3]
    only_right = list((right - left).items())[:3]
    assert left == right, f"only in Spark: {only_left}; only in the other: {only_right}"
