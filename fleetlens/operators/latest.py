"""Newest row per key, as a plain aggregate.

``max_by`` over a struct is a partial aggregate: each task keeps one candidate
per key before the shuffle, so a key holding a large share of rows never lands
whole in one task (unlike a window partitioned by the key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """Keep, for each distinct ``keys`` value, the row with the greatest ``order``.

    ``order`` values compare as a tuple, ascending, with nulls lowest; the
    ``tie_break`` columns extend the tuple so that the choice is the same on
    every run. Null keys form their own group. Column order is kept.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[_col(c).alias(f"_o{i}") for i, c in enumerate([*order, *tie_break])])
    row = F.struct(*[F.col(c).alias(c) for c in others])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(row, ordering).alias("_row")))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                           for c in df.columns])
