"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.config import BROADCAST_MAX_ROWS


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs a bounded job: it reads at most ``max_rows + 1`` rows of ``df``.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is small.

    Beyond ``max_rows`` the join is left to the planner (sort-merge with
    adaptive skew handling), so a growing side never overloads executors.
    """
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
