"""Weighted error counts.

Counts are taken over joined report rows, fan-out and repeated input rows included. The rows are
never materialised: each scope row carries the number of report rows it stands for (``weight``)
and a count is the sum of weights. Aggregation is partial before every shuffle, and the scope is
pre-aggregated per raw account before the ownership join, so an account holding a large share of
all ads reaches that join as a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_count(rows: DataFrame, keys: Sequence[str], name: str = "ErrorCount", weight: str = "weight") -> DataFrame:
    """``groupBy(keys)`` with the summed weight as ``name`` (bigint)."""
    return rows.groupBy(*keys).agg(F.sum(weight).cast("bigint").alias(name))


def require_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any group key, as a count table that skips empty keys does.

    ``isNotNull`` filters (unlike ``dropna``) let the optimizer turn outer joins below into inner
    joins.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond)


def ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by the keys ascending; text compares by code points, so ``"10"`` precedes ``"2"``."""
    return df.orderBy(*[F.col(k).asc() for k in keys])
