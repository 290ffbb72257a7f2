"""Aggregations: first row per key and grouped summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row least by ``order`` (NULLs first).

    Uses ``min`` over a struct, a partial aggregation, so a hot key is
    combined map-side instead of being sorted in one task.  Ties on
    ``order`` are broken by the remaining columns.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    least = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("__first")
    return df.groupBy(*keys).agg(least).select(*keys, "__first.*").select(*df.columns)


def grouped_summary(df: DataFrame, group_col: str, measure: str, prefix: str | None = None) -> DataFrame:
    """Rows, min, max and mean of ``measure`` per ``group_col`` (NULL a group)."""
    p = prefix or measure
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(measure).alias(f"min_{p}"),
        F.max(measure).alias(f"max_{p}"),
        F.avg(measure).alias(f"avg_{p}"),
    )
