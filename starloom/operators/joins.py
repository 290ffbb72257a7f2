"""Join helpers: size-checked broadcasts and lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a lookup join broadcasts after checking its size.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so a code list is
    broadcast and a table that has grown is left to the shuffle join the
    planner picks.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def first_match(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    pick: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Left join ``left`` to at most one ``right`` row per key.

    ``on`` pairs left and right key columns (equality; NULL never matches).
    Among right rows of one key, the least by ``order`` (default ``pick``)
    wins; its ``pick`` columns are added to every left row, NULL without a
    match.  The right side is reduced to one row per key by a partial
    aggregation before the join, so the join is many-to-one and keeps the
    left row count.
    """
    order = list(order or pick)
    right_keys = [r for _, r in on]
    winner = F.min(F.struct(*[F.col(c) for c in order + [p for p in pick if p not in order]]))
    reduced = right.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(right_keys)]).agg(
        winner.alias("__w")
    )
    reduced = reduced.select(*[f"__k{i}" for i in range(len(on))], *[F.col(f"__w.{p}").alias(p) for p in pick])
    cond = [left[lk] == reduced[f"__k{i}"] for i, (lk, _) in enumerate(on)]
    joined = left.join(reduced, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(on))])
