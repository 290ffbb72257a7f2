"""Cleaning steps: prefix filters, sparse columns, empty and duplicate rows.

Each step is a DataFrame -> DataFrame function.  Steps whose result schema
depends on the data (dropping mostly-missing columns) measure it in one
distributed aggregation and bring only one row of counts to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder prefixes of residence-country labels (case-sensitive, tested on
# the stored text).
PLACEHOLDER_PREFIXES = ("INVALID", "Collapsed", "No Country Code")

# Arrival columns the mart does not use; over 90 percent missing in the source.
ARRIVAL_UNUSED_COLUMNS = ("occup", "entdepu", "insnum")

# Share of missing values at or above which a column is dropped.
SPARSE_THRESHOLD_PERCENT = 90


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column.  An empty string is not missing."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def exclude_prefixes(df: DataFrame, column: str, prefixes: Sequence[str] = PLACEHOLDER_PREFIXES) -> DataFrame:
    """Drop rows whose ``column`` is NULL or starts with one of ``prefixes``."""
    keep = F.col(column).isNotNull()
    for p in prefixes:
        keep = keep & ~F.col(column).startswith(p)
    return df.where(keep)


def clean_country_mapping(mapping: DataFrame) -> DataFrame:
    """Country code list without placeholder or NULL labels."""
    return exclude_prefixes(mapping, "country_name")


def missing_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column missing counts, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs).first()
    return row["__rows"], {c: row[f"m{i}"] for i, c in enumerate(df.columns)}


def sparse_columns(rows: int, missing: dict[str, int], threshold: int = SPARSE_THRESHOLD_PERCENT) -> list[str]:
    """Columns with ``100 * missing >= threshold * rows``; none for an empty table."""
    if rows == 0:
        return []
    return [c for c, m in missing.items() if 100 * m >= threshold * rows]


def sparse_column_report(df: DataFrame, threshold: int = SPARSE_THRESHOLD_PERCENT) -> DataFrame:
    """One row per column: (column_name, rows, missing, dropped).

    Built as a distributed aggregation plus an unpivot, so nothing but the
    final per-column rows is produced.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(names))
    long = wide.selectExpr("rows", f"stack({len(names)}, {pairs}) as (column_name, missing)")
    return long.select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("missing").cast("bigint").alias("missing"),
        ((F.col("rows") > 0) & (100 * F.col("missing") >= threshold * F.col("rows"))).alias("dropped"),
    )


def drop_sparse_columns(df: DataFrame, threshold: int = SPARSE_THRESHOLD_PERCENT) -> tuple[DataFrame, list[str]]:
    """Drop mostly-missing columns; return the result and the dropped names."""
    rows, missing = missing_counts(df)
    dropped = sparse_columns(rows, missing, threshold)
    return df.drop(*dropped), dropped


def all_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when every one of ``columns`` is missing."""
    columns = list(columns or df.columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_missing(df, c)
    return cond


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose values are all missing (NULL or NaN)."""
    return df.dropna(how="all")


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each set equal in ``subset`` (default: all columns).

    NULLs compare equal.  With a subset, the row kept is the least by all
    columns, so the result does not depend on input order.
    """
    if not subset:
        return df.dropDuplicates()
    rest = [c for c in df.columns if c not in subset]
    if not rest:
        return df.dropDuplicates(list(subset))
    first = F.min(F.struct(*[F.col(c) for c in rest])).alias("__first")
    return df.groupBy(*subset).agg(first).select(*subset, "__first.*").select(*df.columns)


def keep_arrival_columns(arrivals: DataFrame) -> DataFrame:
    """The 25 arrival columns the mart uses, in table order."""
    return arrivals.select(*[c for c in arrivals.columns if c not in ARRIVAL_UNUSED_COLUMNS])


def clean_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep the used columns, then drop rows with all kept fields missing."""
    return drop_empty_rows(keep_arrival_columns(arrivals))


@dataclass
class CleanResult:
    """A cleaned table (lazy), and what its audit needs."""

    df: DataFrame
    rows: int
    dropped: list[str]
    non_empty: DataFrame

    @cached_property
    def steps(self) -> list[tuple[str, int, int, str]]:
        """Rows before and after every step, and the columns dropped; counted when first asked for."""
        counts, distinct = self.non_empty.count(), self.df.count()
        return [
            ("drop_sparse_columns", self.rows, self.rows, ", ".join(self.dropped)),
            ("drop_empty_rows", self.rows, counts, ""),
            ("drop_duplicate_rows", counts, distinct, ""),
        ]


def clean_table(df: DataFrame, threshold: int = SPARSE_THRESHOLD_PERCENT) -> CleanResult:
    """Drop sparse columns, then all-missing rows, then whole-row duplicates.

    Missing values are counted in one aggregation, which decides the columns.
    """
    rows, missing = missing_counts(df)
    dropped = sparse_columns(rows, missing, threshold)
    kept = df.drop(*dropped)
    non_empty = kept.where(~all_missing(kept))
    return CleanResult(non_empty.dropDuplicates(), rows, dropped, non_empty)
