"""Stored tables and their load modes.

A ``TableStore`` keeps named Parquet tables under one folder (on any file
system Spark writes to) and offers the load modes of a warehouse:

* ``replace``           delete all rows, then insert a result
* ``append``            insert a result, keeping stored rows and duplicates
* ``insert_if_absent``  insert rows only for keys not stored yet
* ``upsert``            insert new keys; for stored keys update chosen columns
* ``overwrite_partition``   rewrite one partition, also with nothing
* ``delete``            remove the rows of given keys from the partitions that hold them

Writes conform the result to the table's declared schema (by name, with
casts) so a table keeps its types across loads.  The merges themselves are the
functions ``absent_rows`` and ``merged_rows``, which need no store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.aggregates import first_per_key
from starloom.session import stored_once


def conform(df: DataFrame, schema: T.StructType, by_position: bool = False) -> DataFrame:
    """Select ``schema``'s columns from ``df`` and cast them to its types.

    By name (default) or by position.  A value that does not convert fails the
    load, so no value is lost unnoticed (this needs Spark's ANSI mode, which
    jobs set).  Only NaN becomes NULL in a column of whole numbers.
    """
    names = df.columns if by_position else schema.names
    types = dict(df.dtypes)

    def converted(name: str, field: T.StructField) -> Column:
        value = F.col(name)
        if types.get(name) in ("double", "float") and isinstance(field.dataType, (T.IntegralType, T.DecimalType)):
            value = F.when(~F.isnan(value), value)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*[converted(name, field) for name, field in zip(names, schema.fields)])


def absent_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` are not in ``stored``, one per key.

    Among rows of one key, the least by ``order`` (NULLs first) wins; without
    ``order``, the batch must have one row per key already.  Rows with a NULL key
    are left out.
    """
    for key in keys:
        batch = batch.where(F.col(key).isNotNull())
    if order:
        batch = first_per_key(batch, keys, order)
    return batch.join(stored.select(*keys), list(keys), "left_anti")


def merged_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str], update: Sequence[str]) -> DataFrame:
    """``stored`` with ``batch`` (one row per key) merged in.

    New keys take the batch row.  For stored keys only the ``update`` columns take
    the batch's values, even NULLs.  Rows are chosen by presence, not by ``coalesce``.
    """
    s = stored.withColumn("__in_store", F.lit(True)).alias("s")
    b = batch.select(*stored.columns).withColumn("__in_batch", F.lit(True)).alias("b")

    def picked(name: str) -> Column:
        if name in keys:
            return F.col(name)
        if name in update:
            return F.when(F.col("b.__in_batch"), F.col(f"b.{name}")).otherwise(F.col(f"s.{name}")).alias(name)
        return F.when(F.col("s.__in_store"), F.col(f"s.{name}")).otherwise(F.col(f"b.{name}")).alias(name)

    return s.join(b, list(keys), "full_outer").select(*[picked(name) for name in stored.columns])


class TableStore:
    """Named Parquet tables, ``<location>/<name>`` each, written by one job at a time.

    A result that replaces stored rows is computed in full and stored elsewhere before
    they are deleted.  So it may read the table that it replaces, and a result that
    fails leaves the table as it was.  If the job itself ends while Spark copies the
    result into the table, run the load again.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schemas: dict[str, T.StructType] = {}
        self.partitions: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    # -- definition -------------------------------------------------------
    def create(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Declare ``name`` with ``schema``; stored rows are kept.

        A declared table reads as empty until its first load, so creating a
        table costs no job.
        """
        self.schemas[name] = schema
        self.partitions[name] = list(partition_by)

    def drop_rows(self, name: str) -> None:
        """Delete all rows of ``name`` (the table keeps its schema)."""
        self.replace(name, self.spark.createDataFrame([], self.schemas[name]))

    # -- reads ------------------------------------------------------------
    def _stored(self, name: str) -> DataFrame | None:
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        try:
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def exists(self, name: str) -> bool:
        """Whether ``name`` was ever loaded (a declared table without loads was not)."""
        return self._stored(name) is not None

    def read(self, name: str) -> DataFrame:
        stored = self._stored(name)
        if stored is None:
            if name not in self.schemas:
                raise ValueError(f"table {name} is neither declared nor loaded")
            return self.spark.createDataFrame([], self.schemas[name])
        return stored

    def count(self, name: str) -> int:
        return self.read(name).count()

    # -- loads ------------------------------------------------------------
    def _prepared(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.schemas.get(name)
        return df if schema is None else conform(df, schema)

    def _write(self, name: str, df: DataFrame, mode: str, sort_within: Sequence[str], overwrite: str = "static") -> None:
        parts = self.partitions.get(name) or []
        if sort_within:
            # ranges, not partition values, make up the tasks: a large partition gets several files that follow each other
            df = df.repartitionByRange(*parts, *sort_within).sortWithinPartitions(*parts, *sort_within)
        df.write.mode(mode).option("partitionOverwriteMode", overwrite).partitionBy(*parts).parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, sort_within: Sequence[str] = ()) -> None:
        """Delete all rows of ``name``, then insert ``df``, which may read ``name``."""
        rows = self._prepared(name, df)
        if self.exists(name):
            rows = stored_once(rows, "replacing_rows")
        self._write(name, rows, "overwrite", sort_within)

    def append(self, name: str, df: DataFrame, sort_within: Sequence[str] = ()) -> None:
        """Insert ``df`` into ``name``, keeping stored rows and duplicates."""
        self._write(name, self._prepared(name, df), "append", sort_within)

    def overwrite_partition(self, name: str, values: dict, df: DataFrame, sort_within: Sequence[str] = ()) -> None:
        """Replace the partition of ``name`` in which the partition columns have ``values`` by ``df``.

        All rows of ``df`` go to that partition, and ``df`` must not read it.  An
        empty ``df`` empties it.  Other partitions are neither read nor written.
        """
        rows = self._prepared(name, df.withColumns({column: F.lit(value) for column, value in values.items()})).drop(*values)
        if sort_within:
            rows = rows.repartitionByRange(*sort_within).sortWithinPartitions(*sort_within)
        folder = "/".join(f"{column}={values[column]}" for column in self.partitions[name])
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    def delete(self, name: str, keys: DataFrame, sort_within: Sequence[str] = ()) -> None:
        """Remove the rows of the partitioned table ``name`` whose key is in ``keys``.

        ``keys`` has the key columns, distinct and without NULLs, and is read several
        times.  Partitions that hold none of them are not written.
        """
        parts, on = self.partitions[name], keys.columns
        stored = self.read(name)
        # one short row per partition
        touched = stored.join(keys, on, "left_semi").select(*parts).distinct().collect()
        if not touched:
            return
        held = self.spark.createDataFrame(touched, T.StructType([self.schemas[name][part] for part in parts]))
        kept = stored.join(F.broadcast(held), parts, "left_semi").join(keys, on, "left_anti")
        rows = stored_once(kept.select(*stored.columns), "kept_rows")
        left = {tuple(row) for row in rows.select(*parts).distinct().collect()}
        self._write(name, rows, "overwrite", sort_within, "dynamic")
        for row in touched:
            if tuple(row) not in left:
                self.overwrite_partition(name, row.asDict(), rows.limit(0))

    def insert_if_absent(self, name: str, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> None:
        """Insert the ``absent_rows`` of ``df``: stored rows win."""
        self.append(name, absent_rows(self.read(name), df, keys, order))

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str], update: Sequence[str]) -> None:
        """Replace ``name`` by its ``merged_rows`` with ``batch``."""
        self.replace(name, merged_rows(self.read(name), batch, keys, update))
