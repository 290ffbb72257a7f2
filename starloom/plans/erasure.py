"""Erasing listeners from the stored star and the stored log, without rebuilding either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.loads import TableStore
from starloom.plans import music as M
from starloom.plans.music_jobs import load_upsert_star
from starloom.session import new_workspace, prepare, stored_once
from starloom.tables import LISTEN_EVENTS, SONG_RECORDS, read_table

# Tables that hold listeners: the column that names them, and the order within a part.
LISTENER_TABLES = {
    "songplays": ("user_id", ["user_id", "start_time"]),
    "users": ("user_id", ["user_id"]),
    LISTEN_EVENTS: ("userId", ["userId", "ts"]),
}
PART = "listener_part"
# Parts into which each of these tables is dealt by listener.
PARTS = 64


def store_by_listener(store: TableStore, name: str, rows: DataFrame, parts: int = PARTS) -> None:
    """Store ``rows`` as ``name``, partitioned so that all rows of a listener lie in one part.

    Within a part they are sorted by listener and time and dealt to files by both, so
    a listener with very many plays is written by several tasks.
    """
    listener, order = LISTENER_TABLES[name]
    store.create(name, T.StructType([*rows.schema.fields, T.StructField(PART, T.IntegerType())]), partition_by=[PART])
    store.replace(name, rows.withColumn(PART, F.pmod(F.xxhash64(listener), F.lit(parts))), sort_within=order)


def cancelled_listeners(log: DataFrame) -> DataFrame:
    """Listeners with a log row that says they cancelled, whatever its page or time."""
    return log.where((F.col("auth") == "Cancelled") & F.col("userId").isNotNull()).select(F.col("userId").alias("user_id")).distinct()


def erase_cancelled_listeners(store: TableStore) -> None:
    """Remove all rows of cancelled listeners from the ``LISTENER_TABLES`` of ``store``.

    The log comes last: it says who cancelled, so a run that was stopped half-way
    can be repeated.  Raises ``ValueError`` if a cancelled listener is left.
    """
    cancelled = stored_once(cancelled_listeners(store.read(LISTEN_EVENTS)), "cancelled_listeners")
    for name, (listener, order) in LISTENER_TABLES.items():
        keys = cancelled.withColumnRenamed("user_id", listener)
        store.delete(name, keys, sort_within=order)
        left = store.read(name).join(keys, listener, "left_semi").count()
        if left:
            raise ValueError(f"{left} rows of cancelled listeners are left in {name}")


def erase_cancelled_listeners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the upsert-profile star and the log, erase the listeners who cancelled, and return the songplays left."""
    prepare(spark)
    workspace = new_workspace(spark, "erase_cancelled_listeners")
    loaded, store = TableStore(spark, f"{workspace}/loaded"), TableStore(spark, f"{workspace}/by_listener")
    events = read_table(spark, tables_dir, LISTEN_EVENTS)
    load_upsert_star(loaded, events, read_table(spark, tables_dir, SONG_RECORDS))
    for name in LISTENER_TABLES:
        store_by_listener(store, name, events if name == LISTEN_EVENTS else loaded.read(name))
    erase_cancelled_listeners(store)
    return store.read("songplays").select(*M.FACT_COLUMNS)
