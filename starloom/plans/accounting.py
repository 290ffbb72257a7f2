"""Accounting for a load: is every log record in the stored star, and just once?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.loads import TableStore
from starloom.plans import music as M
from starloom.plans.music_jobs import load_upsert_star
from starloom.session import new_workspace, prepare
from starloom.tables import LISTEN_EVENTS, SONG_RECORDS, read_table


def rejected_plays(events: DataFrame) -> DataFrame:
    """Plays that the upsert profile does not store, with the required fields they lack in ``null_fields``."""
    lacking = F.array_compact(F.array(*[F.when(F.col(name).isNull(), name) for name in M.UPSERT_PLAY_REQUIRED]))
    return M.plays(events).withColumn("null_fields", lacking).where(F.size("null_fields") > 0)


def reconciled(events: DataFrame, songplays: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per log file: its records, and where they went.

    ``songplays`` and ``rejected`` are the stored tables with the ``file_path`` of every
    row.  ``missing`` is above 0 where plays were lost and below 0 where they were
    stored more than once.  All sides are counted per file before they are joined.
    """
    files = events.groupBy("file_path").agg(
        F.count("*").alias("records"), F.count_if(~F.col("page").eqNullSafe(M.NEXT_SONG)).alias("other_pages")
    )
    for name, rows in (("rejected", rejected), ("stored", songplays)):
        files = files.join(rows.groupBy("file_path").agg(F.count("*").alias(name)), "file_path", "left")
    files = files.fillna(0, ["rejected", "stored"])
    missing = F.col("records") - F.col("other_pages") - F.col("rejected") - F.col("stored")
    return files.withColumn("missing", missing).withColumn("complete", F.col("missing") == 0)


def songplays_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the upsert-profile star and account for every log record, file by file."""
    prepare(spark)
    events = read_table(spark, tables_dir, LISTEN_EVENTS)
    store = TableStore(spark, new_workspace(spark, "songplays_reconciliation"))
    load_upsert_star(store, events, read_table(spark, tables_dir, SONG_RECORDS), trace_files=True)
    store.replace("rejected_plays", rejected_plays(events))
    return reconciled(events, store.read("songplays"), store.read("rejected_plays"))
