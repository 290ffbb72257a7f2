"""Erasing listeners from stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import normalize, spark_rows
from starloom.operators.loads import TableStore
from starloom.plans import erasure as E
from starloom.plans import music as M
from starloom.session import new_workspace, prepare
from starloom.tables import LISTEN_EVENTS, SONG_RECORDS, read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_other_listeners_plays_stay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    left = E.erase_cancelled_listeners_job(spark, tables)
    events = read_table(spark, tables, LISTEN_EVENTS)
    plays = M.songplays_upsert(events, read_table(spark, tables, SONG_RECORDS))
    gone = [r.user_id for r in E.cancelled_listeners(events).collect()]
    expected = plays.where(~F.col("user_id").isin(gone)).drop("songplay_id")
    assert normalize(spark_rows(left.drop("songplay_id"))) == normalize(spark_rows(expected))
    assert left.count() == left.select("songplay_id").distinct().count()


def test_only_parts_with_cancelled_listeners_are_written(spark):
    store = TableStore(prepare(spark), new_workspace(spark, "test_erasure"))
    times = F.timestamp_millis(F.col("id")).alias("start_time")
    # log rows made up for the test: listeners 0 to 29, of whom 3 and 4 cancelled
    log = spark.range(300).select(
        (F.col("id") % 30).alias("userId"), F.col("id").alias("ts"), F.when(F.col("id").isin(3, 34), "Cancelled").alias("auth")
    )
    E.store_by_listener(store, LISTEN_EVENTS, log, parts=8)
    E.store_by_listener(store, "songplays", spark.range(300).select((F.col("id") % 30).alias("user_id"), times), parts=8)
    # a part of which nobody is left
    E.store_by_listener(store, "users", spark.range(3, 5).select(F.col("id").alias("user_id")), parts=8)

    def files() -> dict[str, set[str]]:
        found = store.read("songplays").select(E.PART, F.input_file_name().alias("file")).distinct().collect()
        return {part: {os.path.basename(r.file) for r in found if r[0] == part} for part in {r[0] for r in found}}

    before = files()
    written = {r[0] for r in store.read("songplays").where("user_id IN (3, 4)").select(E.PART).distinct().collect()}
    E.erase_cancelled_listeners(store)
    after = files()
    assert {part for part in before if after.get(part) != before[part]} == written
    assert store.count("songplays") == store.count(LISTEN_EVENTS) == 280 and store.count("users") == 0
    E.erase_cancelled_listeners(store)
    assert files() == after
