"""Accounting for log records after a load."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from starloom.operators.loads import TableStore
from starloom.plans import accounting, music_sql
from starloom.plans.music_jobs import load_upsert_star
from starloom.session import new_workspace, prepare
from starloom.tables import LISTEN_EVENTS, SONG_RECORDS, read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_log_record_is_accounted_for(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(accounting.songplays_reconciliation_job(spark, tables), tables, music_sql.SONGPLAYS_RECONCILIATION_SQL)


def test_lost_and_doubled_plays_show_in_their_file(spark, sf0001):
    prepare(spark)
    events = read_table(spark, sf0001, LISTEN_EVENTS)
    store = TableStore(spark, new_workspace(spark, "test_accounting"))
    load_upsert_star(store, events, read_table(spark, sf0001, SONG_RECORDS), trace_files=True)
    stored, rejected = store.read("songplays"), accounting.rejected_plays(events)
    lost, doubled = stored.orderBy("file_path").first(), stored.orderBy(F.desc("file_path")).first()
    assert lost.file_path != doubled.file_path
    changed = stored.where(F.col("songplay_id") != lost.songplay_id)
    changed = changed.unionByName(stored.where(F.col("songplay_id") == doubled.songplay_id))
    wrong = accounting.reconciled(events, changed, rejected).where("NOT complete").collect()
    assert {(r.file_path, r.missing) for r in wrong} == {(lost.file_path, 1), (doubled.file_path, -1)}
