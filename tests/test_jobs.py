"""Whole jobs on the smallest tables: their laws and golden counts."""

import os

import duckdb
import pytest

from helpers import duck, plan_of
from starloom.plans import erasure as E
from starloom.plans import immigration_jobs as IJ
from starloom.plans import music as M
from starloom.plans import music_jobs as MJ
from starloom.session import ensure_checkpoint_dir
from starloom.tables import read_table


def _count(con: duckdb.DuckDBPyConnection, sql: str) -> int:
    return con.execute(sql).fetchall()[0][0]


def test_upsert_star_fact(spark, sf0001):
    fact = MJ.music_star_upsert(spark, sf0001)
    con = duck(sf0001)
    plays = _count(
        con,
        "SELECT count(*) FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL "
        "AND level IS NOT NULL AND sessionId IS NOT NULL AND location IS NOT NULL AND userAgent IS NOT NULL",
    )
    ids = sorted(r.songplay_id for r in fact.select("songplay_id").collect())
    assert ids == list(range(1, plays + 1))
    assert fact.columns == list(M.FACT_COLUMNS)


def test_warehouse_star_fact_rows(spark, sf0001):
    fact = MJ.music_star_warehouse(spark, sf0001)
    expected = _count(
        duck(sf0001),
        "SELECT count(*) FROM listen_events p LEFT JOIN song_records r "
        "ON p.artist = r.artist_name AND p.song = r.title WHERE p.page = 'NextSong'",
    )
    ids = sorted(r.songplay_id for r in fact.select("songplay_id").collect())
    assert ids == list(range(0, expected))


def test_second_run_laws(spark, sf0001):
    rows = {(r.profile, r.table_name): (r.first_run, r.second_run) for r in MJ.second_run_row_counts(spark, sf0001).collect()}
    for t in M.STAR_TABLES:
        first, second = rows[("upsert", t)]
        assert second == (2 * first if t == "songplays" else first)
        first, second = rows[("warehouse", t)]
        assert second == 2 * first
        first, second = rows[("refresh", t)]
        assert second == first


def test_insert_ignore_and_upsert_users(spark, sf0001):
    songs = MJ.insert_ignore_songs(spark, sf0001)
    assert songs.count() == songs.select("song_id").distinct().count()
    users = MJ.upsert_users(spark, sf0001)
    assert users.count() == users.select("user_id").distinct().count()


def test_append_twice_doubles(spark, sf0001):
    twice = MJ.load_append_songplays(spark, sf0001)
    counts = twice.groupBy(*twice.columns).count().where("count % 2 != 0")
    assert counts.count() == 0


def test_partitioned_songplays_keep_every_play(spark, sf0001):
    stored = MJ.write_partitioned_songplays(spark, sf0001)
    fact = M.songplays_upsert(read_table(spark, sf0001, "listen_events"), read_table(spark, sf0001, "song_records"))
    assert stored.count() == fact.count()
    assert stored.select("songplay_id").distinct().count() == stored.count()


def test_append_sequence_ids(spark, sf0001):
    out = MJ.append_sequence_ids(spark, sf0001)
    ids = sorted(r.songplay_id for r in out.collect())
    assert ids == list(range(1, len(ids) + 1))
    # the first append has the lower ids, and no play is lost or added
    early = "page = 'NextSong' AND ts IS NOT NULL AND (file_path LIKE 'log_data/2020/%' OR file_path LIKE 'log_data/2021/0%')"
    con = duck(sf0001)
    n = _count(con, f"SELECT count(*) FROM listen_events WHERE {early}")
    assert len(ids) == _count(con, "SELECT count(*) FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL")
    plays = "SELECT epoch_ms(ts), userId, sessionId FROM listen_events WHERE " + early
    got = [tuple(r) for r in out.where(out.songplay_id <= n).select("start_time", "user_id", "session_id").collect()]
    assert sorted(got, key=repr) == sorted(con.execute(plays).fetchall(), key=repr)


def test_monthly_arrivals_reload(spark, sf0001):
    stored = IJ.incremental_arrivals_month(spark, sf0001)
    expected = _count(
        duck(sf0001),
        "SELECT count(*) FROM arrivals WHERE i94yr = 2016 AND i94mon BETWEEN 1 AND 12",
    )
    cleaned = _count(
        duck(sf0001),
        "SELECT count(*) FROM arrivals WHERE i94yr = 2016 AND i94mon BETWEEN 1 AND 12 AND NOT (cicid IS NULL "
        "AND i94cit IS NULL AND i94res IS NULL AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL "
        "AND i94addr IS NULL AND depdate IS NULL AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL "
        "AND dtadfile IS NULL AND visapost IS NULL AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL "
        "AND biryear IS NULL AND dtaddto IS NULL AND gender IS NULL AND airline IS NULL AND admnum IS NULL "
        "AND fltno IS NULL AND visatype IS NULL)",
    )
    assert expected >= cleaned
    assert stored.count() == cleaned


def test_immigration_mart_report(spark, sf0001):
    report = {(r.table_name, r.check_name): (r.observed, r.passed) for r in IJ.immigration_mart(spark, sf0001).collect()}
    assert len(report) == 13
    for t in IJ.MART_TABLES:
        assert report[(t, "non_empty")][1]
        assert report[(t, "unique_id")] == (0, True)


def test_quality_gate_job_passes(spark, sf0001):
    rows = MJ.music_quality_gate(spark, sf0001).collect()
    assert len(rows) == 5 and all(r.passed for r in rows)


@pytest.mark.parametrize(
    "job",
    [
        MJ.top_songs, MJ.top_paid_artists, MJ.refresh_play_id_collisions, MJ.check_unique_keys,
        MJ.music_check_constraints, MJ.music_check_table_contract, IJ.check_foreign_keys_job, IJ.cleaning_audit,
        MJ.star_join_plays, MJ.conform_staging_types, MJ.first_song_per_file, MJ.grouped_duration_summary,
        MJ.load_replace_users, IJ.write_read_parquet,
    ],
)
def test_jobs_run(spark, sf0001, job):
    first = job(spark, sf0001)
    assert first.columns and first.count() == job(spark, sf0001).count()


COMPRESSED = {
    "music_star_warehouse": MJ.music_star_warehouse,
    "second_run_row_counts": MJ.second_run_row_counts,
    "check_unique_keys": MJ.check_unique_keys,
    "write_partitioned_songplays": MJ.write_partitioned_songplays,
    "erase_cancelled_listeners": E.erase_cancelled_listeners_job,
}


@pytest.mark.parametrize("name", COMPRESSED)
def test_wide_rows_are_kept_compressed(spark, sf0001, name):
    ensure_checkpoint_dir(spark)
    # Spark writes the rows of a checkpoint uncompressed
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = os.listdir(checkpoints)
    assert COMPRESSED[name](spark, sf0001).count() > 0
    assert os.listdir(checkpoints) == before


def test_star_join_takes_title_and_artist_with_the_match(spark, sf0001):
    # one join each for the song with its artist, the user and the time
    assert plan_of(MJ.star_join_plays(spark, sf0001)).count("LeftOuter") == 3
