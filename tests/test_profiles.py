"""The three music profiles on a small hand-made input: how they differ."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import music as M
from starloom.tables import LOG_EVENT_SCHEMA, SONG_RECORD_SCHEMA


@pytest.fixture(scope="module")
def small(spark):
    # songs and plays made up for the test; one record per song file
    songs = spark.createDataFrame(
        [
            (1, "A1", None, None, "Oslo", "Ava", "S1", "Dawn", 200.4, 2000),
            (1, "A1", None, None, "Bergen", "Ava", "S2", "Dawn", 250.0, 2000),
            (1, "A2", None, None, None, "Bo", "S3", "Dusk", 180.5, 2001),
            (1, "A2", None, None, None, "Bo", "S3", "Dusk", 180.5, 2001),
        ],
        SONG_RECORD_SCHEMA,
    )

    def play(page, user, level, session, song, artist, length, ts):
        return (artist, "Logged In", "F", "F", 0, "L", length, level, "Oslo", "PUT", page, 1, session, song, 200, ts, "ua", user)

    events = spark.createDataFrame(
        [
            play("NextSong", 1, "free", 7, "Dawn", "Ava", 200.4, 1541106106796),
            play("NextSong", 1, "paid", 7, "Dawn", "Ava", 200.1, 1541106106900),
            play("NextSong", 2, "free", 8, "Dusk", "Bo", 180.5, 1609632000000),
            play("NextSong", 2, "free", 8, "Noon", "Cy", 99.0, 1609632060000),
            play("Home", None, "free", 9, None, None, None, 1609632120000),
        ],
        LOG_EVENT_SCHEMA,
    )
    return events, songs


EXPECTED = {
    # plays, plays with a song, distinct play ids, users, songs, artists, time
    "upsert": (4, 2, 4, 2, 3, 2, 4),
    "warehouse": (7, 6, 7, 3, 3, 3, 3),
    "refresh": (5, 4, 3, 3, 3, 3, 5),
}


@pytest.mark.parametrize("profile", sorted(EXPECTED))
def test_profile_counts(small, profile):
    events, songs = small
    star = M.build_star(profile, events, songs)
    fact = star["songplays"]
    got = (
        fact.count(),
        fact.where(F.col("song_id").isNotNull()).count(),
        fact.select("songplay_id").distinct().count(),
        star["users"].count(),
        star["songs"].count(),
        star["artists"].count(),
        star["time"].count(),
    )
    assert got == EXPECTED[profile]


def test_upsert_keeps_last_level_and_first_artist_record(small):
    events, songs = small
    star = M.build_star("upsert", events, songs)
    assert {r.user_id: r.level for r in star["users"].collect()} == {1: "paid", 2: "free"}
    assert {r.artist_id: r.location for r in star["artists"].collect()} == {"A1": "Bergen", "A2": None}


def test_refresh_whole_durations_match_halves_up(small):
    events, songs = small
    fact = M.build_star("refresh", events, songs)["songplays"]
    assert fact.where(F.col("song_id") == "S3").count() == 2
