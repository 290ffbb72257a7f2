"""The music listening mart: songplays fact and four dimensions.

Three load profiles build the same star with different rules:

``upsert``     one row per key in every dimension (first song and artist
               record, user's latest level); plays matched to at most one
               song by exact title, artist name and duration; sequence ids
               from 1; times with milliseconds; weekday Monday = 0.
``warehouse``  dimensions are distinct tuples (a key may repeat); plays
               matched to every song record of equal title and artist name,
               so matches multiply a play; sequence ids from 0; whole
               seconds; weekday Sunday = 0; coordinates as whole numbers.
``refresh``    like warehouse, but durations and coordinates become whole
               numbers before matching and deduplicating, the play id is an
               MD5 of session and second (it may repeat), and the time table
               has one row per fact row.

Builders here are DataFrame -> DataFrame functions; the loads that store
them are in ``starloom.plans.music_jobs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import hash_key, sequence_ids
from starloom.functions.numeric import whole_number
from starloom.functions.time import calendar_parts, epoch_millis, epoch_whole_seconds
from starloom.operators.aggregates import first_per_key
from starloom.operators.joins import first_match
from starloom.session import stored_once

NEXT_SONG = "NextSong"
PROFILES = ("upsert", "warehouse", "refresh")

FACT_COLUMNS = (
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
)

# Fields a play must carry in each profile (NOT NULL columns of its fact).
UPSERT_PLAY_REQUIRED = ("ts", "userId", "level", "sessionId", "location", "userAgent")
REFRESH_PLAY_REQUIRED = ("ts", "userId", "sessionId")
SONG_REQUIRED = ("song_id", "title", "artist_id", "year", "duration")

# Declared tables of the star (upsert profile names and types).  NOT NULL
# columns are nullable=False; keys are in TABLE_KEYS.
STAR_SCHEMAS = {
    "songplays": T.StructType(
        [
            T.StructField("songplay_id", T.LongType(), False),
            T.StructField("start_time", T.TimestampNTZType(), False),
            T.StructField("user_id", T.LongType(), False),
            T.StructField("level", T.StringType(), False),
            T.StructField("song_id", T.StringType()),
            T.StructField("artist_id", T.StringType()),
            T.StructField("session_id", T.LongType(), False),
            T.StructField("location", T.StringType(), False),
            T.StructField("user_agent", T.StringType(), False),
        ]
    ),
    "users": T.StructType(
        [
            T.StructField("user_id", T.LongType(), False),
            T.StructField("first_name", T.StringType(), False),
            T.StructField("last_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("level", T.StringType()),
        ]
    ),
    "songs": T.StructType(
        [
            T.StructField("song_id", T.StringType(), False),
            T.StructField("title", T.StringType(), False),
            T.StructField("artist_id", T.StringType(), False),
            T.StructField("year", T.IntegerType(), False),
            T.StructField("duration", T.DoubleType(), False),
        ]
    ),
    "artists": T.StructType(
        [
            T.StructField("artist_id", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("location", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
    "time": T.StructType(
        [
            T.StructField("start_time", T.TimestampNTZType(), False),
            T.StructField("hour", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("week", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("weekday", T.IntegerType()),
        ]
    ),
}
TABLE_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}
STAR_TABLES = tuple(STAR_SCHEMAS)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _with_types(schema: T.StructType, **types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f.name, types.get(f.name, f.dataType), True) for f in schema.fields])


_WHOLE = T.DecimalType(18, 0)

# Stored table schemas per profile (all columns nullable in storage; the
# declared NOT NULL rules are checked, not enforced by Parquet).
PROFILE_SCHEMAS = {
    "upsert": {k: _nullable(v) for k, v in STAR_SCHEMAS.items()},
    "warehouse": {
        **{k: _nullable(v) for k, v in STAR_SCHEMAS.items()},
        "artists": _with_types(STAR_SCHEMAS["artists"], latitude=_WHOLE, longitude=_WHOLE),
    },
    "refresh": {
        **{k: _nullable(v) for k, v in STAR_SCHEMAS.items()},
        "songplays": _with_types(STAR_SCHEMAS["songplays"], songplay_id=T.StringType()),
        "songs": _with_types(STAR_SCHEMAS["songs"], duration=_WHOLE),
        "artists": _with_types(STAR_SCHEMAS["artists"], latitude=_WHOLE, longitude=_WHOLE),
        "time": _with_types(STAR_SCHEMAS["time"], month=T.StringType(), weekday=T.StringType()),
    },
}


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def plays(events: DataFrame, required=()) -> DataFrame:
    """Song plays: events on page exactly 'NextSong' with ``required`` fields set."""
    return events.where((F.col("page") == NEXT_SONG) & _all_not_null(required))


def _user_columns(df: DataFrame) -> list[Column]:
    return [
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    ]


# ---------------------------------------------------------------- upsert --
def songs_upsert(records: DataFrame) -> DataFrame:
    """One row per song_id: the record least by (title, artist_id, year, duration)."""
    rows = records.where(_all_not_null(SONG_REQUIRED)).select(*SONG_REQUIRED)
    return first_per_key(rows, ["song_id"], ["title", "artist_id", "year", "duration"])


def _artist_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def artists_upsert(records: DataFrame) -> DataFrame:
    """One row per artist_id: the record least by (name, location, latitude, longitude)."""
    rows = _artist_rows(records.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()))
    return first_per_key(rows, ["artist_id"], ["name", "location", "latitude", "longitude"])


def user_batch(events: DataFrame) -> DataFrame:
    """One row per user of a batch of plays (page 'NextSong', userId set).

    Names and gender come from the user's first play and level from the last,
    ordering plays by (ts, sessionId, itemInSession) with NULL ts first.  Both
    picks are partial aggregations (``min``/``max`` of structs), so a very
    active user is combined map-side.
    """
    p = plays(events, ["userId"])
    order = [F.col("ts"), F.col("sessionId"), F.col("itemInSession")]
    first = F.min(F.struct(*order, F.col("firstName"), F.col("lastName"), F.col("gender")))
    last = F.max(F.struct(*order, F.col("level")))
    return p.groupBy("userId").agg(first.alias("f"), last.alias("l")).select(
        F.col("userId").alias("user_id"),
        F.col("f.firstName").alias("first_name"),
        F.col("f.lastName").alias("last_name"),
        F.col("f.gender").alias("gender"),
        F.col("l.level").alias("level"),
    )


def users_upsert(events: DataFrame) -> DataFrame:
    """One row per listener with plays of known time: first play's names, last play's level."""
    return user_batch(events.where(F.col("ts").isNotNull()))


def _time_rows(start_time: DataFrame, weekday: str) -> DataFrame:
    parts = calendar_parts("start_time", weekday)
    return start_time.select("start_time", *[v.alias(k) for k, v in parts.items()])


def time_upsert(events: DataFrame) -> DataFrame:
    """One row per distinct play time (milliseconds), weekday Monday = 0."""
    times = plays(events, ["ts"]).select(epoch_millis("ts").alias("start_time")).distinct()
    return _time_rows(times, "monday0")


def song_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Stored songs joined to their stored artists (inner join on artist_id)."""
    return songs.join(artists, "artist_id").select(
        "song_id",
        "title",
        "artist_id",
        "year",
        "duration",
        F.col("name").alias("artist_name"),
        "location",
        "latitude",
        "longitude",
    )


def match_first(play_rows: DataFrame, catalog: DataFrame, pick: Sequence[str] = ("song_id", "artist_id")) -> DataFrame:
    """Add the columns ``pick`` of the lowest-id catalogue song with equal
    title, artist name and duration (exact); NULLs without a match."""
    return first_match(
        play_rows,
        catalog,
        on=[("song", "title"), ("artist", "artist_name"), ("length", "duration")],
        pick=pick,
    )


def _fact_columns(df: DataFrame, start_time: Column, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *extra,
        start_time.alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        F.col("itemInSession").alias("_item"),
        F.col("ts").alias("_ts"),
    )


_ORDER_FOR_IDS = ("_ts", "session_id", "_item", "user_id", "level", "song_id", "artist_id", "location", "user_agent")


def songplays_upsert_rows(events: DataFrame, catalog: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Plays of the upsert profile with their matched song, before numbering.

    ``extra`` names columns of the log to keep beside the fact's own.
    """
    matched = match_first(plays(events, UPSERT_PLAY_REQUIRED), catalog)
    return _fact_columns(matched, epoch_millis("ts"), extra)


def number_plays(rows: DataFrame, start: int = 1, extra: Sequence[str] = ()) -> DataFrame:
    """Give plays gap-free sequence ids from ``start`` and keep fact columns and ``extra``.

    The matched plays are computed at once, and once.
    """
    numbered = sequence_ids(rows, "songplay_id", _ORDER_FOR_IDS, start=start)
    return numbered.select(*FACT_COLUMNS, *extra)


def songplays_upsert(events: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert-profile fact: one row per play, ids 1..n."""
    catalog = song_catalog(songs_upsert(records), artists_upsert(records))
    return number_plays(songplays_upsert_rows(events, catalog), 1)


def match_plays_first(events: DataFrame, records: DataFrame) -> DataFrame:
    """Every play (page 'NextSong') with at most one catalogue match."""
    catalog = song_catalog(songs_upsert(records), artists_upsert(records))
    matched = match_first(plays(events), catalog)
    return matched.select(
        "ts",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        F.col("userId").alias("user_id"),
        "song",
        "artist",
        "length",
        "song_id",
        "artist_id",
    )


# ------------------------------------------------------------- warehouse --
def match_title_artist(play_rows: DataFrame, records: DataFrame, whole_duration: bool = False) -> DataFrame:
    """Left join plays to every song record of equal title and artist name.

    With ``whole_duration`` the play's length and the record's duration must
    also be equal after rounding to whole numbers.  Several matches repeat a
    play; NULL never matches.
    """
    rec = records.select(
        F.col("title").alias("__title"),
        F.col("artist_name").alias("__artist"),
        whole_number("duration").alias("__duration"),
        F.col("song_id"),
        F.col("artist_id"),
    )
    cond = [play_rows["song"] == rec["__title"], play_rows["artist"] == rec["__artist"]]
    if whole_duration:
        play_rows = play_rows.withColumn("__length", whole_number("length"))
        cond.append(play_rows["__length"] == rec["__duration"])
    return play_rows.join(rec, cond, "left").drop("__title", "__artist", "__duration")


def songplays_warehouse_rows(events: DataFrame, records: DataFrame) -> DataFrame:
    matched = match_title_artist(plays(events), records)
    return _fact_columns(matched, epoch_whole_seconds("ts"))


def songplays_warehouse(events: DataFrame, records: DataFrame) -> DataFrame:
    """Warehouse-profile fact: a row per (play, matching record), ids 0..m-1."""
    return number_plays(songplays_warehouse_rows(events, records), 0)


def users_distinct(events: DataFrame, require_user: bool) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) over plays."""
    p = plays(events, ["userId"] if require_user else [])
    return p.select(*_user_columns(p)).distinct()


def users_warehouse(events: DataFrame) -> DataFrame:
    return users_distinct(events, require_user=False)


def songs_warehouse(records: DataFrame) -> DataFrame:
    """Distinct song tuples over all records (a song_id may repeat)."""
    return records.select(*SONG_REQUIRED).distinct()


def artists_warehouse(records: DataFrame) -> DataFrame:
    """Distinct artist tuples, then coordinates rounded to whole numbers."""
    rows = _artist_rows(records.where(F.col("artist_id").isNotNull())).distinct()
    return rows.select(
        "artist_id",
        "name",
        "location",
        whole_number("latitude").alias("latitude"),
        whole_number("longitude").alias("longitude"),
    )


def time_warehouse(events: DataFrame) -> DataFrame:
    """Distinct play times cut to whole seconds, weekday Sunday = 0."""
    times = plays(events, ["ts"]).select(epoch_whole_seconds("ts").alias("start_time")).distinct()
    return _time_rows(times, "sunday0")


# --------------------------------------------------------------- refresh --
def songplays_refresh(events: DataFrame, records: DataFrame) -> DataFrame:
    """Refresh-profile fact: matched on whole-number duration, MD5 play ids."""
    matched = match_title_artist(plays(events, REFRESH_PLAY_REQUIRED), records, whole_duration=True)
    rows = _fact_columns(matched, epoch_whole_seconds("ts"))
    return rows.withColumn("songplay_id", hash_key("session_id", "start_time")).select(*FACT_COLUMNS)


def users_refresh(events: DataFrame) -> DataFrame:
    return users_distinct(events, require_user=True)


def songs_refresh(records: DataFrame) -> DataFrame:
    """Distinct song tuples with whole-number duration; song_id required."""
    rows = records.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", whole_number("duration").alias("duration")
    )
    return rows.distinct()


def artists_refresh(records: DataFrame) -> DataFrame:
    """Coordinates rounded to whole numbers, then distinct artist tuples."""
    rows = _artist_rows(records.where(F.col("artist_id").isNotNull()))
    return rows.select(
        "artist_id",
        "name",
        "location",
        whole_number("latitude").alias("latitude"),
        whole_number("longitude").alias("longitude"),
    ).distinct()


def time_refresh(fact: DataFrame) -> DataFrame:
    """One row per fact row; month and weekday (Sunday = 0) as text."""
    parts = calendar_parts("start_time", "sunday0")
    return fact.select(
        "start_time",
        parts["hour"].alias("hour"),
        parts["day"].alias("day"),
        parts["week"].alias("week"),
        parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"),
        parts["weekday"].cast("string").alias("weekday"),
    )


# ----------------------------------------------------------- dispatchers --
def dimensions(profile: str, events: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """Users, songs, artists and, where it needs no fact, time of one profile (lazy)."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    if profile == "upsert":
        return {
            "users": users_upsert(events),
            "songs": songs_upsert(records),
            "artists": artists_upsert(records),
            "time": time_upsert(events),
        }
    if profile == "warehouse":
        return {
            "users": users_warehouse(events),
            "songs": songs_warehouse(records),
            "artists": artists_warehouse(records),
            "time": time_warehouse(events),
        }
    return {"users": users_refresh(events), "songs": songs_refresh(records), "artists": artists_refresh(records)}


def build_star(profile: str, events: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """All five tables of one profile, built from the raw inputs.

    The songplays are computed at once and stored, the dimensions when they are read.
    """
    star = dimensions(profile, events, records)
    if profile == "upsert":
        return {"songplays": songplays_upsert(events, records), **star}
    if profile == "warehouse":
        return {"songplays": songplays_warehouse(events, records), **star}
    fact = stored_once(songplays_refresh(events, records), "songplays_refresh")
    return {"songplays": fact, **star, "time": time_refresh(fact)}
