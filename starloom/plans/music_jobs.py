"""Music-mart jobs: load the star of each profile into stored tables, and
the queries and checks over it.

Every ``*_job``-style entry point takes ``(spark, tables_dir)``: it reads the
input tables from ``tables_dir``, writes any tables it keeps under a new
folder of the shared root (``spark.checkpoint.dir``), and returns its result
as a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import sequence_ids
from starloom.functions.time import epoch_millis
from starloom.operators.aggregates import first_per_key, grouped_summary
from starloom.operators.loads import TableStore, conform
from starloom.operators.quality import (
    check_constraints,
    check_non_empty,
    check_table_contract,
    check_unique_key,
    quality_gate,
)
from starloom.plans import music as M
from starloom.session import new_workspace, prepare
from starloom.tables import LISTEN_EVENTS, SONG_RECORDS, read_table

STAGING_EVENTS = "staging_events"
STAGING_SONGS = "staging_songs"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, tables_dir, LISTEN_EVENTS), read_table(spark, tables_dir, SONG_RECORDS)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, name))


def next_id(store: TableStore, table: str, column: str, first: int) -> int:
    """The id after the largest stored one, or ``first`` for an empty table."""
    top = store.read(table).agg(F.max(column).alias("m")).first()["m"]
    return first if top is None else top + 1


# ------------------------------------------------------------ star loads --
def create_star(store: TableStore, profile: str) -> None:
    """Create the five tables of ``profile`` if absent (existing rows stay)."""
    for name, schema in M.PROFILE_SCHEMAS[profile].items():
        store.create(name, schema)


def reset_star(store: TableStore, profile: str) -> None:
    """Drop all rows of the five tables of ``profile``, keeping their schemas."""
    create_star(store, profile)
    for name in M.STAR_TABLES:
        store.drop_rows(name)


def load_upsert_star(store: TableStore, events: DataFrame, records: DataFrame, trace_files: bool = False) -> None:
    """Upsert profile: song files first, then log files.

    Songs and artists insert only new keys (first record wins); time inserts
    new times; users upsert, updating level; plays append with sequence ids
    that continue after the stored maximum.  Rows missing a required field
    are not stored.  ``trace_files`` stores every play's log file beside it.
    """
    create_star(store, "upsert")
    extra = ["file_path"] if trace_files else []
    if trace_files:
        fields = M.PROFILE_SCHEMAS["upsert"]["songplays"].fields
        store.create("songplays", T.StructType([*fields, T.StructField("file_path", T.StringType())]))
    songs = records.where(M._all_not_null(M.SONG_REQUIRED)).select(*M.SONG_REQUIRED)
    store.insert_if_absent("songs", songs, ["song_id"], ["title", "artist_id", "year", "duration"])
    artists = M._artist_rows(records).where(F.col("name").isNotNull())
    store.insert_if_absent("artists", artists, ["artist_id"], ["name", "location", "latitude", "longitude"])
    store.insert_if_absent("time", M.time_upsert(events), ["start_time"])
    store.upsert("users", M.users_upsert(events), ["user_id"], update=["level"])
    catalog = M.song_catalog(store.read("songs"), store.read("artists"))
    rows = M.songplays_upsert_rows(events, catalog, extra)
    first = next_id(store, "songplays", "songplay_id", 1)
    store.append("songplays", M.number_plays(rows, first, extra=extra))


def load_warehouse_star(store: TableStore, events: DataFrame, records: DataFrame) -> None:
    """Warehouse profile: stage both inputs, then insert the fact and the four
    dimensions with set-based queries.  Every run appends; the time table is
    sorted by start_time."""
    create_star(store, "warehouse")
    store.replace(STAGING_EVENTS, events)
    store.replace(STAGING_SONGS, records)
    se, ss = store.read(STAGING_EVENTS), store.read(STAGING_SONGS)
    rows = M.songplays_warehouse_rows(se, ss)
    store.append("songplays", M.number_plays(rows, next_id(store, "songplays", "songplay_id", 0)))
    store.append("users", M.users_warehouse(se))
    store.append("songs", M.songs_warehouse(ss))
    store.append("artists", M.artists_warehouse(ss))
    store.append("time", M.time_warehouse(se), sort_within=["start_time"])


def load_refresh_star(store: TableStore, events: DataFrame, records: DataFrame, gate: bool = True) -> DataFrame:
    """Refresh profile: create tables if absent, replace staging with the full
    input, replace the fact and then the dimensions, then gate on emptiness.

    Returns the quality report; raises ``ValueError`` when a table is empty.
    """
    create_star(store, "refresh")
    store.replace(STAGING_EVENTS, events)
    store.replace(STAGING_SONGS, records)
    se, ss = store.read(STAGING_EVENTS), store.read(STAGING_SONGS)
    store.replace("songplays", M.songplays_refresh(se, ss))
    fact = store.read("songplays")
    store.replace("users", M.users_refresh(se))
    store.replace("songs", M.songs_refresh(ss))
    store.replace("artists", M.artists_refresh(ss))
    store.replace("time", M.time_refresh(fact))
    report = check_non_empty({t: store.read(t) for t in M.STAR_TABLES})
    return quality_gate(report) if gate else report


LOADERS = {"upsert": load_upsert_star, "warehouse": load_warehouse_star, "refresh": load_refresh_star}


def music_star_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the upsert-profile star; return the stored songplays fact."""
    events, records = _inputs(spark, tables_dir)
    store = _store(spark, "music_star_upsert")
    load_upsert_star(store, events, records)
    return store.read("songplays")


def music_star_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse-profile star; return the stored songplays fact."""
    events, records = _inputs(spark, tables_dir)
    store = _store(spark, "music_star_warehouse")
    load_warehouse_star(store, events, records)
    return store.read("songplays")


def music_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the refresh-profile star, gated on empty tables; return the fact."""
    events, records = _inputs(spark, tables_dir)
    store = _store(spark, "music_star_refresh")
    load_refresh_star(store, events, records)
    return store.read("songplays")


def second_run_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each profile twice on the same input without a reset; report every
    table's row count after each run."""
    events, records = _inputs(spark, tables_dir)
    rows = []
    for profile in M.PROFILES:
        store = _store(spark, f"second_run_{profile}")
        counts = []
        for _ in range(2):
            LOADERS[profile](store, events, records)
            counts.append({t: store.count(t) for t in M.STAR_TABLES})
        rows += [(profile, t, counts[0][t], counts[1][t]) for t in M.STAR_TABLES]
    return spark.createDataFrame(rows, "profile string, table_name string, first_run bigint, second_run bigint")


def music_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the five refresh-profile tables; raise naming empty ones."""
    events, records = _inputs(spark, tables_dir)
    store = _store(spark, "music_quality_gate")
    return load_refresh_star(store, events, records, gate=True)


# ------------------------------------------------------------ dimensions --
def _dim(builder, source: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        events, records = _inputs(spark, tables_dir)
        return builder(events if source == "events" else records)

    run.__doc__ = builder.__doc__
    return run


dim_songs = _dim(M.songs_upsert, "records")
dim_songs_warehouse = _dim(M.songs_warehouse, "records")
dim_songs_refresh = _dim(M.songs_refresh, "records")
dim_artists = _dim(M.artists_upsert, "records")
dim_artists_warehouse = _dim(M.artists_warehouse, "records")
dim_artists_refresh = _dim(M.artists_refresh, "records")
dim_users = _dim(M.users_upsert, "events")
dim_users_warehouse = _dim(M.users_warehouse, "events")
dim_users_refresh = _dim(M.users_refresh, "events")
dim_time = _dim(M.time_upsert, "events")
dim_time_warehouse = _dim(M.time_warehouse, "events")


def dim_time_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh-profile time table: one row per fact row."""
    events, records = _inputs(spark, tables_dir)
    return M.time_refresh(M.songplays_refresh(events, records))


def song_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored songs joined to their stored artists."""
    _, records = _inputs(spark, tables_dir)
    return M.song_catalog(M.songs_upsert(records), M.artists_upsert(records))


def match_plays_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play with at most one catalogue song (exact title, artist, duration)."""
    events, records = _inputs(spark, tables_dir)
    return M.match_plays_first(events, records)


def match_plays_title_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays left-joined to every song record of equal title and artist name."""
    events, records = _inputs(spark, tables_dir)
    m = M.match_title_artist(M.plays(events), records)
    return m.select(
        "ts",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song",
        "artist",
        "song_id",
        "artist_id",
    )


def match_plays_whole_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As title/artist matching, plus equal whole-number duration."""
    events, records = _inputs(spark, tables_dir)
    m = M.match_title_artist(M.plays(events), records, whole_duration=True)
    return m.select(
        "ts",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song",
        "artist",
        F.col("__length").alias("length_whole"),
        "song_id",
        "artist_id",
    )


def star_join_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upsert-profile fact joined to its four dimensions (left joins).

    The catalogue is the songs joined to their artists, so a play gets the title and
    the artist's name of its song with the match, and is shuffled once for both.
    """
    events, records = _inputs(spark, tables_dir)
    star = M.dimensions("upsert", events, records)
    plays = M.match_first(
        M.plays(events, M.UPSERT_PLAY_REQUIRED), M.song_catalog(star["songs"], star["artists"]), ["song_id", "artist_id", "title", "artist_name"]
    )
    f = plays.select(
        epoch_millis("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "title", "artist_name", F.col("sessionId").alias("session_id")
    )
    users = star["users"].select("user_id", "first_name", "last_name", F.col("level").alias("user_level"))
    time = star["time"].select("start_time", "hour", "weekday")
    j = f.join(users, "user_id", "left").join(time, "start_time", "left")
    return j.select(
        "start_time",
        "user_id",
        "first_name",
        "last_name",
        "user_level",
        F.col("level").alias("play_level"),
        "title",
        "artist_name",
        "hour",
        "weekday",
        "session_id",
    )


# --------------------------------------------------------------- queries --
def top_songs(spark: SparkSession, tables_dir: str, year: int = 2021, k: int = 50) -> DataFrame:
    """The ``k`` most played titles of ``year`` over the warehouse-profile star."""
    events, records = _inputs(spark, tables_dir)
    return top_songs_of(events, records, year, k)


def top_songs_of(events: DataFrame, records: DataFrame, year: int = 2021, k: int = 50) -> DataFrame:
    """Titles by warehouse-fact rows of ``year`` joined to the songs table.

    Equal to building the fact (every play times every record of equal
    title and artist), keeping ``year``, joining every songs row of equal
    song_id and counting rows per title; but plays are first counted per
    (song, artist) and facts per song_id, so the joins see one row per key
    instead of one per play, and counts multiply through the fan-out.
    """
    # bounds on the stored milliseconds reach the table scan; the year of a computed time would not
    first, end = (int(datetime(y, 1, 1, tzinfo=timezone.utc).timestamp()) * 1000 for y in (year, year + 1))
    p = M.plays(events).where((F.col("ts") >= first) & (F.col("ts") < end))
    per_pair = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    rec = records.select(F.col("title").alias("__t"), F.col("artist_name").alias("__a"), "song_id")
    matched = per_pair.join(rec, (per_pair["song"] == rec["__t"]) & (per_pair["artist"] == rec["__a"]), "left")
    per_song = matched.groupBy("song_id").agg(F.sum("n").alias("n"))
    songs = M.songs_warehouse(records).select("song_id", "title")
    counted = per_song.join(songs, "song_id", "left").groupBy(F.col("title").alias("song_name")).agg(
        F.sum("n").cast("bigint").alias("play_times")
    )
    return counted.orderBy(F.col("play_times").desc(), F.col("song_name").asc_nulls_last()).limit(k)


def top_paid_artists(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` artists most played by users whose dimension level is 'paid'."""
    events, records = _inputs(spark, tables_dir)
    return top_paid_artists_of(events, records, k)


def top_paid_artists_of(events: DataFrame, records: DataFrame, k: int = 100) -> DataFrame:
    """Artists by warehouse-fact rows of users holding a 'paid' users row.

    Equal to joining every fact row to every 'paid' users row of its user and
    every artists row of its artist and counting rows per name; plays are
    first counted per (user, song, artist), fact rows per (user, artist_id)
    and 'paid' rows per user, so each join sees one row per key.
    """
    per_play = M.plays(events).groupBy("userId", "song", "artist").agg(F.count(F.lit(1)).alias("n"))
    rec = records.select(F.col("title").alias("__t"), F.col("artist_name").alias("__a"), "artist_id")
    matched = per_play.join(rec, (per_play["song"] == rec["__t"]) & (per_play["artist"] == rec["__a"]), "left")
    per_user_artist = matched.groupBy(F.col("userId").alias("user_id"), "artist_id").agg(F.sum("n").alias("n"))
    paid = M.users_warehouse(events).where(F.col("level") == "paid").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("u")
    )
    per_artist = (
        per_user_artist.join(paid, "user_id")
        .groupBy("artist_id")
        .agg(F.sum(F.col("n") * F.col("u")).alias("n"))
    )
    artists = M.artists_warehouse(records).select("artist_id", "name")
    counted = per_artist.join(artists, "artist_id", "left").groupBy(F.col("name").alias("artist_name")).agg(
        F.sum("n").cast("bigint").alias("play_times")
    )
    return counted.orderBy(F.col("play_times").desc(), F.col("artist_name").asc_nulls_last()).limit(k)


def plays_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening profile: plays of the upsert-profile fact per weekday
    (Monday = 0) and hour of day, with distinct listeners."""
    events, _ = _inputs(spark, tables_dir)
    p = M.plays(events, M.UPSERT_PLAY_REQUIRED).select(epoch_millis("ts").alias("t"), "userId")
    out = p.groupBy(F.weekday("t").alias("weekday"), F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners")
    )
    return out.orderBy("weekday", "hour")


def listener_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listening session (userId, sessionId) of plays with a time: first
    and last play, plays, distinct song titles and seconds listened (summed
    exactly in decimal).  A very active listener is combined map-side."""
    events, _ = _inputs(spark, tables_dir)
    p = M.plays(events, ["ts"])
    return p.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.min(epoch_millis("ts")).alias("first_play"),
        F.max(epoch_millis("ts")).alias("last_play"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song").alias("songs"),
        F.sum(F.col("length").cast("decimal(18,5)")).cast("double").alias("seconds"),
    )


def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener's upgrades and downgrades of level, numbered in play order.

    Plays are compared within each (listener, month), and a month's first play
    with the last level of the listener's month before, so a very active
    listener's history is spread over tasks.  Only changes are numbered per
    listener.  Plays with a level other than 'free' and 'paid' are skipped.
    """
    events, _ = _inputs(spark, tables_dir)
    order = ["ts", "sessionId", "itemInSession", "level"]
    p = M.plays(events, ["ts", "userId"]).where(F.col("level").isin("free", "paid"))
    p = p.select("userId", F.date_trunc("month", epoch_millis("ts")).alias("month"), *order)
    months = p.groupBy("userId", "month").agg(F.max(F.struct(*order))["level"].alias("last"))
    months = months.withColumn("before", F.lag("last").over(Window.partitionBy("userId").orderBy("month"))).drop("last")
    previous = F.lag("level").over(Window.partitionBy("userId", "month").orderBy(*order))
    compared = p.withColumn("previous", previous).join(months, ["userId", "month"])
    changed = compared.where(F.col("level") != F.coalesce("previous", "before"))
    return changed.select(
        F.col("userId").alias("user_id"),
        F.row_number().over(Window.partitionBy("userId").orderBy(*order)).alias("change_no"),
        epoch_millis("ts").alias("start_time"),
        F.col("sessionId").alias("session_id"),
        F.when(F.col("level") == "paid", "upgrade").otherwise("downgrade").alias("change"),
    )


def refresh_play_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash play ids held by more than one refresh-profile fact row."""
    events, records = _inputs(spark, tables_dir)
    fact = M.songplays_refresh(events, records)
    tuple_ = F.struct("session_id", "start_time", "user_id", "song_id", "artist_id")
    g = fact.groupBy("songplay_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(tuple_).alias("plays")
    )
    return g.where(F.col("rows") > 1)


def grouped_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song duration by artist (records, min, max, mean), stored by replacing
    the summary table."""
    _, records = _inputs(spark, tables_dir)
    store = _store(spark, "grouped_duration_summary")
    store.replace("artist_duration_summary", grouped_summary(records, "artist_id", "duration"))
    return store.read("artist_duration_summary")


# ----------------------------------------------------------------- checks --
def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a repeated primary key in every table of the three profiles."""
    events, records = _inputs(spark, tables_dir)
    parts = []
    for profile in M.PROFILES:
        star = M.build_star(profile, events, records)
        for table in M.STAR_TABLES:
            key = M.TABLE_KEYS[table]
            parts.append(
                check_unique_key(star[table], table, [key]).select(
                    F.lit(profile).alias("profile"),
                    "table_name",
                    F.lit(key).alias("key_column"),
                    "observed",
                    "passed",
                )
            )
    return reduce(DataFrame.unionByName, parts)


LOG_TEXT_COLUMNS = (
    "artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page", "song", "userAgent",
)
SONG_TEXT_COLUMNS = ("artist_id", "artist_name", "artist_location", "song_id", "title")


def music_check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values the refresh-profile tables would refuse: text over 256 bytes and
    missing required fields."""
    events, records = _inputs(spark, tables_dir)
    return check_constraints(
        text_limits={LISTEN_EVENTS: (events, LOG_TEXT_COLUMNS), SONG_RECORDS: (records, SONG_TEXT_COLUMNS)},
        required={LISTEN_EVENTS: (M.plays(events), ("ts", "userId")), SONG_RECORDS: (records, ("song_id", "artist_id"))},
    )


def music_check_table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse-profile tables checked against the declared star tables."""
    events, records = _inputs(spark, tables_dir)
    star = M.build_star("warehouse", events, records)
    parts = [check_table_contract(star[t], t, M.STAR_SCHEMAS[t], M.TABLE_KEYS[t]) for t in M.STAR_TABLES]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ load modes --
def _plays_in_folder(events: DataFrame, prefix: str) -> DataFrame:
    return events.where(F.col("file_path").startswith(prefix))


def load_replace_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the users table twice: all plays, then January-file plays."""
    events, _ = _inputs(spark, tables_dir)
    store = _store(spark, "load_replace_users")
    store.create("users", M.PROFILE_SCHEMAS["refresh"]["users"])
    store.replace("users", M.users_distinct(events, require_user=False))
    store.replace("users", M.users_distinct(_plays_in_folder(events, "log_data/2021/01/"), require_user=False))
    return store.read("users")


def load_append_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one month's warehouse plays twice to an empty table."""
    events, records = _inputs(spark, tables_dir)
    store = _store(spark, "load_append_songplays")
    schema = M.PROFILE_SCHEMAS["warehouse"]["songplays"]
    schema = schema.__class__([f for f in schema.fields if f.name != "songplay_id"])
    store.create("songplays", schema)
    rows = M.songplays_warehouse_rows(_plays_in_folder(events, "log_data/2021/01/"), records)
    for _ in range(2):
        store.append("songplays", rows)
    return store.read("songplays")


def insert_ignore_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert songs in two batches (files A-M, then all); stored rows win."""
    _, records = _inputs(spark, tables_dir)
    store = _store(spark, "insert_ignore_songs")
    store.create("songs", M.PROFILE_SCHEMAS["upsert"]["songs"])
    rows = records.where(M._all_not_null(M.SONG_REQUIRED))
    first = rows.where(F.col("file_path").rlike("^song_data/[A-M]"))
    for batch in (first, rows):
        store.insert_if_absent("songs", batch.select(*M.SONG_REQUIRED), ["song_id"], ["title", "artist_id", "year", "duration"])
    return store.read("songs")


def month_folders(events: DataFrame) -> list[str]:
    """Sorted distinct 'log_data/YYYY/MM/' folders of the events' files."""
    folder = F.regexp_extract("file_path", r"^(log_data/\d{4}/\d{2}/)", 1)
    rows = events.select(folder.alias("f")).where(F.col("f") != "").distinct().collect()
    return sorted(r.f for r in rows)


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert users month folder by month folder, updating only level."""
    events, _ = _inputs(spark, tables_dir)
    store = _store(spark, "upsert_users")
    store.create("users", M.PROFILE_SCHEMAS["upsert"]["users"])
    for folder in month_folders(events):
        store.upsert("users", M.user_batch(_plays_in_folder(events, folder)), ["user_id"], update=["level"])
    return store.read("users")


def append_sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two appends of plays with sequence ids continuing after the stored max."""
    events, _ = _inputs(spark, tables_dir)
    store = _store(spark, "append_sequence_ids")
    store.create(
        "songplays",
        T.StructType(
            [
                T.StructField("songplay_id", T.LongType()),
                T.StructField("start_time", T.TimestampNTZType()),
                T.StructField("user_id", T.LongType()),
                T.StructField("session_id", T.LongType()),
            ]
        ),
    )
    p = M.plays(events, ["ts"])
    early = F.col("file_path").startswith("log_data/2020/") | F.col("file_path").startswith("log_data/2021/0")
    for part in (p.where(early), p.where(~early)):
        rows = part.select(
            epoch_millis("ts").alias("start_time"),
            F.col("userId").alias("user_id"),
            F.col("sessionId").alias("session_id"),
            "ts",
            "itemInSession",
            "level",
            "song",
            "file_path",
        )
        start = next_id(store, "songplays", "songplay_id", 1)
        numbered = sequence_ids(
            rows, "songplay_id", ["ts", "session_id", "itemInSession", "user_id", "level", "song", "file_path"], start
        )
        store.append("songplays", numbered)
    return store.read("songplays")


def write_partitioned_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the upsert fact partitioned by year and month of play, sorted by
    start_time within partitions; then rewrite March 2021 alone."""
    events, records = _inputs(spark, tables_dir)
    store = _store(spark, "write_partitioned_songplays")
    schema = T.StructType(
        M.PROFILE_SCHEMAS["upsert"]["songplays"].fields
        + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    )
    store.create("songplays", schema, partition_by=["year", "month"])
    fact = M.songplays_upsert(events, records)
    fact = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    store.replace("songplays", fact, sort_within=["start_time"])
    march = fact.where((F.col("year") == 2021) & (F.col("month") == 3))
    store.overwrite_partition("songplays", {"year": 2021, "month": 3}, march, sort_within=["start_time"])
    return store.read("songplays").select(*[f.name for f in schema.fields])


def conform_staging_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log fields assigned by position to the refresh staging columns and
    coerced to their types (lengths and registration as whole numbers)."""
    events, _ = _inputs(spark, tables_dir)
    return conform(events.drop("file_path"), REFRESH_STAGING_EVENTS, by_position=True)


def _refresh_staging_schema():
    s, i, l, w = T.StringType(), T.IntegerType(), T.LongType(), T.DecimalType(18, 0)
    cols = [
        ("artist", s), ("auth", s), ("firstname", s), ("gender", s), ("iteminsession", i), ("lastname", s),
        ("length", w), ("level", s), ("location", s), ("method", s), ("page", s), ("registration", w),
        ("sessionid", l), ("song", s), ("status", i), ("ts", l), ("useragent", s), ("userid", l),
    ]
    return T.StructType([T.StructField(n, t) for n, t in cols])


# Refresh-profile event staging table: lower-case names, whole-number measures.
REFRESH_STAGING_EVENTS = _refresh_staging_schema()


def first_song_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load songs and artists from only the first record of each song file (older behaviour).

    Returns the stored songs with their stored artists.  The record order of a
    file is its row order in the stored records.
    """
    prepare(spark)
    records = spark.read.parquet(f"{tables_dir.rstrip('/')}/{SONG_RECORDS}.parquet").select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__pos")
    )
    first = first_per_key(records, ["file_path"], ["__file", "__pos"]).drop("__file", "__pos")
    store = _store(spark, "first_song_per_file")
    create_star(store, "upsert")
    store.replace("songs", M.songs_upsert(first))
    store.replace("artists", M.artists_upsert(first))
    artists = store.read("artists").select("artist_id", F.col("name").alias("artist_name"), "location", "latitude", "longitude")
    songs = store.read("songs").join(artists, "artist_id", "left")
    return songs.select("song_id", "title", "artist_id", "year", "duration", "artist_name", "location", "latitude", "longitude")
