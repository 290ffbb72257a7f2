"""Expected-result SQL (DuckDB dialect) stating what the music builders return.

Each constant is a query over the input tables registered as views under
their own names (``listen_events``, ``song_records``); tests run it with
DuckDB and compare the rows with the Spark result.
"""

# Upsert-profile songs: first record per song_id among complete records.
DIM_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
      ORDER BY title, artist_id, year, duration) AS rn
  FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
    AND year IS NOT NULL AND duration IS NOT NULL)
WHERE rn = 1
"""

# Upsert-profile artists: first record per artist_id, NULLs first.
DIM_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id
      ORDER BY artist_name NULLS FIRST, artist_location NULLS FIRST,
               artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
WHERE rn = 1
"""

# Upsert-profile users: names of the first play, level of the last play.
DIM_USERS_SQL = """
WITH p AS (
  SELECT * FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL),
f AS (
  SELECT userId, firstName, lastName, gender, row_number() OVER (PARTITION BY userId
    ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST,
             firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS rn FROM p),
l AS (
  SELECT userId, level, row_number() OVER (PARTITION BY userId
    ORDER BY ts DESC, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
             level DESC NULLS LAST) AS rn FROM p)
SELECT f.userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM f JOIN l ON f.userId = l.userId AND l.rn = 1
WHERE f.rn = 1
"""

_TIME_PARTS = """
  CAST(hour(start_time) AS INTEGER) AS hour,
  CAST(day(start_time) AS INTEGER) AS day,
  CAST(week(start_time) AS INTEGER) AS week,
  CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year,
"""

# Upsert-profile time: distinct play times in milliseconds, Monday = 0.
DIM_TIME_SQL = f"""
SELECT start_time, {_TIME_PARTS} CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_events
      WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

# Warehouse-profile time: distinct whole-second play times, Sunday = 0.
DIM_TIME_WAREHOUSE_SQL = f"""
SELECT start_time, {_TIME_PARTS} CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts - (ts % 1000 + 1000) % 1000) AS start_time FROM listen_events
      WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

DIM_USERS_WAREHOUSE_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""

DIM_USERS_REFRESH_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL
"""

DIM_SONGS_WAREHOUSE_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
"""

DIM_SONGS_REFRESH_SQL = """
SELECT DISTINCT song_id, title, artist_id, year,
       CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_records WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_WAREHOUSE_SQL = """
SELECT artist_id, name, location,
       CAST(round(latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(round(longitude) AS DECIMAL(18,0)) AS longitude
FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
             artist_latitude AS latitude, artist_longitude AS longitude
      FROM song_records WHERE artist_id IS NOT NULL)
"""

DIM_ARTISTS_REFRESH_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

# Catalogue: stored songs joined to stored artists.
SONG_CATALOG_SQL = f"""
WITH s AS ({DIM_SONGS_SQL}), a AS ({DIM_ARTISTS_SQL})
SELECT s.song_id, s.title, s.artist_id, s.year, s.duration,
       a.name AS artist_name, a.location, a.latitude, a.longitude
FROM s JOIN a ON s.artist_id = a.artist_id
"""

# Every play with the lowest-id catalogue song of equal title, artist, duration.
MATCH_PLAYS_FIRST_SQL = f"""
WITH c AS ({SONG_CATALOG_SQL}),
k AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM c
      GROUP BY title, artist_name, duration),
kc AS (SELECT k.title, k.artist_name, k.duration, k.song_id, c.artist_id
       FROM k JOIN c ON c.song_id = k.song_id AND c.title = k.title
        AND c.artist_name = k.artist_name AND c.duration = k.duration)
SELECT p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.userId AS user_id, p.song, p.artist, p.length, kc.song_id, kc.artist_id
FROM listen_events p LEFT JOIN kc
  ON p.song = kc.title AND p.artist = kc.artist_name AND p.length = kc.duration
WHERE p.page = 'NextSong'
"""

# Plays joined to every raw song record of equal title and artist name.
MATCH_PLAYS_TITLE_ARTIST_SQL = """
SELECT p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.song, p.artist, r.song_id, r.artist_id
FROM listen_events p LEFT JOIN song_records r
  ON p.artist = r.artist_name AND p.song = r.title
WHERE p.page = 'NextSong'
"""

# As above, with whole-number duration equal to the rounded play length.
MATCH_PLAYS_WHOLE_DURATION_SQL = """
SELECT p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.song, p.artist, CAST(round(p.length) AS DECIMAL(18,0)) AS length_whole,
       r.song_id, r.artist_id
FROM listen_events p LEFT JOIN song_records r
  ON p.artist = r.artist_name AND p.song = r.title
 AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(r.duration) AS DECIMAL(18,0))
WHERE p.page = 'NextSong'
"""

# Plays as the warehouse profile stages them: start time in whole seconds,
# joined to every song record of equal title and artist name.
_WAREHOUSE_FACT = """
SELECT epoch_ms(p.ts - ((p.ts % 1000) + 1000) % 1000) AS start_time, p.userId AS user_id, p.level,
       r.song_id, r.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_events p LEFT JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title
WHERE p.page = 'NextSong' {extra}
"""
WAREHOUSE_FACT_ROWS_SQL = _WAREHOUSE_FACT.format(extra="")

# Refresh-profile fact: whole-number durations must match; MD5 play ids.
REFRESH_FACT_SQL = """
WITH p AS (
  SELECT *, epoch_ms(ts - ((ts % 1000) + 1000) % 1000) AS start_time FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.userId AS user_id, p.level, r.song_id, r.artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN song_records r
  ON p.song = r.title AND p.artist = r.artist_name
 AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(r.duration) AS DECIMAL(18,0))
"""

DIM_TIME_REFRESH_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({REFRESH_FACT_SQL})
"""

REFRESH_PLAY_ID_COLLISIONS_SQL = f"""
SELECT songplay_id, count(*) AS rows,
       count(DISTINCT row(session_id, start_time, user_id, song_id, artist_id)) AS plays
FROM ({REFRESH_FACT_SQL}) GROUP BY songplay_id HAVING count(*) > 1
"""

TOP_SONGS_SQL = f"""
WITH f AS ({WAREHOUSE_FACT_ROWS_SQL}), s AS ({DIM_SONGS_WAREHOUSE_SQL})
SELECT s.title AS song_name, count(*) AS play_times
FROM f LEFT JOIN s ON f.song_id = s.song_id
WHERE year(f.start_time) = 2021
GROUP BY s.title ORDER BY play_times DESC, song_name ASC NULLS LAST LIMIT 50
"""

TOP_PAID_ARTISTS_SQL = f"""
WITH f AS ({WAREHOUSE_FACT_ROWS_SQL}), u AS ({DIM_USERS_WAREHOUSE_SQL}), a AS ({DIM_ARTISTS_WAREHOUSE_SQL})
SELECT a.name AS artist_name, count(*) AS play_times
FROM f JOIN u ON f.user_id = u.user_id AND u.level = 'paid'
       LEFT JOIN a ON f.artist_id = a.artist_id
GROUP BY a.name ORDER BY play_times DESC, artist_name ASC NULLS LAST LIMIT 100
"""

STAR_JOIN_PLAYS_SQL = f"""
WITH c AS ({SONG_CATALOG_SQL}),
k AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM c GROUP BY title, artist_name, duration),
kc AS (SELECT k.title, k.artist_name, k.duration, k.song_id, c.artist_id
       FROM k JOIN c ON c.song_id = k.song_id AND c.title = k.title
        AND c.artist_name = k.artist_name AND c.duration = k.duration),
f AS (
  SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, kc.song_id, kc.artist_id,
         p.sessionId AS session_id
  FROM listen_events p LEFT JOIN kc
    ON p.song = kc.title AND p.artist = kc.artist_name AND p.length = kc.duration
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND p.userId IS NOT NULL AND p.level IS NOT NULL
    AND p.sessionId IS NOT NULL AND p.location IS NOT NULL AND p.userAgent IS NOT NULL),
u AS ({DIM_USERS_SQL}), s AS ({DIM_SONGS_SQL}), a AS ({DIM_ARTISTS_SQL}), t AS ({DIM_TIME_SQL})
SELECT f.start_time, f.user_id, u.first_name, u.last_name, u.level AS user_level, f.level AS play_level,
       s.title, a.name AS artist_name, t.hour, t.weekday, f.session_id
FROM f LEFT JOIN u ON f.user_id = u.user_id LEFT JOIN s ON f.song_id = s.song_id
       LEFT JOIN a ON f.artist_id = a.artist_id LEFT JOIN t ON f.start_time = t.start_time
"""

GROUPED_DURATION_SUMMARY_SQL = """
SELECT artist_id, count(*) AS records, min(duration) AS min_duration, max(duration) AS max_duration,
       avg(duration) AS avg_duration
FROM song_records GROUP BY artist_id
"""

LOAD_REPLACE_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong' AND starts_with(file_path, 'log_data/2021/01/')
"""

_JANUARY_WAREHOUSE = _WAREHOUSE_FACT.format(extra="AND starts_with(p.file_path, 'log_data/2021/01/')")
LOAD_APPEND_SONGPLAYS_SQL = f"({_JANUARY_WAREHOUSE}) UNION ALL ({_JANUARY_WAREHOUSE})"

_FIRST_SONG = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) AS rn
  FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
    AND year IS NOT NULL AND duration IS NOT NULL {extra})
WHERE rn = 1
"""
INSERT_IGNORE_SONGS_SQL = f"""
WITH b1 AS ({_FIRST_SONG.format(extra="AND regexp_matches(file_path, '^song_data/[A-M]')")}),
b2 AS ({_FIRST_SONG.format(extra="")})
SELECT * FROM b1 UNION ALL SELECT * FROM b2 WHERE song_id NOT IN (SELECT song_id FROM b1)
"""

# Month-folder batches: names from the first play of the earliest batch,
# level from the last play of the latest batch.
UPSERT_USERS_SQL = """
WITH p AS (
  SELECT *, substr(file_path, 1, 17) AS batch FROM listen_events
  WHERE page = 'NextSong' AND userId IS NOT NULL AND regexp_matches(file_path, '^log_data/[0-9]{4}/[0-9]{2}/')),
f AS (
  SELECT userId, firstName, lastName, gender, row_number() OVER (PARTITION BY userId
    ORDER BY batch, ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
             firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS rn FROM p),
l AS (
  SELECT userId, level, row_number() OVER (PARTITION BY userId
    ORDER BY batch DESC, ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
             level DESC NULLS LAST) AS rn FROM p)
SELECT f.userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM f JOIN l ON f.userId = l.userId AND l.rn = 1 WHERE f.rn = 1
"""

CONFORM_STAGING_TYPES_SQL = """
SELECT artist, auth, firstName AS firstname, gender, itemInSession AS iteminsession, lastName AS lastname,
       CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       CAST(registration AS DECIMAL(18,0)) AS registration, sessionId AS sessionid, song, status, ts,
       userAgent AS useragent, userId AS userid
FROM listen_events
"""

BACKFILL_LOG_MONTH_SQL = """
SELECT * FROM listen_events WHERE starts_with(file_path, 'log_data/2021/03/')
"""

SCAN_SONG_FILES_SQL = """
SELECT file_path, count(*) AS records, count(DISTINCT song_id) AS songs FROM song_records GROUP BY file_path
"""

_LOG_TEXT = ("artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page", "song", "userAgent")
_SONG_TEXT = ("artist_id", "artist_name", "artist_location", "song_id", "title")
CHECK_CONSTRAINTS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'max_256_bytes' AS rule, "
        f"count(*) FILTER (WHERE strlen(\"{c}\") > 256) AS violations, "
        f"count(*) FILTER (WHERE strlen(\"{c}\") > 256) = 0 AS passed FROM {t}"
        for t, cols in (("listen_events", _LOG_TEXT), ("song_records", _SONG_TEXT))
        for c in cols
    ]
    + [
        f"SELECT 'listen_events', '{c}', 'not_null', count(*) FILTER (WHERE \"{c}\" IS NULL), "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 FROM listen_events WHERE page = 'NextSong'"
        for c in ("ts", "userId")
    ]
    + [
        f"SELECT 'song_records', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL), "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 FROM song_records"
        for c in ("song_id", "artist_id")
    ]
)

MUSIC_QUALITY_GATE_SQL = f"""
SELECT 'songplays' AS table_name, 'non_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed
FROM ({REFRESH_FACT_SQL})
UNION ALL SELECT 'users', 'non_empty', count(*), count(*) > 0 FROM ({DIM_USERS_REFRESH_SQL})
UNION ALL SELECT 'songs', 'non_empty', count(*), count(*) > 0 FROM ({DIM_SONGS_REFRESH_SQL})
UNION ALL SELECT 'artists', 'non_empty', count(*), count(*) > 0 FROM ({DIM_ARTISTS_REFRESH_SQL})
UNION ALL SELECT 'time', 'non_empty', count(*), count(*) > 0 FROM ({REFRESH_FACT_SQL})
"""

PLAYS_BY_HOUR_SQL = """
SELECT CAST(isodow(t) - 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM (SELECT epoch_ms(ts) AS t, userId FROM listen_events
      WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND level IS NOT NULL
        AND sessionId IS NOT NULL AND location IS NOT NULL AND userAgent IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2
"""

# Upsert-profile plays with their first catalogue match (fact without ids).
UPSERT_PLAYS_SQL = f"""
WITH c AS ({SONG_CATALOG_SQL}),
k AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM c GROUP BY title, artist_name, duration),
kc AS (SELECT k.title, k.artist_name, k.duration, k.song_id, c.artist_id
       FROM k JOIN c ON c.song_id = k.song_id AND c.title = k.title
        AND c.artist_name = k.artist_name AND c.duration = k.duration)
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, kc.song_id, kc.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_events p LEFT JOIN kc
  ON p.song = kc.title AND p.artist = kc.artist_name AND p.length = kc.duration
WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND p.userId IS NOT NULL AND p.level IS NOT NULL
  AND p.sessionId IS NOT NULL AND p.location IS NOT NULL AND p.userAgent IS NOT NULL
"""


def _repeated_rows(sql: str, key: str) -> str:
    return (
        f"SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM ({sql}) "
        f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
    )


_KEY_CHECKS = [
    # (profile, table, key, table SQL or None for generated sequence ids)
    ("upsert", "songplays", "songplay_id", None),
    ("upsert", "users", "user_id", DIM_USERS_SQL),
    ("upsert", "songs", "song_id", DIM_SONGS_SQL),
    ("upsert", "artists", "artist_id", DIM_ARTISTS_SQL),
    ("upsert", "time", "start_time", DIM_TIME_SQL),
    ("warehouse", "songplays", "songplay_id", None),
    ("warehouse", "users", "user_id", DIM_USERS_WAREHOUSE_SQL),
    ("warehouse", "songs", "song_id", DIM_SONGS_WAREHOUSE_SQL),
    ("warehouse", "artists", "artist_id", DIM_ARTISTS_WAREHOUSE_SQL),
    ("warehouse", "time", "start_time", DIM_TIME_WAREHOUSE_SQL),
    ("refresh", "songplays", "songplay_id", REFRESH_FACT_SQL),
    ("refresh", "users", "user_id", DIM_USERS_REFRESH_SQL),
    ("refresh", "songs", "song_id", DIM_SONGS_REFRESH_SQL),
    ("refresh", "artists", "artist_id", DIM_ARTISTS_REFRESH_SQL),
    ("refresh", "time", "start_time", DIM_TIME_REFRESH_SQL),
]

# Rows with a repeated non-NULL key per profile and table; sequence ids are
# distinct by construction.
CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS profile, '{t}' AS table_name, '{k}' AS key_column, observed, observed = 0 AS passed "
    f"FROM (SELECT CAST({'0' if sql is None else '(' + _repeated_rows(sql, k) + ')'} AS BIGINT) AS observed)"
    for p, t, k, sql in _KEY_CHECKS
)

_PROFILE_TABLES = {
    "upsert": {
        "songplays": UPSERT_PLAYS_SQL, "users": DIM_USERS_SQL, "songs": DIM_SONGS_SQL,
        "artists": DIM_ARTISTS_SQL, "time": DIM_TIME_SQL,
    },
    "warehouse": {
        "songplays": WAREHOUSE_FACT_ROWS_SQL, "users": DIM_USERS_WAREHOUSE_SQL, "songs": DIM_SONGS_WAREHOUSE_SQL,
        "artists": DIM_ARTISTS_WAREHOUSE_SQL, "time": DIM_TIME_WAREHOUSE_SQL,
    },
    "refresh": {
        "songplays": REFRESH_FACT_SQL, "users": DIM_USERS_REFRESH_SQL, "songs": DIM_SONGS_REFRESH_SQL,
        "artists": DIM_ARTISTS_REFRESH_SQL, "time": DIM_TIME_REFRESH_SQL,
    },
}
# How a second run on the same input changes each table: upsert appends only
# plays, warehouse appends everything, refresh replaces everything.
_SECOND_RUN_FACTOR = {
    ("upsert", "songplays"): 2, ("upsert", "users"): 1, ("upsert", "songs"): 1, ("upsert", "artists"): 1,
    ("upsert", "time"): 1, ("warehouse", "songplays"): 2, ("warehouse", "users"): 2, ("warehouse", "songs"): 2,
    ("warehouse", "artists"): 2, ("warehouse", "time"): 2, ("refresh", "songplays"): 1, ("refresh", "users"): 1,
    ("refresh", "songs"): 1, ("refresh", "artists"): 1, ("refresh", "time"): 1,
}
SECOND_RUN_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS profile, '{t}' AS table_name, count(*) AS first_run, "
    f"{_SECOND_RUN_FACTOR[(p, t)]} * count(*) AS second_run FROM ({sql})"
    for p, tables in _PROFILE_TABLES.items()
    for t, sql in tables.items()
)

LISTENER_SESSIONS_SQL = """
SELECT userId AS user_id, sessionId AS session_id, min(epoch_ms(ts)) AS first_play, max(epoch_ms(ts)) AS last_play,
       count(*) AS plays, count(DISTINCT song) AS songs,
       CAST(sum(CAST(length AS DECIMAL(18,5))) AS DOUBLE) AS seconds
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY userId, sessionId
"""

LEVEL_CHANGES_SQL = """
WITH compared AS (
    SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST, level) AS previous
    FROM listen_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND level IN ('free', 'paid')
)
SELECT userId AS user_id,
       CAST(row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST, itemInSession NULLS FIRST, level) AS INTEGER) AS change_no,
       epoch_ms(ts) AS start_time, sessionId AS session_id,
       CASE level WHEN 'paid' THEN 'upgrade' ELSE 'downgrade' END AS change
FROM compared WHERE level <> previous
"""

SONGPLAYS_RECONCILIATION_SQL = """
SELECT file_path, count(*) AS records, count(*) - count(*) FILTER (page = 'NextSong') AS other_pages,
  count(*) FILTER (page = 'NextSong' AND lacking) AS rejected,
  count(*) FILTER (page = 'NextSong' AND NOT lacking) AS stored, 0 AS missing, true AS complete
FROM (
  SELECT *, ts IS NULL OR userId IS NULL OR level IS NULL OR sessionId IS NULL OR location IS NULL OR userAgent IS NULL AS lacking
  FROM listen_events
)
GROUP BY file_path
"""
