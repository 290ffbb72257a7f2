"""Expected-result SQL (DuckDB dialect) stating what the listener analyses return."""

from starloom.plans.music_sql import DIM_ARTISTS_SQL, DIM_USERS_SQL, SONG_CATALOG_SQL

# Plays of the upsert-profile fact with their lowest matching song.
_STAR_PLAYS_SQL = f"""
SELECT p.*, c.song_id, c.artist_id FROM listen_events p LEFT JOIN (
  SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
  FROM ({SONG_CATALOG_SQL}) GROUP BY ALL) c
ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND level IS NOT NULL
  AND sessionId IS NOT NULL AND location IS NOT NULL AND userAgent IS NOT NULL
"""

# All related artists, with the exact lists that a search may fall short of.
RELATED_ARTISTS_EXACT_SQL = f"""
WITH fans AS (SELECT DISTINCT artist_id, userId FROM ({_STAR_PLAYS_SQL}) WHERE artist_id IS NOT NULL),
sizes AS (SELECT artist_id, count(*) AS n FROM fans GROUP BY artist_id),
shared AS (SELECT a.artist_id AS a, b.artist_id AS b, count(*) AS shared
  FROM fans a JOIN fans b ON a.userId = b.userId AND a.artist_id <> b.artist_id GROUP BY ALL HAVING count(*) >= 2)
SELECT a AS artist_id, row_number() OVER (PARTITION BY a ORDER BY shared / (x.n + y.n - shared) DESC, b) AS rank,
  b AS related_artist_id, shared AS shared_listeners, shared / (x.n + y.n - shared) AS similarity
FROM shared JOIN sizes x ON x.artist_id = a JOIN sizes y ON y.artist_id = b
"""

ARTIST_FAN_PROFILES_SQL = f"""
WITH p AS (SELECT * FROM ({_STAR_PLAYS_SQL}) WHERE artist_id IS NOT NULL),
f AS (SELECT DISTINCT p.artist_id, u.* FROM p JOIN ({DIM_USERS_SQL}) u ON p.userId = u.user_id),
places AS (SELECT artist_id, location, row_number() OVER (PARTITION BY artist_id
    ORDER BY count(DISTINCT userId) DESC, location) AS place FROM p GROUP BY artist_id, location)
SELECT a.artist_id, a.name, n.plays, g.fans, g.female_fans, g.male_fans, g.paid_fans, l.location
FROM (SELECT artist_id, count(*) AS plays FROM p GROUP BY artist_id) n
JOIN (SELECT artist_id, count(*) AS fans, count(*) FILTER (gender = 'F') AS female_fans,
        count(*) FILTER (gender = 'M') AS male_fans, count(*) FILTER (level = 'paid') AS paid_fans
      FROM f GROUP BY artist_id) g USING (artist_id)
JOIN places l ON l.artist_id = n.artist_id AND l.place = 1
JOIN ({DIM_ARTISTS_SQL}) a ON a.artist_id = n.artist_id
"""

CATALOGUE_GAPS_SQL = f"""
WITH c AS ({SONG_CATALOG_SQL}),
g AS (SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
      FROM ({_STAR_PLAYS_SQL}) WHERE song_id IS NULL GROUP BY song, artist),
m AS (SELECT g.*,
  (SELECT min(song_id) FROM c WHERE title = song AND artist_name = artist) AS same_name,
  (SELECT min(song_id) FROM c WHERE upper(trim(title)) = upper(trim(song))
     AND upper(trim(artist_name)) = upper(trim(artist))) AS same_spelling FROM g)
SELECT song, artist,
  CASE WHEN same_name IS NOT NULL THEN 'duration' WHEN same_spelling IS NOT NULL THEN 'spelling' ELSE 'absent' END AS reason,
  coalesce(same_name, same_spelling) AS song_id, plays, listeners
FROM m
"""

LISTENER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT userId, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month
           FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL),
c AS (SELECT userId, month, min(month) OVER (PARTITION BY userId) AS cohort_month FROM p),
s AS (SELECT cohort_month, count(DISTINCT userId) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
  count(*) AS listeners, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, month
"""

# Who is scored, and whether they churned; the scores come from a model.
PAID_CHURN_SQL = """
WITH p AS (SELECT * FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND level IN ('free', 'paid')),
last AS (SELECT userId, level, row_number() OVER (PARTITION BY userId
    ORDER BY ts DESC, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, level DESC) AS place
  FROM p WHERE ts < epoch_ms(TIMESTAMP '2021-10-01'))
SELECT userId AS user_id, NOT EXISTS (SELECT 1 FROM p WHERE p.userId = last.userId AND p.level = 'paid'
    AND ts >= epoch_ms(TIMESTAMP '2021-10-01') AND ts < epoch_ms(TIMESTAMP '2021-10-01' + INTERVAL 90 DAY)) AS churned
FROM last WHERE place = 1 AND level = 'paid'
"""
