"""Expected-result SQL (DuckDB dialect) stating what the arrivals-mart queries and
the input profiles return.

Queries run over the input tables registered as views under their own names.
Tables with open id values are stated without their id column.
"""

# Arrival columns kept by cleaning, with whether they are doubles.
_KEPT_ARRIVAL_COLUMNS = (
    ("cicid", True), ("i94yr", True), ("i94mon", True), ("i94cit", True), ("i94res", True),
    ("i94port", False), ("arrdate", True), ("i94mode", True), ("i94addr", False), ("depdate", True),
    ("i94bir", True), ("i94visa", True), ("count", True), ("dtadfile", False), ("visapost", False),
    ("entdepa", False), ("entdepd", False), ("matflag", False), ("biryear", True), ("dtaddto", False),
    ("gender", False), ("airline", False), ("admnum", True), ("fltno", False), ("visatype", False),
)
_ALL_MISSING = " AND ".join(
    f'("{c}" IS NULL OR isnan("{c}"))' if dbl else f'"{c}" IS NULL' for c, dbl in _KEPT_ARRIVAL_COLUMNS
)
_KEPT = ", ".join(f'"{c}"' for c, _ in _KEPT_ARRIVAL_COLUMNS)

# Cleaned arrivals: the 25 used columns, rows with all of them missing dropped.
CLEAN_ARRIVALS_SQL = f"SELECT {_KEPT} FROM arrivals WHERE NOT ({_ALL_MISSING})"

# Country code list without NULL or placeholder labels.
CLEAN_COUNTRY_MAPPING_SQL = """
SELECT code, country_name FROM country_mapping
WHERE country_name IS NOT NULL
  AND NOT starts_with(country_name, 'INVALID')
  AND NOT starts_with(country_name, 'Collapsed')
  AND NOT starts_with(country_name, 'No Country Code')
"""

# City and Gini cleaning when no column reaches 90 percent missing.
CLEAN_CITY_DEMOGRAPHICS_SQL = """
SELECT DISTINCT * FROM city_demographics
WHERE NOT (city IS NULL AND state IS NULL AND (median_age IS NULL OR isnan(median_age))
  AND male_population IS NULL AND female_population IS NULL AND total_population IS NULL
  AND number_of_veterans IS NULL AND foreign_born IS NULL
  AND (average_household_size IS NULL OR isnan(average_household_size))
  AND state_code IS NULL AND race IS NULL AND count IS NULL)
"""
CLEAN_GINI_VALUES_SQL = """
SELECT DISTINCT * FROM gini_values
WHERE NOT (country_name IS NULL AND country_code IS NULL AND year IS NULL
  AND (value IS NULL OR isnan(value)) AND source IS NULL)
"""

DIM_US_STATE_SQL = """
SELECT state, state_code, avg(median_age) AS median_age, avg(total_population) AS total_population,
       avg(average_household_size) AS average_household_size
FROM city_demographics GROUP BY state, state_code
"""

DIM_FROM_COUNTRY_SQL = f"""
WITH c AS (SELECT DISTINCT i94res AS country_code FROM ({CLEAN_ARRIVALS_SQL})),
m AS ({CLEAN_COUNTRY_MAPPING_SQL})
SELECT c.country_code, m.country_name FROM c LEFT JOIN m ON c.country_code = CAST(m.code AS DOUBLE)
"""

DIM_VISA_TYPE_SQL = f"""
SELECT DISTINCT visatype AS visa_type, i94visa AS visa_type_code FROM ({CLEAN_ARRIVALS_SQL})
"""

_SAS_DATE = """CASE WHEN NOT isnan(arrdate) AND trunc(arrdate) BETWEEN -715509 AND 2936549
  THEN DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) END"""

DIM_DATE_SQL = f"""
SELECT arrdate, arrival_date, CAST(day(arrival_date) AS INTEGER) AS day,
       CAST(month(arrival_date) AS INTEGER) AS month, CAST(year(arrival_date) AS INTEGER) AS year,
       CAST(week(arrival_date) AS INTEGER) AS week, CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS weekday
FROM (SELECT arrdate, {_SAS_DATE} AS arrival_date
      FROM (SELECT DISTINCT arrdate FROM ({CLEAN_ARRIVALS_SQL})))
"""

FACT_IMMIGRATION_SQL = f"""
SELECT cicid AS file_id, i94res AS residence_country_code, i94cit AS birth_country_code,
       i94port AS admission_port_code, arrdate, i94addr AS arrival_state_code,
       depdate AS departure_date_sas, i94bir AS applicant_age, biryear AS applicant_birth_year,
       gender AS applicant_gender, i94visa AS visa_type_code, entdepa AS arrival_flag,
       entdepd AS departure_flag, airline, admnum AS admission_number, fltno AS flight_number
FROM ({CLEAN_ARRIVALS_SQL})
"""

FACT_GINI_INDEX_SQL = """
SELECT DISTINCT upper(country_name) AS country_name, year, value AS index_value FROM gini_values
"""

# The arrivals/Gini comparison, written as the plain chain of joins.  The
# Gini mean is computed in whole tenths and rounded half away from zero.
_ARRIVALS_VS_GINI_BASE = f"""
WITH ca AS ({CLEAN_ARRIVALS_SQL}),
dc AS ({DIM_FROM_COUNTRY_SQL}),
dd AS (SELECT DISTINCT arrdate, CAST(year({_SAS_DATE}) AS INTEGER) AS year FROM ca),
g AS (GINI)
SELECT dd.year, dc.country_name, count(ca.cicid) AS application_time,
       sum(CAST(round(g.index_value * 10) AS BIGINT)) AS s, count(g.index_value) AS n
FROM ca LEFT JOIN dc ON ca.i94res = dc.country_code
        LEFT JOIN dd ON ca.arrdate = dd.arrdate
        LEFT JOIN g ON upper(dc.country_name) = upper(g.country_name) AND dd.year = g.year
GROUP BY dd.year, dc.country_name
"""
_ARRIVALS_VS_GINI_TOP = """
SELECT year, country_name, application_time,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10.0 END AS gini_index
FROM ({base})
ORDER BY application_time DESC, year ASC NULLS LAST, country_name ASC NULLS LAST
LIMIT 15
"""
ARRIVALS_VS_GINI_SQL = _ARRIVALS_VS_GINI_TOP.format(
    base=_ARRIVALS_VS_GINI_BASE.replace("GINI", FACT_GINI_INDEX_SQL)
)

# Preaggregated variant: one mean per (country, year).  Rows of a group all
# join the same mean s_y / n_y, so the mean of joined means is s_y / n_y.
ARRIVALS_VS_GINI_PREAGGREGATED_SQL = f"""
WITH ca AS ({CLEAN_ARRIVALS_SQL}),
dc AS ({DIM_FROM_COUNTRY_SQL}),
dd AS (SELECT DISTINCT arrdate, CAST(year({_SAS_DATE}) AS INTEGER) AS year FROM ca),
g AS (SELECT country_name, year, sum(CAST(round(index_value * 10) AS BIGINT)) AS s,
             count(index_value) AS n
      FROM ({FACT_GINI_INDEX_SQL}) GROUP BY country_name, year),
j AS (
  SELECT dd.year, dc.country_name, ca.cicid, g.s, g.n
  FROM ca LEFT JOIN dc ON ca.i94res = dc.country_code
          LEFT JOIN dd ON ca.arrdate = dd.arrdate
          LEFT JOIN g ON upper(dc.country_name) = upper(g.country_name) AND dd.year = g.year),
a AS (
  SELECT year, country_name, count(cicid) AS application_time,
         sum(CASE WHEN n > 0 THEN s END) AS s, sum(CASE WHEN n > 0 THEN n END) AS n
  FROM j GROUP BY year, country_name)
SELECT year, country_name, application_time,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10.0 END AS gini_index
FROM a
ORDER BY application_time DESC, year ASC NULLS LAST, country_name ASC NULLS LAST
LIMIT 15
"""

GINI_RANKING_SQL = """
SELECT CAST(2016 AS INTEGER) AS year, country_name, avg(value) AS value
FROM gini_values WHERE year = 2016 GROUP BY country_name
ORDER BY value DESC NULLS LAST, country_name ASC NULLS LAST LIMIT 15
"""

VISA_CLASSES_SQL = """
SELECT DISTINCT i94visa, visatype FROM arrivals
ORDER BY visatype ASC NULLS FIRST, i94visa ASC NULLS FIRST
"""


def _num_code(x: str) -> str:
    return f"CASE WHEN NOT isnan({x}) AND {x} = floor({x}) THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) END"


DECODE_ARRIVAL_CODES_SQL = f"""
WITH ca AS ({CLEAN_ARRIVALS_SQL}),
l AS (SELECT domain, code, label FROM code_labels),
s AS (
  SELECT ca.cicid, ca.i94res, ca.i94cit, ca.i94port, ca.i94mode, ca.i94visa,
         CASE WHEN ca.i94addr IS NULL THEN NULL
              WHEN ls.code IS NOT NULL THEN ca.i94addr ELSE '99' END AS state_code
  FROM ca LEFT JOIN l ls ON ls.domain = 'state' AND ls.code = ca.i94addr)
SELECT s.cicid, rc.label AS residence_country, bc.label AS birth_country, p.label AS port,
       m.label AS travel_mode, s.state_code, st.label AS state, v.label AS visa_category
FROM s
LEFT JOIN l rc ON rc.domain = 'country' AND rc.code = {_num_code('s.i94res')}
LEFT JOIN l bc ON bc.domain = 'country' AND bc.code = {_num_code('s.i94cit')}
LEFT JOIN l p ON p.domain = 'port' AND p.code = s.i94port
LEFT JOIN l m ON m.domain = 'mode' AND m.code = {_num_code('s.i94mode')}
LEFT JOIN l st ON st.domain = 'state' AND st.code = s.state_code
LEFT JOIN l v ON v.domain = 'visa' AND v.code = {_num_code('s.i94visa')}
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in (
        "listen_events", "song_records", "log_lines", "arrivals",
        "city_demographics", "gini_values", "country_mapping", "code_labels",
    )
)

ARRIVAL_DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT i94res) AS residence_codes, count(DISTINCT i94cit) AS birth_codes,
       count(DISTINCT i94port) AS ports, count(DISTINCT i94addr) AS states,
       count(DISTINCT visatype) AS visa_classes,
       (SELECT count(*) FROM (SELECT DISTINCT i94visa, visatype FROM arrivals
                              WHERE i94visa IS NOT NULL AND visatype IS NOT NULL)) AS visa_pairs
FROM arrivals
"""

ARRIVAL_PERIOD_RANGES_SQL = """
SELECT min(i94yr) AS min_year, max(i94yr) AS max_year, min(i94mon) AS min_month,
       max(i94mon) AS max_month, min(arrdate) AS min_arrdate, max(arrdate) AS max_arrdate
FROM arrivals
"""

_ARRIVAL_COLUMNS = (
    ("cicid", True), ("i94yr", True), ("i94mon", True), ("i94cit", True), ("i94res", True),
    ("i94port", False), ("arrdate", True), ("i94mode", True), ("i94addr", False), ("depdate", True),
    ("i94bir", True), ("i94visa", True), ("count", True), ("dtadfile", False), ("visapost", False),
    ("occup", False), ("entdepa", False), ("entdepd", False), ("entdepu", False), ("matflag", False),
    ("biryear", True), ("dtaddto", False), ("gender", False), ("insnum", False), ("airline", False),
    ("admnum", True), ("fltno", False), ("visatype", False),
)
SPARSE_COLUMN_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "{c}" IS NULL{f' OR isnan("{c}")' if dbl else ''}) AS missing,
       count(*) > 0 AND 100 * count(*) FILTER (WHERE "{c}" IS NULL{f' OR isnan("{c}")' if dbl else ''})
           >= 90 * count(*) AS dropped
FROM arrivals"""
    for c, dbl in _ARRIVAL_COLUMNS
)

CITY_STATE_COUNTS_SQL = """
SELECT count(DISTINCT state_code) AS state_codes, count(DISTINCT state) AS states FROM city_demographics
"""

WRITE_READ_PARQUET_SQL = CLEAN_ARRIVALS_SQL

INCREMENTAL_ARRIVALS_MONTH_SQL = f"""
SELECT * EXCLUDE (i94yr, i94mon), CAST(i94yr AS INTEGER) AS year, CAST(i94mon AS INTEGER) AS month FROM (
  SELECT cicid AS file_id, i94res AS residence_country_code, i94cit AS birth_country_code,
         i94port AS admission_port_code, arrdate, i94addr AS arrival_state_code,
         depdate AS departure_date_sas, i94bir AS applicant_age, biryear AS applicant_birth_year,
         gender AS applicant_gender, i94visa AS visa_type_code, entdepa AS arrival_flag,
         entdepd AS departure_flag, airline, admnum AS admission_number, fltno AS flight_number, i94yr, i94mon
  FROM ({CLEAN_ARRIVALS_SQL})
  WHERE i94yr = 2016 AND i94mon IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12))
"""

SCAN_CITY_CSV_SQL = """
SELECT city, state, median_age, CAST(male_population AS INTEGER) AS male_population,
       CAST(female_population AS INTEGER) AS female_population,
       CAST(total_population AS INTEGER) AS total_population,
       CAST(number_of_veterans AS INTEGER) AS number_of_veterans, CAST(foreign_born AS INTEGER) AS foreign_born,
       average_household_size, state_code, race, CAST(count AS INTEGER) AS count
FROM city_demographics
"""

ARRIVALS_BY_STATE_SQL = f"""
WITH a AS (SELECT i94addr AS state_code, count(*) AS arrivals FROM ({CLEAN_ARRIVALS_SQL})
           WHERE i94addr IS NOT NULL GROUP BY i94addr),
s AS (SELECT * FROM ({DIM_US_STATE_SQL})
      QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY state NULLS FIRST) = 1)
SELECT a.state_code, s.state, a.arrivals, s.median_age, s.total_population, s.average_household_size
FROM a LEFT JOIN s ON a.state_code = s.state_code
ORDER BY a.arrivals DESC, a.state_code ASC
"""


def _repeated_rows(sql: str, keys: str) -> str:
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys.split(", "))
    return (
        f"SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM (SELECT count(*) AS c FROM ({sql}) "
        f"WHERE {cond} GROUP BY {keys} HAVING count(*) > 1)"
    )


_MART = (
    ("dim_us_state", DIM_US_STATE_SQL),
    ("dim_from_country", DIM_FROM_COUNTRY_SQL),
    ("dim_visa_type", DIM_VISA_TYPE_SQL),
    ("dim_date", DIM_DATE_SQL),
    ("fact_immigration", FACT_IMMIGRATION_SQL),
    ("fact_gini_index", FACT_GINI_INDEX_SQL),
)

# The mart's quality report: row counts, distinct ids (by construction) and
# repeated (country, year) pairs of the Gini fact.
IMMIGRATION_MART_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'non_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM ({sql})" for t, sql in _MART]
    + [f"SELECT '{t}', 'unique_id', CAST(0 AS BIGINT), true" for t, _ in _MART]
    + [
        "SELECT 'fact_gini_index', 'unique_country_year', o, o = 0 FROM ("
        + _repeated_rows(FACT_GINI_INDEX_SQL, "country_name, year")
        + ") AS t(o)"
    ]
)


def _orphans(fact_sql: str, col: str, dim_sql: str, dim_col: str) -> str:
    return (
        f"SELECT count(*) FROM ({fact_sql}) f WHERE f.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM ({dim_sql}) d WHERE d.{dim_col} = f.{col})"
    )


def _foreign_keys_sql() -> str:
    from starloom.plans.music_sql import DIM_ARTISTS_SQL, DIM_SONGS_SQL, DIM_TIME_SQL, DIM_USERS_SQL, UPSERT_PLAYS_SQL

    links = [
        ("fact_immigration", FACT_IMMIGRATION_SQL, "residence_country_code", "dim_from_country", DIM_FROM_COUNTRY_SQL, "country_code"),
        ("fact_immigration", FACT_IMMIGRATION_SQL, "arrdate", "dim_date", DIM_DATE_SQL, "arrdate"),
        ("fact_immigration", FACT_IMMIGRATION_SQL, "arrival_state_code", "dim_us_state", DIM_US_STATE_SQL, "state_code"),
        ("fact_immigration", FACT_IMMIGRATION_SQL, "visa_type_code", "dim_visa_type", DIM_VISA_TYPE_SQL, "visa_type_code"),
        ("music_star_upsert", UPSERT_PLAYS_SQL, "user_id", "dim_users", DIM_USERS_SQL, "user_id"),
        ("music_star_upsert", UPSERT_PLAYS_SQL, "song_id", "dim_songs", DIM_SONGS_SQL, "song_id"),
        ("music_star_upsert", UPSERT_PLAYS_SQL, "artist_id", "dim_artists", DIM_ARTISTS_SQL, "artist_id"),
        ("music_star_upsert", UPSERT_PLAYS_SQL, "start_time", "dim_time", DIM_TIME_SQL, "start_time"),
    ]
    return " UNION ALL ".join(
        f"SELECT '{ft}' AS fact_table, '{c}' AS column_name, '{dt}' AS dimension_table, o AS orphans, o = 0 AS passed "
        f"FROM ({_orphans(fs, c, ds, dc)}) AS t(o)"
        for ft, fs, c, dt, ds, dc in links
    )


# Fact rows whose documented dimension link finds no dimension row.
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

# Rows before and after each cleaning step, when no city or Gini column
# reaches 90 percent missing.
CLEANING_AUDIT_SQL = f"""
SELECT 'arrivals' AS table_name, 'keep_columns' AS step, count(*) AS rows_before, count(*) AS rows_after,
       'occup, entdepu, insnum' AS columns_dropped FROM arrivals
UNION ALL SELECT 'arrivals', 'drop_empty_rows', (SELECT count(*) FROM arrivals),
       (SELECT count(*) FROM ({CLEAN_ARRIVALS_SQL})), ''
UNION ALL SELECT 'country_mapping', 'exclude_prefixes', (SELECT count(*) FROM country_mapping),
       (SELECT count(*) FROM ({CLEAN_COUNTRY_MAPPING_SQL})), ''
UNION ALL SELECT 'city_demographics', 'drop_sparse_columns', count(*), count(*), '' FROM city_demographics
UNION ALL SELECT 'city_demographics', 'drop_empty_rows', (SELECT count(*) FROM city_demographics),
       (SELECT count(*) FROM city_demographics WHERE NOT (city IS NULL AND state IS NULL
         AND (median_age IS NULL OR isnan(median_age)) AND male_population IS NULL AND female_population IS NULL
         AND total_population IS NULL AND number_of_veterans IS NULL AND foreign_born IS NULL
         AND (average_household_size IS NULL OR isnan(average_household_size)) AND state_code IS NULL
         AND race IS NULL AND count IS NULL)), ''
UNION ALL SELECT 'city_demographics', 'drop_duplicate_rows',
       (SELECT count(*) FROM city_demographics WHERE NOT (city IS NULL AND state IS NULL
         AND (median_age IS NULL OR isnan(median_age)) AND male_population IS NULL AND female_population IS NULL
         AND total_population IS NULL AND number_of_veterans IS NULL AND foreign_born IS NULL
         AND (average_household_size IS NULL OR isnan(average_household_size)) AND state_code IS NULL
         AND race IS NULL AND count IS NULL)),
       (SELECT count(*) FROM ({CLEAN_CITY_DEMOGRAPHICS_SQL})), ''
UNION ALL SELECT 'gini_values', 'drop_sparse_columns', count(*), count(*), '' FROM gini_values
UNION ALL SELECT 'gini_values', 'drop_empty_rows', (SELECT count(*) FROM gini_values),
       (SELECT count(*) FROM gini_values WHERE NOT (country_name IS NULL AND country_code IS NULL
         AND year IS NULL AND (value IS NULL OR isnan(value)) AND source IS NULL)), ''
UNION ALL SELECT 'gini_values', 'drop_duplicate_rows',
       (SELECT count(*) FROM gini_values WHERE NOT (country_name IS NULL AND country_code IS NULL
         AND year IS NULL AND (value IS NULL OR isnan(value)) AND source IS NULL)),
       (SELECT count(*) FROM ({CLEAN_GINI_VALUES_SQL})), ''
"""

ARRIVAL_STAY_LENGTH_SQL = f"""
SELECT i94visa AS visa_type_code, i94res AS residence_country_code, count(*) AS arrivals,
       avg(depdate - arrdate) AS avg_days, max(depdate - arrdate) AS max_days
FROM ({CLEAN_ARRIVALS_SQL})
WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND depdate IS NOT NULL AND NOT isnan(depdate)
  AND depdate >= arrdate
GROUP BY i94visa, i94res
"""
