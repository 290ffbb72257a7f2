"""Expected-result SQL (DuckDB dialect) stating what the visitor analyses return."""

from starloom.plans.immigration_sql import (
    CLEAN_ARRIVALS_SQL,
    CLEAN_COUNTRY_MAPPING_SQL,
    DIM_FROM_COUNTRY_SQL,
    FACT_GINI_INDEX_SQL,
)


def _known(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def _date(column: str) -> str:
    """A day number since 1960 as a date, if a date can hold it."""
    return (
        f"CASE WHEN NOT isnan({column}) AND trunc({column}) BETWEEN -715509 AND 2936549 "
        f"THEN DATE '1960-01-01' + CAST(trunc({column}) AS INTEGER) END"
    )


_DOUBLES = ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir", "i94visa", '"count"', "biryear", "admnum")
# Cleaned arrivals without exact repeats, NaN as NULL.
_RECORDS_SQL = f"SELECT DISTINCT * REPLACE ({', '.join(f'{_known(c)} AS {c}' for c in _DOUBLES)}) FROM ({CLEAN_ARRIVALS_SQL})"
_STATE_CODE = """CASE WHEN i94addr IS NULL THEN NULL
  WHEN i94addr IN (SELECT code FROM code_labels WHERE domain = 'state') THEN i94addr ELSE '99' END"""

ARRIVALS_DASHBOARD_SQL = f"""
SELECT {_date('arrdate')} AS arrival_date, {_STATE_CODE} AS state_code, count(DISTINCT cicid) AS arrivals,
  count(DISTINCT cicid) FILTER (i94visa = 1) AS business, count(DISTINCT cicid) FILTER (i94visa = 2) AS pleasure,
  count(DISTINCT cicid) FILTER (i94visa = 3) AS student
FROM ({CLEAN_ARRIVALS_SQL}) WHERE cicid IS NOT NULL AND NOT isnan(cicid) GROUP BY 1, 2
"""

VISITORS_PRESENT_SQL = f"""
WITH s AS (SELECT {_STATE_CODE} AS state_code, {_date('arrdate')} AS came, {_date('depdate')} AS went FROM ({_RECORDS_SQL})),
d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY))
SELECT day AS presence_date, state_code, count(*) AS visitors, count(*) FILTER (came = day) AS arrivals,
  count(*) FILTER (went = day) AS departures
FROM s JOIN d ON came <= day AND coalesce(went, day) >= day
WHERE went IS NULL OR went >= came GROUP BY day, state_code
"""

OVERSTAY_REPORT_SQL = f"""
WITH r AS (SELECT i94res AS country_code, {_date('depdate')} AS departed, CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
    THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until FROM ({_RECORDS_SQL}))
SELECT country_code, any_value(country_name) AS country_name, count(*) AS expected_departures,
  count(*) FILTER (departed > until) AS late_departures, count(*) FILTER (departed IS NULL) AS no_departure,
  count(*) FILTER (departed IS NULL OR departed > until) / count(*) AS overstay_rate,
  avg(departed - until) FILTER (departed > until) AS mean_days_late
FROM r LEFT JOIN ({CLEAN_COUNTRY_MAPPING_SQL}) ON country_code = code
WHERE year(until) = 2016 GROUP BY country_code
"""

# The Gini mean in whole tenths, rounded half away from zero, as in the comparison of arrivals and Gini index.
GINI_ARRIVALS_TREND_SQL = f"""
WITH g AS (SELECT country_name, year, sum(CAST(round(index_value * 10) AS BIGINT)) AS s, count(index_value) AS n
           FROM ({FACT_GINI_INDEX_SQL}) GROUP BY country_name, year HAVING count(index_value) > 0),
a AS (SELECT CAST(year({_date('arrdate')}) AS INTEGER) AS year, country_name, i94visa AS visa_type_code, count(cicid) AS arrivals
      FROM ({CLEAN_ARRIVALS_SQL}) LEFT JOIN ({DIM_FROM_COUNTRY_SQL}) ON i94res = country_code
      WHERE NOT isnan(i94visa) GROUP BY ALL),
m AS (SELECT a.*, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10.0 AS gini
      FROM a JOIN g ON upper(a.country_name) = upper(g.country_name) AND a.year = g.year),
r AS (SELECT *, rank() OVER (w ORDER BY arrivals) + (count(*) OVER (PARTITION BY year, visa_type_code, arrivals) - 1) / 2 AS ra,
        rank() OVER (w ORDER BY gini) + (count(*) OVER (PARTITION BY year, visa_type_code, gini) - 1) / 2 AS rg
      FROM m WINDOW w AS (PARTITION BY year, visa_type_code))
SELECT year, visa_type_code, count(*) AS countries, sum(arrivals) AS arrivals,
  CASE WHEN min(arrivals) < max(arrivals) AND min(gini) < max(gini) THEN corr(arrivals, gini) END AS pearson,
  CASE WHEN min(arrivals) < max(arrivals) AND min(gini) < max(gini) THEN corr(ra, rg) END AS spearman
FROM r GROUP BY year, visa_type_code
"""

_CUBE_DIMENSIONS = ("arrival_month", "country_code", "state_code", "visa_type_code")
_CUBE_NAMES = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _CUBE_DIMENSIONS)
ARRIVALS_CUBE_SQL = f"""
WITH records AS (
  SELECT CAST(date_trunc('month', {_date('arrdate')}) AS DATE) AS arrival_month, i94res AS country_code,
    {_STATE_CODE} AS state_code, i94visa AS visa_type_code, i94port, airline
  FROM ({_RECORDS_SQL})
)
SELECT concat_ws(',', {_CUBE_NAMES}) AS grouped_by, {', '.join(_CUBE_DIMENSIONS)},
  count(*) AS arrivals, count(DISTINCT i94port) AS ports, count(DISTINCT airline) AS airlines
FROM records GROUP BY CUBE ({', '.join(_CUBE_DIMENSIONS)})
"""
