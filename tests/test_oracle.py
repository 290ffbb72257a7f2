"""Spark results equal the expected-result SQL run by DuckDB over the same tables."""

import pytest

from helpers import assert_same
from starloom.operators import cleaning as C
from starloom.plans import immigration as I
from starloom.plans import immigration_sql as IS
from starloom.plans import music as M
from starloom.plans import music_sql as MS
from starloom.plans import profiling as P
from starloom.tables import read_table

MUSIC = {
    "dim_songs": (lambda ev, rec: M.songs_upsert(rec), MS.DIM_SONGS_SQL),
    "dim_artists": (lambda ev, rec: M.artists_upsert(rec), MS.DIM_ARTISTS_SQL),
    "dim_users": (lambda ev, rec: M.users_upsert(ev), MS.DIM_USERS_SQL),
    "dim_time": (lambda ev, rec: M.time_upsert(ev), MS.DIM_TIME_SQL),
    "dim_time_warehouse": (lambda ev, rec: M.time_warehouse(ev), MS.DIM_TIME_WAREHOUSE_SQL),
    "dim_users_warehouse": (lambda ev, rec: M.users_warehouse(ev), MS.DIM_USERS_WAREHOUSE_SQL),
    "dim_users_refresh": (lambda ev, rec: M.users_refresh(ev), MS.DIM_USERS_REFRESH_SQL),
    "dim_songs_warehouse": (lambda ev, rec: M.songs_warehouse(rec), MS.DIM_SONGS_WAREHOUSE_SQL),
    "dim_songs_refresh": (lambda ev, rec: M.songs_refresh(rec), MS.DIM_SONGS_REFRESH_SQL),
    "dim_artists_warehouse": (lambda ev, rec: M.artists_warehouse(rec), MS.DIM_ARTISTS_WAREHOUSE_SQL),
    "dim_artists_refresh": (lambda ev, rec: M.artists_refresh(rec), MS.DIM_ARTISTS_REFRESH_SQL),
    "song_catalog": (lambda ev, rec: M.song_catalog(M.songs_upsert(rec), M.artists_upsert(rec)), MS.SONG_CATALOG_SQL),
    "match_plays_first": (lambda ev, rec: M.match_plays_first(ev, rec), MS.MATCH_PLAYS_FIRST_SQL),
}


@pytest.mark.parametrize("name", sorted(MUSIC))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_music_builders(spark, name, which, sf001, odd):
    d = sf001 if which == "sf0.01" else odd
    build, sql = MUSIC[name]
    df = build(read_table(spark, d, "listen_events"), read_table(spark, d, "song_records"))
    assert_same(df, d, sql)


def _imm_cases(spark, d):
    def r(n):
        return read_table(spark, d, n)

    arr, cm, city, gini, cl = r("arrivals"), r("country_mapping"), r("city_demographics"), r("gini_values"), r("code_labels")
    fact, dd, fg = I.fact_immigration(arr), I.dim_date(arr), I.fact_gini_index(gini)

    def dc():
        return I.dim_from_country(arr, cm)

    return {
        "clean_arrivals": lambda: (C.clean_arrivals(arr), IS.CLEAN_ARRIVALS_SQL, False),
        "clean_country_mapping": lambda: (C.clean_country_mapping(cm), IS.CLEAN_COUNTRY_MAPPING_SQL, False),
        "clean_city": lambda: (C.clean_table(city).df, IS.CLEAN_CITY_DEMOGRAPHICS_SQL, False),
        "clean_gini": lambda: (C.clean_table(gini).df, IS.CLEAN_GINI_VALUES_SQL, False),
        "dim_us_state": lambda: (I.dim_us_state(city).drop("id"), IS.DIM_US_STATE_SQL, False),
        "dim_from_country": lambda: (dc().drop("id"), IS.DIM_FROM_COUNTRY_SQL, False),
        "dim_visa_type": lambda: (I.dim_visa_type(arr).drop("id"), IS.DIM_VISA_TYPE_SQL, False),
        "dim_date": lambda: (dd.drop("id"), IS.DIM_DATE_SQL, False),
        "fact_immigration": lambda: (fact.drop("id"), IS.FACT_IMMIGRATION_SQL, False),
        "fact_gini_index": lambda: (fg.drop("id"), IS.FACT_GINI_INDEX_SQL, False),
        "arrivals_vs_gini": lambda: (I.arrivals_vs_gini(fact, dc(), dd, fg), IS.ARRIVALS_VS_GINI_SQL, True),
        "arrivals_vs_gini_pre": lambda: (
            I.arrivals_vs_gini(fact, dc(), dd, fg, preaggregate=True),
            IS.ARRIVALS_VS_GINI_PREAGGREGATED_SQL,
            True,
        ),
        "gini_ranking": lambda: (I.gini_ranking(gini), IS.GINI_RANKING_SQL, True),
        "visa_classes": lambda: (I.visa_classes(arr), IS.VISA_CLASSES_SQL, True),
        "decode": lambda: (I.decode_arrival_codes(arr, cl), IS.DECODE_ARRIVAL_CODES_SQL, False),
        "row_counts": lambda: (P.table_row_counts(spark, d), IS.TABLE_ROW_COUNTS_SQL, False),
        "distinct": lambda: (P.arrival_distinct_counts(arr), IS.ARRIVAL_DISTINCT_COUNTS_SQL, False),
        "ranges": lambda: (P.arrival_period_ranges(arr), IS.ARRIVAL_PERIOD_RANGES_SQL, False),
        "sparse": lambda: (C.sparse_column_report(arr), IS.SPARSE_COLUMN_REPORT_SQL, False),
        "city_states": lambda: (P.city_state_counts(spark, city), IS.CITY_STATE_COUNTS_SQL, False),
    }


IMM_NAMES = [
    "clean_arrivals", "clean_country_mapping", "clean_city", "clean_gini", "dim_us_state", "dim_from_country",
    "dim_visa_type", "dim_date", "fact_immigration", "fact_gini_index", "arrivals_vs_gini", "arrivals_vs_gini_pre",
    "gini_ranking", "visa_classes", "decode", "row_counts", "distinct", "ranges", "sparse", "city_states",
]


@pytest.mark.parametrize("name", IMM_NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_arrivals_mart(spark, name, which, sf001, odd):
    d = sf001 if which == "sf0.01" else odd
    df, sql, ordered = _imm_cases(spark, d)[name]()
    assert_same(df, d, sql, ordered)


def test_arrivals_vs_gini_single_scan_job(spark, sf001):
    from starloom.plans import immigration_jobs as J

    assert_same(J.arrivals_vs_gini(spark, sf001), sf001, IS.ARRIVALS_VS_GINI_SQL, ordered=True)
    assert_same(J.arrivals_vs_gini_preaggregated(spark, sf001), sf001, IS.ARRIVALS_VS_GINI_PREAGGREGATED_SQL, ordered=True)


def test_sql_over_a_view_named_with_spaces(spark, sf001):
    cities = read_table(spark, sf001, "city_demographics")
    df = P.city_state_counts(spark, cities, view="us cities demographics")
    assert_same(df, sf001, IS.CITY_STATE_COUNTS_SQL)
