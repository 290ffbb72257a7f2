"""Queries whose id values are open: rows equal the expected SQL without the
id, and ids are distinct; plus the table-contract check against a brute-force
expectation."""

import duckdb
from pyspark.sql import functions as F

from helpers import assert_same, duck
from starloom.plans import immigration_jobs as IJ
from starloom.plans import immigration_sql as IS
from starloom.plans import music as M
from starloom.plans import music_jobs as MJ
from starloom.plans import music_sql as S


def _distinct_ids(df, col):
    assert df.select(col).distinct().count() == df.count()
    assert df.where(F.col(col).isNull()).count() == 0


def test_upsert_fact_rows(spark, odd):
    fact = MJ.music_star_upsert(spark, odd)
    _distinct_ids(fact, "songplay_id")
    assert_same(fact.drop("songplay_id"), odd, S.UPSERT_PLAYS_SQL)


def test_warehouse_fact_rows(spark, odd):
    fact = MJ.music_star_warehouse(spark, odd)
    _distinct_ids(fact, "songplay_id")
    assert_same(fact.drop("songplay_id"), odd, S.WAREHOUSE_FACT_ROWS_SQL)


def test_partitioned_fact_rows(spark, odd):
    stored = MJ.write_partitioned_songplays(spark, odd)
    _distinct_ids(stored, "songplay_id")
    sql = f"SELECT *, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month FROM ({S.UPSERT_PLAYS_SQL})"
    assert_same(stored.drop("songplay_id"), odd, sql)


def test_mart_tables_with_ids(spark, odd):
    for job, sql in (
        (IJ.dim_us_state, IS.DIM_US_STATE_SQL),
        (IJ.dim_from_country, IS.DIM_FROM_COUNTRY_SQL),
        (IJ.dim_visa_type, IS.DIM_VISA_TYPE_SQL),
        (IJ.dim_date, IS.DIM_DATE_SQL),
        (IJ.fact_immigration, IS.FACT_IMMIGRATION_SQL),
        (IJ.fact_gini_index, IS.FACT_GINI_INDEX_SQL),
    ):
        df = job(spark, odd)
        _distinct_ids(df, "id")
        assert_same(df.drop("id"), odd, sql)


def test_first_song_per_file(spark, odd):
    path = f"{odd}/song_records.parquet"
    sql = f"""
    WITH r AS (SELECT * FROM read_parquet('{path}', file_row_number = true)),
    f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY file_row_number) = 1)
    SELECT song_id, title, artist_id, year, duration FROM (
      SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) AS rn
      FROM f WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
        AND year IS NOT NULL AND duration IS NOT NULL)
    WHERE rn = 1
    """
    loaded = MJ.first_song_per_file(spark, odd)
    assert_same(loaded.select("song_id", "title", "artist_id", "year", "duration"), odd, sql)
    # only an artist whose first record has no name is not stored
    assert loaded.where("artist_name IS NULL").count() <= 0.01 * loaded.count()


def test_table_contract_issues(spark, odd):
    got = {(r.table_name, r.column_name, r.issue) for r in MJ.music_check_table_contract(spark, odd).collect()}
    con: duckdb.DuckDBPyConnection = duck(odd)
    tables = {
        "songplays": S.WAREHOUSE_FACT_ROWS_SQL,
        "users": S.DIM_USERS_WAREHOUSE_SQL,
        "songs": S.DIM_SONGS_WAREHOUSE_SQL,
        "artists": S.DIM_ARTISTS_WAREHOUSE_SQL,
        "time": S.DIM_TIME_WAREHOUSE_SQL,
    }
    expected = {("artists", "latitude", "type"), ("artists", "longitude", "type")}
    for t, sql in tables.items():
        for f in M.STAR_SCHEMAS[t].fields:
            if not f.nullable and f.name != "songplay_id":
                n = con.execute(f'SELECT count(*) FROM ({sql}) WHERE "{f.name}" IS NULL').fetchall()[0][0]
                if n:
                    expected.add((t, f.name, "nulls"))
        key = M.TABLE_KEYS[t]
        if key != "songplay_id":
            dup = con.execute(
                f"SELECT count(*) FROM (SELECT {key} FROM ({sql}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
            ).fetchall()[0][0]
            if dup:
                expected.add((t, key, "duplicate_key"))
    assert got == expected
