"""Arrivals-mart jobs taking ``(spark, tables_dir)``: cleaning, the six
mart tables, the end-to-end load with its quality report, monthly loads and
the analytical queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import cleaning as C
from starloom.operators.aggregates import first_per_key
from starloom.operators.loads import TableStore
from starloom.operators.quality import check_foreign_keys, check_non_empty, check_unique_key
from starloom.plans import immigration as I
from starloom.plans import music as M
from starloom.plans import profiling as P
from starloom.session import ensure_checkpoint_dir, new_workspace, prepare
from starloom.tables import (
    ARRIVALS,
    CITY_DEMOGRAPHICS,
    CODE_LABELS,
    COUNTRY_MAPPING,
    GINI_VALUES,
    LISTEN_EVENTS,
    SONG_RECORDS,
    read_table,
)

MART_TABLES = ("dim_us_state", "dim_from_country", "dim_visa_type", "dim_date", "fact_immigration", "fact_gini_index")


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def build_mart(arrivals: DataFrame, cities: DataFrame, gini: DataFrame, mapping: DataFrame) -> dict[str, DataFrame]:
    """The six mart tables.  Arrivals and the country list are cleaned here; city
    and Gini inputs are used as given.

    Arrivals are read twice: for the fact, and at once for the distinct codes and
    days from which their three dimensions follow.
    """
    ensure_checkpoint_dir(arrivals.sparkSession)
    seen = C.clean_arrivals(arrivals).select("i94res", "arrdate", "visatype", "i94visa").distinct().checkpoint()
    return {
        "dim_us_state": I.dim_us_state(cities),
        "dim_from_country": I.countries_of(seen, mapping),
        "dim_visa_type": I.visa_types_of(seen),
        "dim_date": I.dates_of(seen),
        "fact_immigration": I.fact_immigration(arrivals),
        "fact_gini_index": I.fact_gini_index(gini),
    }


def immigration_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, model and store the arrivals mart, re-read it and report checks.

    Checks per table: 'non_empty' and 'unique_id'; for the Gini fact also
    'unique_country_year'.  Failed checks are reported, not raised.
    """
    arrivals, cities, gini, mapping = _read(spark, tables_dir, ARRIVALS, CITY_DEMOGRAPHICS, GINI_VALUES, COUNTRY_MAPPING)
    store = TableStore(spark, new_workspace(spark, "immigration_mart"))
    for name, df in build_mart(arrivals, cities, gini, mapping).items():
        store.replace(name, df)
    stored = {name: store.read(name) for name in MART_TABLES}
    parts = [check_non_empty(stored)]
    parts += [check_unique_key(df, name, ["id"], "unique_id") for name, df in stored.items()]
    parts.append(check_unique_key(stored["fact_gini_index"], "fact_gini_index", ["country_name", "year"], "unique_country_year"))
    return reduce(DataFrame.unionByName, parts)


def _one(builder, *names):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return builder(*_read(spark, tables_dir, *names))

    run.__doc__ = builder.__doc__
    return run


dim_us_state = _one(I.dim_us_state, CITY_DEMOGRAPHICS)
dim_from_country = _one(I.dim_from_country, ARRIVALS, COUNTRY_MAPPING)
dim_visa_type = _one(I.dim_visa_type, ARRIVALS)
dim_date = _one(I.dim_date, ARRIVALS)
fact_immigration = _one(I.fact_immigration, ARRIVALS)
fact_gini_index = _one(I.fact_gini_index, GINI_VALUES)
visa_classes = _one(I.visa_classes, ARRIVALS)
decode_arrival_codes = _one(I.decode_arrival_codes, ARRIVALS, CODE_LABELS)
clean_arrivals = _one(C.clean_arrivals, ARRIVALS)
clean_country_mapping = _one(C.clean_country_mapping, COUNTRY_MAPPING)
sparse_column_report = _one(C.sparse_column_report, ARRIVALS)
arrival_distinct_counts = _one(P.arrival_distinct_counts, ARRIVALS)
arrival_period_ranges = _one(P.arrival_period_ranges, ARRIVALS)


def clean_city_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City demographics without sparse columns, empty rows and duplicates."""
    (cities,) = _read(spark, tables_dir, CITY_DEMOGRAPHICS)
    return C.clean_table(cities).df


def clean_gini_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini values without sparse columns, empty rows and duplicates."""
    (gini,) = _read(spark, tables_dir, GINI_VALUES)
    return C.clean_table(gini).df


def gini_ranking(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Countries by mean Gini index in ``year`` (raw input); top 15."""
    (gini,) = _read(spark, tables_dir, GINI_VALUES)
    return I.gini_ranking(gini, year)


def _arrivals_vs_gini(spark: SparkSession, tables_dir: str, preaggregate: bool) -> DataFrame:
    arrivals, gini, mapping = _read(spark, tables_dir, ARRIVALS, GINI_VALUES, COUNTRY_MAPPING)
    # One scan of arrivals: reduce to (country code, day) counts, checkpoint
    # that small table, and derive both dimensions from it.
    ensure_checkpoint_dir(spark)
    reduced = I.reduce_arrivals(I.fact_rows(C.clean_arrivals(arrivals))).checkpoint(eager=True)
    countries, dates = I.dims_of_reduced(reduced, mapping)
    gini_rows = gini.select(F.upper("country_name").alias("country_name"), "year", F.col("value").alias("index_value")).distinct()
    return I.arrivals_vs_gini_reduced(reduced, countries, dates, gini_rows, preaggregate=preaggregate)


def arrivals_vs_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per year and residence country against the mean Gini index; top 15."""
    return _arrivals_vs_gini(spark, tables_dir, preaggregate=False)


def arrivals_vs_gini_preaggregated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``arrivals_vs_gini`` with Gini values averaged per country and year first."""
    return _arrivals_vs_gini(spark, tables_dir, preaggregate=True)


def arrivals_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per arrival state code with the state's demographics, most arrivals first.

    Cleaned arrivals are counted per state code before the join.  A code that
    the cities list under several state names takes the first name by alphabet.
    """
    arrivals, cities = _read(spark, tables_dir, ARRIVALS, CITY_DEMOGRAPHICS)
    per_state = C.clean_arrivals(arrivals).where(F.col("i94addr").isNotNull()).groupBy(
        F.col("i94addr").alias("state_code")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    figures = ("median_age", "total_population", "average_household_size")
    states = first_per_key(I.dim_us_state(cities).select("state_code", "state", *figures), ["state_code"], ["state", *figures])
    out = per_state.join(states, "state_code", "left").select("state_code", "state", "arrivals", *figures)
    return out.orderBy(F.col("arrivals").desc(), F.col("state_code").asc())


def arrival_stay_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between arrival and departure per visa category and residence
    country, over cleaned arrivals with both days known and the departure
    not before the arrival: arrivals counted, mean and longest stay."""
    (arrivals,) = _read(spark, tables_dir, ARRIVALS)
    a = C.clean_arrivals(arrivals)
    known = F.col("arrdate").isNotNull() & ~F.isnan("arrdate") & F.col("depdate").isNotNull() & ~F.isnan("depdate")
    stays = a.where(known & (F.col("depdate") >= F.col("arrdate"))).select(
        F.col("i94visa").alias("visa_type_code"),
        F.col("i94res").alias("residence_country_code"),
        (F.col("depdate") - F.col("arrdate")).alias("days"),
    )
    return stays.groupBy("visa_type_code", "residence_country_code").agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days")
    )


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every input table."""
    prepare(spark)
    return P.table_row_counts(spark, tables_dir)


def city_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct states and state codes, by SQL over a registered view."""
    (cities,) = _read(spark, tables_dir, CITY_DEMOGRAPHICS)
    return P.city_state_counts(spark, cities)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after every cleaning step of the mart's inputs."""
    arrivals, mapping, cities, gini = _read(spark, tables_dir, ARRIVALS, COUNTRY_MAPPING, CITY_DEMOGRAPHICS, GINI_VALUES)
    kept = C.keep_arrival_columns(arrivals)
    a = kept.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~C.all_missing(kept)).alias("non_empty")
    ).first()
    m = mapping.agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
    m_after = C.clean_country_mapping(mapping).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    rows = [
        ("arrivals", "keep_columns", a["rows"], a["rows"], ", ".join(C.ARRIVAL_UNUSED_COLUMNS)),
        ("arrivals", "drop_empty_rows", a["rows"], a["non_empty"], ""),
        ("country_mapping", "exclude_prefixes", m, m_after, ""),
    ]
    for name, df in ((CITY_DEMOGRAPHICS, cities), (GINI_VALUES, gini)):
        rows += [(name, *step) for step in C.clean_table(df).steps]
    return spark.createDataFrame(
        rows, "table_name string, step string, rows_before bigint, rows_after bigint, columns_dropped string"
    )


def write_read_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned arrivals as a named Parquet table (replacing it; twice),
    then read the written files back."""
    (arrivals,) = _read(spark, tables_dir, ARRIVALS)
    store = TableStore(spark, new_workspace(spark, "write_read_parquet"))
    cleaned = C.clean_arrivals(arrivals)
    for _ in range(2):
        store.replace("arrivals_clean", cleaned)
    return store.read("arrivals_clean")


def load_arrivals_month(store: TableStore, arrivals: DataFrame, year: int, month: int, table: str = "fact_immigration") -> None:
    """Clean and shape one month of arrivals; replace its partition, also by nothing if the month has no rows."""
    rows = arrivals.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    store.overwrite_partition(table, {"year": year, "month": month}, I.fact_rows(C.clean_arrivals(rows)))


def incremental_arrivals_month(spark: SparkSession, tables_dir: str, year: int = 2016, months=(*range(1, 13), 4)) -> DataFrame:
    """Load arrivals month by month into a fact partitioned by year and month."""
    (arrivals,) = _read(spark, tables_dir, ARRIVALS)
    store = TableStore(spark, new_workspace(spark, "incremental_arrivals_month"))
    sample = I.fact_rows(C.clean_arrivals(arrivals)).schema
    schema = T.StructType(
        list(sample.fields) + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    )
    store.create("fact_immigration", schema, partition_by=["year", "month"])
    for month in months:
        load_arrivals_month(store, arrivals, year, month)
    return store.read("fact_immigration").select(*[f.name for f in schema.fields])


def check_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose documented dimension link finds no row, in both marts."""
    arrivals, mapping, cities, events, records = _read(
        spark, tables_dir, ARRIVALS, COUNTRY_MAPPING, CITY_DEMOGRAPHICS, LISTEN_EVENTS, SONG_RECORDS
    )
    fact = I.fact_immigration(arrivals)
    star = M.dimensions("upsert", events, records)
    sp = M.songplays_upsert_rows(events, M.song_catalog(star["songs"], star["artists"]))
    return check_foreign_keys(
        [
            ("fact_immigration", fact, "residence_country_code", "dim_from_country", I.dim_from_country(arrivals, mapping), "country_code"),
            ("fact_immigration", fact, "arrdate", "dim_date", I.dim_date(arrivals), "arrdate"),
            ("fact_immigration", fact, "arrival_state_code", "dim_us_state", I.dim_us_state(cities), "state_code"),
            ("fact_immigration", fact, "visa_type_code", "dim_visa_type", I.dim_visa_type(arrivals), "visa_type_code"),
            ("music_star_upsert", sp, "user_id", "dim_users", star["users"], "user_id"),
            ("music_star_upsert", sp, "song_id", "dim_songs", star["songs"], "song_id"),
            ("music_star_upsert", sp, "artist_id", "dim_artists", star["artists"], "artist_id"),
            ("music_star_upsert", sp, "start_time", "dim_time", star["time"], "start_time"),
        ]
    )
