"""The arrivals mart: arrivals and Gini-index facts, four dimensions, and
the analytical queries over them.

Inputs are the arrival records (SAS variable names), city demographics, the
Gini index by country and year, the residence-country code list and the code
lists of the arrival file.  Builders are DataFrame -> DataFrame functions;
ids are distinct bigints produced without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import unique_ids
from starloom.functions.time import calendar_parts, sas_date
from starloom.operators.cleaning import clean_arrivals, clean_country_mapping
from starloom.operators.joins import bounded_broadcast

# Arrival columns of the fact, with their names in the mart.
FACT_IMMIGRATION_COLUMNS = (
    ("cicid", "file_id"),
    ("i94res", "residence_country_code"),
    ("i94cit", "birth_country_code"),
    ("i94port", "admission_port_code"),
    ("arrdate", "arrdate"),
    ("i94addr", "arrival_state_code"),
    ("depdate", "departure_date_sas"),
    ("i94bir", "applicant_age"),
    ("biryear", "applicant_birth_year"),
    ("gender", "applicant_gender"),
    ("i94visa", "visa_type_code"),
    ("entdepa", "arrival_flag"),
    ("entdepd", "departure_flag"),
    ("airline", "airline"),
    ("admnum", "admission_number"),
    ("fltno", "flight_number"),
)

# Code used for a state code that the state list does not hold.
OTHER_STATE_CODE = "99"

# Largest Gini table, in rows, that the arrivals query broadcasts.
DIMENSION_BROADCAST_ROWS = 1_000_000


# ------------------------------------------------------------ dimensions --
def dim_us_state(cities: DataFrame) -> DataFrame:
    """Per (state, state_code): means of median age, population and household
    size over the city rows (every race row counts)."""
    out = cities.groupBy("state", "state_code").agg(
        F.avg("median_age").alias("median_age"),
        F.avg("total_population").alias("total_population"),
        F.avg("average_household_size").alias("average_household_size"),
    )
    return unique_ids(out)


def dim_from_country(arrivals: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each residence code seen in cleaned arrivals, named from the cleaned
    code list (NULL for unknown, placeholder, NULL or NaN codes)."""
    return countries_of(clean_arrivals(arrivals), mapping)


def countries_of(cleaned: DataFrame, mapping: DataFrame) -> DataFrame:
    """``dim_from_country`` of arrivals already cleaned, of which it needs only i94res."""
    codes = cleaned.select(F.col("i94res").alias("country_code")).distinct()
    names = bounded_broadcast(clean_country_mapping(mapping).select("code", "country_name"))
    named = codes.join(names, codes["country_code"] == names["code"].cast("double"), "left")
    return unique_ids(named.select("country_code", "country_name"))


def dim_visa_type(arrivals: DataFrame) -> DataFrame:
    """Distinct (admission class, visa category) pairs of cleaned arrivals."""
    return visa_types_of(clean_arrivals(arrivals))


def visa_types_of(cleaned: DataFrame) -> DataFrame:
    """``dim_visa_type`` of arrivals already cleaned, of which it needs only the pairs."""
    pairs = cleaned.select(
        F.col("visatype").alias("visa_type"), F.col("i94visa").alias("visa_type_code")
    )
    return unique_ids(pairs.distinct())


def dim_date(arrivals: DataFrame) -> DataFrame:
    """Each arrival day number of cleaned arrivals with its date and calendar
    parts (weekday Sunday = 1)."""
    return dates_of(clean_arrivals(arrivals))


def dates_of(cleaned: DataFrame) -> DataFrame:
    """``dim_date`` of arrivals already cleaned, of which it needs only arrdate."""
    days = cleaned.select("arrdate").distinct()
    dated = days.withColumn("arrival_date", sas_date("arrdate"))
    parts = calendar_parts("arrival_date", "sunday1")
    out = dated.select(
        "arrdate",
        "arrival_date",
        parts["day"].alias("day"),
        parts["month"].alias("month"),
        parts["year"].alias("year"),
        parts["week"].alias("week"),
        parts["weekday"].alias("weekday"),
    )
    return unique_ids(out)


def fact_rows(cleaned: DataFrame) -> DataFrame:
    """The fact's sixteen renamed columns of cleaned arrival rows."""
    return cleaned.select(*[F.col(src).alias(dst) for src, dst in FACT_IMMIGRATION_COLUMNS])


def fact_immigration(arrivals: DataFrame) -> DataFrame:
    """Every cleaned arrival record, sixteen columns renamed, plus an id."""
    return unique_ids(fact_rows(clean_arrivals(arrivals)))


def fact_gini_index(gini: DataFrame) -> DataFrame:
    """Distinct (upper-cased country, year, value) of the raw Gini input."""
    rows = gini.select(
        F.upper("country_name").alias("country_name"),
        "year",
        F.col("value").alias("index_value"),
    ).distinct()
    return unique_ids(rows)


# --------------------------------------------------------------- queries --
def _tenths(x: str) -> Column:
    """A value written with one decimal, as a whole number of tenths."""
    return F.round(F.col(x) * 10).try_cast("decimal(38,0)")


def _rounded_tenths_mean(total: Column, n: Column) -> Column:
    """``total / n`` tenths rounded to a whole tenth, halves away from zero,
    in exact integer arithmetic; returned as a double with one decimal."""
    q = F.floor((2 * F.abs(total) + n) / (2 * n))
    return F.when(n > 0, F.signum(total) * q / 10.0).cast("double")


def reduce_arrivals(fact: DataFrame, *by: str) -> DataFrame:
    """Fact rows reduced to one row per (residence code, arrival day and ``by``)
    with their row count and non-NULL id count; a partial aggregation, so even a
    country holding a large share of arrivals is combined map-side."""
    return fact.groupBy("residence_country_code", "arrdate", *by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("file_id").alias("n_ids")
    )


def dims_of_reduced(reduced: DataFrame, mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The country and date dimensions restricted to what ``reduced`` holds
    (same rows as ``dim_from_country`` and ``dim_date``, ids aside)."""
    codes = reduced.select(F.col("residence_country_code").alias("country_code")).distinct()
    names = bounded_broadcast(clean_country_mapping(mapping).select("code", "country_name"))
    countries = codes.join(names, codes["country_code"] == names["code"].cast("double"), "left").select(
        "country_code", "country_name"
    )
    dates = reduced.select("arrdate").distinct().select("arrdate", F.year(sas_date("arrdate")).alias("year"))
    return countries, dates


def arrivals_vs_gini(
    fact: DataFrame,
    countries: DataFrame,
    dates: DataFrame,
    gini_fact: DataFrame,
    preaggregate: bool = False,
    k: int = 15,
) -> DataFrame:
    """Arrivals per (year, residence country) against the mean Gini index.

    The result equals joining every fact row to its country, date and every
    Gini row of that country name (upper-cased, not trimmed) and year, then
    grouping.  See ``arrivals_vs_gini_reduced``.
    """
    return arrivals_vs_gini_reduced(reduce_arrivals(fact), countries, dates, gini_fact, preaggregate, k)


def arrivals_vs_gini_reduced(
    reduced: DataFrame,
    countries: DataFrame,
    dates: DataFrame,
    gini_fact: DataFrame,
    preaggregate: bool = False,
    k: int = 15,
) -> DataFrame:
    """The first ``k`` rows of ``arrivals_with_gini`` by arrivals."""
    out = arrivals_with_gini(reduced, countries, dates, gini_fact, preaggregate)
    return out.orderBy(
        F.col("application_time").desc(), F.col("year").asc_nulls_last(), F.col("country_name").asc_nulls_last()
    ).limit(k)


def arrivals_with_gini(
    reduced: DataFrame,
    countries: DataFrame,
    dates: DataFrame,
    gini_fact: DataFrame,
    preaggregate: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Arrivals and mean Gini index per (year, country and ``by``), over a fact
    already reduced by ``reduce_arrivals`` with the same ``by``.

    Joins touch only the reduced rows (bounded by country codes times
    days), and each Gini value is weighted by the arrivals it would have
    repeated.  With ``preaggregate`` the Gini rows are first averaged per
    (country, year), so arrivals are not multiplied.  Means are exact:
    values are summed in whole tenths and rounded half away from zero.
    """
    # Country and date rows are joined as planned by adaptive execution, which
    # broadcasts them when their measured size is small and shuffles otherwise.
    ctry = countries.select("country_code", "country_name")
    days = dates.select(F.col("arrdate").alias("d_arrdate"), "year")
    if preaggregate:
        g = gini_fact.groupBy("country_name", "year").agg(
            F.sum(_tenths("index_value")).alias("g_sum"), F.count("index_value").alias("g_n")
        )
    else:
        g = gini_fact.select(
            "country_name",
            "year",
            _tenths("index_value").alias("g_sum"),
            F.when(F.col("index_value").isNotNull(), 1).alias("g_n"),
        )
    g = bounded_broadcast(
        g.select(F.upper("country_name").alias("g_country"), F.col("year").alias("g_year"), "g_sum", "g_n"),
        DIMENSION_BROADCAST_ROWS,
    )
    j = reduced.join(ctry, reduced["residence_country_code"] == ctry["country_code"], "left")
    j = j.join(days, j["arrdate"] == days["d_arrdate"], "left")
    j = j.join(g, (F.upper(j["country_name"]) == g["g_country"]) & (j["year"] == g["g_year"]), "left")
    # Rows of one (year, country_name) group all join the same Gini rows, so
    # with preaggregation the mean of joined means is
    # sum(n_rows * g_sum) / sum(n_rows * g_n) as well.
    agg = j.groupBy("year", "country_name", *by).agg(
        F.sum("n_ids").alias("application_time"),
        F.sum(F.col("n_rows") * F.col("g_sum")).alias("num"),
        F.sum(F.col("n_rows") * F.col("g_n")).alias("den"),
    )
    return agg.select(
        F.col("year").cast("int").alias("year"),
        "country_name",
        *by,
        F.col("application_time").cast("bigint").alias("application_time"),
        _rounded_tenths_mean(F.col("num"), F.col("den")).alias("gini_index"),
    )


def gini_ranking(gini: DataFrame, year: int = 2016, k: int = 15) -> DataFrame:
    """Countries of the raw Gini input by mean index in ``year``; top ``k``."""
    out = gini.where(F.col("year") == year).groupBy("country_name").agg(F.avg("value").alias("value"))
    out = out.select(F.lit(year).cast("int").alias("year"), "country_name", "value")
    return out.orderBy(F.col("value").desc_nulls_last(), F.col("country_name").asc_nulls_last()).limit(k)


def visa_classes(arrivals: DataFrame) -> DataFrame:
    """Distinct (visa category, admission class) of raw arrivals, by class."""
    return (
        arrivals.select("i94visa", "visatype")
        .distinct()
        .orderBy(F.col("visatype").asc_nulls_first(), F.col("i94visa").asc_nulls_first())
    )


def _number_code(x: str) -> Column:
    c = F.col(x)
    whole = ~F.isnan(c) & (c == F.floor(c))
    return F.when(whole, c.try_cast("bigint").cast("string"))


def decode_arrival_codes(arrivals: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Cleaned arrival rows with their coded columns decoded to labels.

    Each code list is a few hundred rows and is broadcast after a size check;
    all lookups then run in the scan's stage, with no shuffle of arrivals.
    """
    cleaned = clean_arrivals(arrivals)

    def labels(domain: str, alias: str) -> DataFrame:
        d = code_labels.where(F.col("domain") == domain).select(
            F.col("code").alias(f"{alias}_key"), F.col("label").alias(alias)
        )
        return bounded_broadcast(d)

    df = cleaned.select(
        "cicid",
        _number_code("i94res").alias("k_res"),
        _number_code("i94cit").alias("k_cit"),
        F.col("i94port").alias("k_port"),
        _number_code("i94mode").alias("k_mode"),
        F.col("i94addr").alias("k_addr"),
        _number_code("i94visa").alias("k_visa"),
    )
    for domain, key, alias in (
        ("country", "k_res", "residence_country"),
        ("country", "k_cit", "birth_country"),
        ("port", "k_port", "port"),
        ("mode", "k_mode", "travel_mode"),
        ("state", "k_addr", "listed_state"),
        ("visa", "k_visa", "visa_category"),
    ):
        lab = labels(domain, alias)
        df = df.join(lab, df[key] == lab[f"{alias}_key"], "left")
    state_code = (
        F.when(F.col("k_addr").isNull(), None)
        .when(F.col("listed_state_key").isNotNull(), F.col("k_addr"))
        .otherwise(F.lit(OTHER_STATE_CODE))
    )
    df = df.withColumn("state_code", state_code)
    st = labels("state", "state")
    df = df.join(st, df["state_code"] == st["state_key"], "left")
    return df.select(
        "cicid", "residence_country", "birth_country", "port", "travel_mode", "state_code", "state", "visa_category"
    )
