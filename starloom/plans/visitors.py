"""Visitors over time: who is present, who overstays, and how arrivals follow income inequality.

These analyses take cleaned arrival records, in which an exact repeat counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import sas_date
from starloom.operators.cleaning import clean_arrivals, clean_country_mapping, is_missing
from starloom.operators.joins import bounded_broadcast
from starloom.operators.loads import TableStore
from starloom.plans import immigration as I
from starloom.session import ensure_checkpoint_dir, new_workspace, prepare
from starloom.tables import ARRIVALS, CODE_LABELS, COUNTRY_MAPPING, GINI_VALUES, read_table


def distinct_records(arrivals: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the cleaned arrivals, one row for each different record.  NaN becomes NULL.

    Records are told apart by 128 bits of hashes over all their columns, so
    that only the columns asked for are shuffled.
    """
    cleaned = clean_arrivals(arrivals)
    filled = cleaned.select(*[F.when(~is_missing(cleaned, c), F.col(c)).alias(c) for c in cleaned.columns])
    # hashes skip NULLs, so which columns are NULL is hashed as well
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in filled.columns])
    hashes = [F.xxhash64(F.lit(seed), *filled.columns, missing).alias(f"hash_{seed}") for seed in (1, 2)]
    return filled.select(*columns, *hashes).distinct().select(*columns)


def with_state_code(rows: DataFrame, code_labels: DataFrame, column: str = "i94addr") -> DataFrame:
    """Replace ``column`` by ``state_code``: codes that the state list lacks become '99', NULL stays NULL."""
    states = code_labels.where(F.col("domain") == "state").select(F.col("code").alias("_listed"))
    rows = rows.join(bounded_broadcast(states), F.col(column) == F.col("_listed"), "left")
    code = F.when(F.col(column).isNotNull(), F.coalesce("_listed", F.lit(I.OTHER_STATE_CODE)))
    return rows.withColumn("state_code", code).drop("_listed", column)


def visitors_present(arrivals: DataFrame, code_labels: DataFrame, year: int = 2016) -> DataFrame:
    """Visitors present per date of ``year`` and state, with those who arrive and depart that day.

    A visitor is present from arrival to departure, both included.  Every record
    gives one more visitor on its arrival date and one less on the day after its
    departure; the sums of these along the dates are the visitors present, so no
    row is made for a visitor's days.  Dates without any change are filled in last.
    """
    stays = distinct_records(arrivals, "i94addr", "arrdate", "depdate").select(
        "i94addr", sas_date("arrdate").alias("came"), sas_date("depdate").alias("left")
    )
    stays = stays.where(F.col("came").isNotNull() & (F.col("left").isNull() | (F.col("left") >= F.col("came"))))
    first, last = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    change = lambda date, visitors, arrivals, departures: F.struct(
        date.alias("date"), F.lit(visitors).alias("visitors"), F.lit(arrivals).alias("arrivals"), F.lit(departures).alias("departures")
    )
    changes = F.array(
        change(F.greatest("came", F.date_sub(first, 1)), 1, 1, 0),
        change(F.col("left"), 0, 0, 1),
        change(F.when(F.col("left").isNotNull(), F.greatest(F.date_add("left", 1), F.date_sub(first, 1))), -1, 0, 0),
    )
    stays = with_state_code(stays, code_labels).select("state_code", F.inline(changes))
    # changes before the year are summed up on its eve
    stays = stays.where(F.col("date").between(F.date_sub(first, 1), last))
    daily = stays.groupBy("state_code", "date").agg(*[F.sum(c).alias(c) for c in ("visitors", "arrivals", "departures")])

    dates = Window.partitionBy("state_code").orderBy("date")
    daily = daily.withColumns({"visitors": F.sum("visitors").over(dates), "next": F.lead("date").over(dates)})
    until = F.coalesce(F.date_sub("next", 1), last)
    filled = daily.where("visitors > 0").withColumn("presence_date", F.explode(F.sequence("date", until)))
    on_date = lambda c: F.when(F.col("presence_date") == F.col("date"), F.col(c)).otherwise(0).alias(c)
    return filled.where(F.col("presence_date") >= first).select(
        "presence_date", "state_code", "visitors", on_date("arrivals"), on_date("departures")
    )


def _admitted_until(text: str) -> Column:
    """Eight digits mmddyyyy as a date; anything else, and days that no calendar has, give NULL."""
    parts = F.concat(F.substring(text, 5, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 3, 2))
    return F.when(F.col(text).rlike(r"\A[0-9]{8}\z"), parts.try_cast("date"))


CUBE_DIMENSIONS = ("arrival_month", "country_code", "state_code", "visa_type_code")


def arrivals_cube(arrivals: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Arrivals, ports and airlines for every combination of values of every subset of ``CUBE_DIMENSIONS``.

    ``grouped_by`` names the subset, as a dimension that is NULL may be left out or
    unknown.  Records are first counted by all columns that matter, map-side, so the
    cube is built over those counts and not over the records.
    """
    records = distinct_records(arrivals, "arrdate", "i94res", "i94addr", "i94visa", "i94port", "airline")
    counted = (
        with_state_code(records, code_labels)
        .groupBy(
            F.trunc(sas_date("arrdate"), "month").alias("arrival_month"),
            F.col("i94res").alias("country_code"),
            "state_code",
            F.col("i94visa").alias("visa_type_code"),
            "i94port",
            "airline",
        )
        .agg(F.count("*").alias("records"))
    )
    named = [F.when(F.grouping(name) == 0, name) for name in CUBE_DIMENSIONS]
    cube = counted.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *named).alias("grouped_by"),
        F.sum("records").alias("arrivals"),
        F.count_distinct("i94port").alias("ports"),
        F.count_distinct("airline").alias("airlines"),
    )
    return cube.select("grouped_by", *CUBE_DIMENSIONS, "arrivals", "ports", "airlines")


def overstay_report(arrivals: DataFrame, mapping: DataFrame, year: int = 2016) -> DataFrame:
    """Per residence country, visitors admitted until a date in ``year`` who left later, or not at all."""
    records = distinct_records(arrivals, "i94res", "dtaddto", "depdate").select(
        F.col("i94res").alias("country_code"), _admitted_until("dtaddto").alias("until"), sas_date("depdate").alias("departed")
    )
    late = F.col("departed") > F.col("until")
    report = records.where(F.year("until") == year).groupBy("country_code").agg(
        F.count("*").alias("expected_departures"),
        F.count_if(late).alias("late_departures"),
        F.count_if(F.col("departed").isNull()).alias("no_departure"),
        F.avg(F.when(late, F.date_diff("departed", "until"))).alias("mean_days_late"),
    )
    names = clean_country_mapping(mapping).select(F.col("code").cast("double").alias("code"), "country_name")
    report = report.join(bounded_broadcast(names), F.col("country_code") == F.col("code"), "left")
    rate = (F.col("late_departures") + F.col("no_departure")) / F.col("expected_departures")
    return report.select(
        "country_code", "country_name", "expected_departures", "late_departures", "no_departure", rate.alias("overstay_rate"), "mean_days_late"
    )


def gini_arrivals_trend(arrivals: DataFrame, mapping: DataFrame, gini: DataFrame) -> DataFrame:
    """How arrivals and the Gini index go together over countries, per year and visa category.

    ``pearson`` is the linear correlation, ``spearman`` that of the ranks, in which
    equal values share their mean rank.  Both are NULL where one of the two measures
    does not vary.
    """
    ensure_checkpoint_dir(arrivals.sparkSession)
    fact = I.fact_rows(clean_arrivals(arrivals))
    reduced = I.reduce_arrivals(fact, "visa_type_code").checkpoint()
    countries, dates = I.dims_of_reduced(reduced, mapping)
    groups = I.arrivals_with_gini(reduced, countries, dates, I.fact_gini_index(gini), preaggregate=True, by=["visa_type_code"])
    groups = groups.dropna(subset=["year", "country_name", "visa_type_code", "gini_index"])

    # a (year, visa category) has one row for each country at most
    place, key = {}, ["year", "visa_type_code"]
    for column in ("application_time", "gini_index"):
        equal = F.count("*").over(Window.partitionBy(*key, column))
        place[f"{column}_rank"] = F.rank().over(Window.partitionBy(*key).orderBy(column)) + (equal - 1) / 2
    varies = (F.min("application_time") < F.max("application_time")) & (F.min("gini_index") < F.max("gini_index"))
    # not corr(), which fails where a measure does not vary
    linear = lambda a, b: F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    correlation = lambda a, b: F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), linear(a, b))))
    return groups.withColumns(place).groupBy(*key).agg(
        F.count("*").alias("countries"),
        F.sum("application_time").alias("arrivals"),
        correlation("application_time", "gini_index").alias("pearson"),
        correlation("application_time_rank", "gini_index_rank").alias("spearman"),
    )


# ------------------------------------------------------------------ jobs --
def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, name) for name in names]


def visitors_present_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors present in each state on every day of 2016."""
    return visitors_present(*_read(spark, tables_dir, ARRIVALS, CODE_LABELS))


def overstay_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per residence country who stayed beyond the date in 2016 to which they were admitted."""
    return overstay_report(*_read(spark, tables_dir, ARRIVALS, COUNTRY_MAPPING))


def gini_arrivals_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of arrivals and income inequality over all countries."""
    return gini_arrivals_trend(*_read(spark, tables_dir, ARRIVALS, COUNTRY_MAPPING, GINI_VALUES))


def arrivals_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the arrivals cube as a table for many readers, replacing the earlier one, and return it."""
    prepare(spark)
    store = TableStore(spark, new_workspace(spark, "arrivals_cube"))
    cube = arrivals_cube(read_table(spark, tables_dir, ARRIVALS), read_table(spark, tables_dir, CODE_LABELS))
    store.replace("arrivals_cube", cube)
    return store.read("arrivals_cube")
