"""Visitor analyses against their expected-result SQL, and the dashboard's stops, restarts and replays."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, normalize, spark_rows
from starloom.plans import visitors as V
from starloom.plans import visitors_sql as S
from starloom.plans.immigration import FACT_IMMIGRATION_COLUMNS
from starloom.session import new_workspace, prepare
from starloom.streaming import dashboard as D
from starloom.tables import read_table

CASES = {
    "visitors_present": (V.visitors_present_job, S.VISITORS_PRESENT_SQL),
    "overstay_report": (V.overstay_report_job, S.OVERSTAY_REPORT_SQL),
    "gini_arrivals_trend": (V.gini_arrivals_trend_job, S.GINI_ARRIVALS_TREND_SQL),
    "arrivals_dashboard": (D.arrivals_dashboard_job, S.ARRIVALS_DASHBOARD_SQL),
    "arrivals_cube": (V.arrivals_cube_job, S.ARRIVALS_CUBE_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analysis_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql)


def arrivals_of(spark, rows: list[dict]):
    """Made-up arrival records with the columns of the table, NULL where not given."""
    columns = ["cicid double", "i94res double", "arrdate double", "depdate double", "i94visa double", "i94addr string", "dtaddto string"]
    names = [c.split()[0] for c in columns]
    given = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(columns))
    return given.withColumns({c: F.lit(None).cast("string") for c, _ in FACT_IMMIGRATION_COLUMNS if c not in names})


def labels_of(spark):
    return spark.createDataFrame([("state", "CA", "CALIFORNIA"), ("state", "99", "ALL OTHER")], "domain string, code string, label string")


def test_records_that_differ_in_which_column_is_missing_are_two(spark):
    prepare(spark)
    rows = arrivals_of(spark, [{"arrdate": 5.0}, {"depdate": 5.0}, {"arrdate": 5.0}, {"arrdate": 5.0, "cicid": float("nan")}])
    assert V.distinct_records(rows, "arrdate", "depdate").count() == 2


def test_dates_until_which_visitors_are_admitted(spark):
    prepare(spark)
    texts = ["02292016", "02302016", "13012016", "D/S", None, "2292016", "02292016\n", "10012016", "10012015"]
    rows = arrivals_of(spark, [{"cicid": float(i), "i94res": 1.0, "dtaddto": t} for i, t in enumerate(texts)])
    mapping = spark.createDataFrame([(1, "X")], "code long, country_name string")
    assert V.overstay_report(rows, mapping).first().expected_departures == 2


def test_trend_of_measures_that_do_not_vary(spark):
    """Made-up arrivals: both countries of category 1 have as many, category 2 comes from one country only."""
    prepare(spark)
    rows = [{"cicid": float(i), "i94res": float(r), "arrdate": 20_500.0, "i94visa": v} for i, (r, v) in enumerate([(1, 1.0), (2, 1.0), (1, 2.0), (1, 3.0), (2, 3.0), (2, 3.0)])]
    mapping = spark.createDataFrame([(1, "A"), (2, "B")], "code long, country_name string")
    gini = spark.createDataFrame([("a", 2016, 30.0), ("b", 2016, 40.0)], "country_name string, year int, value double")
    found = V.gini_arrivals_trend(arrivals_of(spark, rows), mapping, gini).orderBy("visa_type_code").collect()
    assert [tuple(r)[2:] for r in found] == [(2, 2, None, None), (1, 1, None, None), (2, 3, pytest.approx(1), pytest.approx(1))]


def write(rows, folder: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_dashboard_takes_late_and_repeated_records_over_restarts(spark):
    prepare(spark)
    source, labels = new_workspace(spark, "arrivals"), labels_of(spark)
    first = [{"cicid": 1.0, "arrdate": 20_500.0, "i94addr": "CA", "i94visa": 1.0}, {"cicid": 2.0, "arrdate": 20_501.0, "i94addr": "ZZ", "i94visa": 2.0}]
    late = [first[0], {"cicid": 3.0, "arrdate": 20_500.0, "i94addr": "CA", "i94visa": 3.0}, {"cicid": 1.0, "arrdate": 20_500.0, "i94addr": "CA", "i94visa": 2.0}]
    location = new_workspace(spark, "dashboard")
    for rows in (first, late):
        write(arrivals_of(spark, rows), source)
        D.ArrivalsDashboard(spark, source, labels, location).run()  # a new start continues where the last one stopped
    dashboard = D.ArrivalsDashboard(spark, source, labels, location)
    found = spark_rows(dashboard.read().select("state_code", *D.COUNTS))
    assert sorted(found) == [("99", 1, 0, 1, 0), ("CA", 2, 1, 1, 1)]
    batches = spark.read.parquet(f"{location}/totals").groupBy("batch").count().collect()
    assert sorted(r["count"] for r in batches) == [1, 2]  # the second batch wrote only the group that changed

    dashboard.run()  # nothing new
    replayed = spark.createDataFrame(spark.read.parquet(f"{location}/totals/batch=1").collect(), D.DASHBOARD_SCHEMA[:-1])
    dashboard.store_batch(replayed, 1)
    assert sorted(spark_rows(dashboard.read().select("state_code", *D.COUNTS))) == sorted(found)


def test_dashboard_does_not_depend_on_the_batches(spark, odd):
    prepare(spark)
    arrivals, labels = read_table(spark, odd, "arrivals"), read_table(spark, odd, "code_labels")
    source = new_workspace(spark, "arrivals")
    arrivals.repartition(3, F.rand(1)).write.parquet(source)
    dashboard = D.ArrivalsDashboard(spark, source, labels, new_workspace(spark, "dashboard"), files_per_batch=1)
    dashboard.run()
    assert normalize(spark_rows(dashboard.read())) == normalize(spark_rows(D.count_arrivals(arrivals, labels)))


def test_totals_are_written_by_the_tasks_that_count_them(spark):
    prepare(spark)
    source, location = new_workspace(spark, "arrivals"), new_workspace(spark, "dashboard")
    write(arrivals_of(spark, [{"cicid": float(i), "arrdate": 20_500.0 + i, "i94addr": "CA"} for i in range(50)]), source)
    dashboard = D.ArrivalsDashboard(spark, source, labels_of(spark), location)
    dashboard.run()
    assert dashboard.read().count() == 50
    assert spark.read.parquet(f"{location}/totals").select(F.input_file_name()).distinct().count() > 1
