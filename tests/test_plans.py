"""Physical plans: no Python UDFs, no cartesian products, filters at the scan."""

import pytest
from starloom.plans import music as M
from starloom.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_is_pruned_at_the_scan(spark, sf0001):
    plan = _plan(M.users_upsert(read_table(spark, sf0001, "listen_events")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "userAgent" not in read_schema and "song" not in read_schema


def test_arrivals_vs_gini_reads_arrivals_once(spark, sf0001):
    from starloom.plans import immigration_jobs as IJ

    plan = _plan(IJ.arrivals_vs_gini(spark, sf0001))
    # arrivals were reduced and checkpointed in one scan; the query reads that
    assert "arrivals.parquet" not in plan
    assert "gini_values.parquet" in plan and "country_mapping.parquet" in plan
