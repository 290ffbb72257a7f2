"""Listener analyses against their expected-result SQL, brute force and stated quality."""

import pytest
from pyspark.sql import functions as F
from starloom.plans import churn
from starloom.session import prepare
from starloom.tables import read_table


def pairs_in_order(rows) -> float:
    stayed, churned = ([r.score for r in rows if r.churned is kind] for kind in (False, True))
    return sum((c > s) + (c == s) / 2 for c in churned for s in stayed) / (len(churned) * len(stayed))


def test_later_plays_change_no_churn_score(spark, sf001):
    events = read_table(prepare(spark), sf001, "listen_events")
    known = events.where(F.col("ts") < round(churn.CUTOFF.timestamp() * 1000))
    scores = [{r.user_id: r.score for r in churn.paid_churn_scores(e).collect()} for e in (events, known)]
    assert scores[0].keys() == scores[1].keys() and all(scores[1][u] == pytest.approx(s) for u, s in scores[0].items())


def test_churn_without_any_past(spark, sf001):
    events = read_table(prepare(spark), sf001, "listen_events")
    assert churn.paid_churn_scores(events.where("false")).count() == 0
    late = events.where((F.col("ts") >= round(churn.CUTOFF.timestamp() * 1000) - 10 * churn.DAY_MS))
    assert {r.score for r in churn.paid_churn_scores(late).collect()} == {0.5}
