"""Which paying listeners will stop: a model learned from earlier behaviour.

Plays are reduced to one row per listener, day and level.  Any number of
snapshots is then taken from these: what was known of a listener at the end of
a day, and whether they played as a paid user in the 90 days after it.  The model
learns from snapshots whose 90 days are over at the cutoff, and scores the one
at the cutoff, so later plays have no part in any score.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans import music as M
from starloom.session import ensure_checkpoint_dir

CUTOFF = datetime(2021, 10, 1, tzinfo=timezone.utc)
HORIZON_DAYS = 90
# Days before the cutoff of the snapshots that the model learns from.
TRAINING_SNAPSHOTS = (90, 120, 150, 180)
DAY_MS = 86_400_000
FEATURES = ("idle_days", "known_days", "active_30", "active_90", "plays_30", "plays_90", "paid_share", "gap_ratio")


def daily_listening(events: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Plays per listener, day and level; days count from the cutoff, which starts day 0."""
    plays = M.plays(events, ["userId", "ts"]).where(F.col("level").isin("free", "paid"))
    day = F.floor((F.col("ts") - round(cutoff.timestamp() * 1000)) / DAY_MS).cast("long")
    last = F.max(F.struct("ts", "sessionId", "itemInSession", "level"))
    return plays.groupBy(F.col("userId").alias("user_id"), day.alias("day"), "level").agg(F.count("*").alias("plays"), last.alias("last"))


def snapshots(daily: DataFrame, days_before: tuple[int, ...]) -> DataFrame:
    """What is known of each paying listener ``days_before`` the cutoff, and whether they churned after it."""
    moved = daily.withColumn("snapshot", F.explode(F.array(*[F.lit(d) for d in days_before])))
    moved = moved.withColumn("day", F.col("day") + F.col("snapshot"))
    past, day = F.col("day") < 0, F.col("day")
    plays = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("plays"))), F.lit(0))
    days = lambda since: F.count_if(past & (day >= -since))
    later = F.count_if((day >= 0) & (day < HORIZON_DAYS) & (F.col("level") == "paid"))
    known = moved.groupBy("snapshot", "user_id").agg(
        F.max(F.when(past, F.col("last"))).alias("last"),
        (later == 0).alias("churned"),
        F.log1p(-F.max(F.when(past, day))).alias("idle_days"),
        F.log1p(-F.min(F.when(past, day))).alias("known_days"),
        F.log1p(days(30)).alias("active_30"),
        F.log1p(days(90)).alias("active_90"),
        F.log1p(plays(past & (day >= -30))).alias("plays_30"),
        F.log1p(plays(past & (day >= -90))).alias("plays_90"),
        (plays(past & (F.col("level") == "paid")) / F.greatest(plays(past), F.lit(1))).alias("paid_share"),
        F.count_if(past).alias("days"),
    )
    # idle for long, measured by how often the listener used to come
    known = known.withColumn("gap_ratio", F.col("idle_days") + F.log1p("days") - F.col("known_days"))
    return known.where(F.col("last.level") == "paid").select("snapshot", "user_id", "churned", *FEATURES)


def paid_churn_scores(events: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """(user_id, churned, score) for listeners whose last play before ``cutoff`` was a paid one.

    ``churned`` says that they have no paid play in the 90 days from the cutoff,
    and ``score`` is its predicted chance.  Without any earlier listener to learn
    from, every score is 0.5.
    """
    ensure_checkpoint_dir(events.sparkSession)
    daily = daily_listening(events, cutoff).checkpoint()
    now = snapshots(daily, (0,))
    past = snapshots(daily.where("day < 0"), TRAINING_SNAPSHOTS).withColumn("label", F.col("churned").cast("double")).checkpoint()
    if past.isEmpty():
        return now.select("user_id", "churned", F.lit(0.5).alias("score"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="known"),
            StandardScaler(inputCol="known", outputCol="features", withMean=True),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]
    ).fit(past)
    scored = model.transform(now)
    return scored.select("user_id", "churned", vector_to_array("probability")[1].alias("score"))
