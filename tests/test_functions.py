"""Edge cases of the column functions, cleaning steps and load modes."""

import datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions.keys import hash_key, sequence_ids
from starloom.functions.numeric import whole_number
from starloom.functions.time import calendar_parts, epoch_millis, epoch_whole_seconds, sas_date
from starloom.operators import cleaning as C
from starloom.operators.loads import TableStore
from starloom.session import new_workspace


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(1541106106796,)], "ts long")
    row = df.select(epoch_millis("ts").alias("a"), epoch_whole_seconds("ts").alias("b")).first()
    assert row.a == datetime.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert row.b == datetime.datetime(2018, 11, 1, 21, 1, 46)


def test_epoch_conversion_ignores_session_zone(spark):
    df = spark.createDataFrame([(1541106106796,)], "ts long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(epoch_millis("ts").alias("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.a == datetime.datetime(2018, 11, 1, 21, 1, 46, 796000)


def test_calendar_parts_of_a_sunday(spark):
    df = spark.createDataFrame([(datetime.date(2021, 1, 3),)], "d date")
    out = {}
    for numbering in ("monday0", "sunday0", "sunday1"):
        parts = calendar_parts("d", numbering)
        out[numbering] = df.select(*[v.alias(k) for k, v in parts.items()]).first()
    assert out["monday0"].week == 53 and out["monday0"].year == 2021
    assert (out["monday0"].weekday, out["sunday0"].weekday, out["sunday1"].weekday) == (6, 0, 1)


def test_sas_date(spark):
    df = spark.createDataFrame([(20545.9,), (-1.9,), (None,), (float("nan"),), (1e9,)], "x double")
    got = [r.d for r in df.select(sas_date("x").alias("d")).collect()]
    assert got == [datetime.date(2016, 4, 1), datetime.date(1959, 12, 31), None, None, None]


def test_hash_key(spark):
    df = spark.createDataFrame(
        [(7, datetime.datetime(2018, 11, 1, 21, 1, 46)), (None, datetime.datetime(2018, 11, 1, 21, 1, 46))],
        "s long, t timestamp_ntz",
    )
    got = [r.h for r in df.select(hash_key("s", "t").alias("h")).collect()]
    assert got == ["285ad90f81824115208fbe100532c7f2", None]


def test_whole_number_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(200.5,), (-2.5,), (180.4,), (None,), (float("nan"),)], "x double")
    got = [r.w for r in df.select(whole_number("x").alias("w")).collect()]
    assert [None if v is None else int(v) for v in got] == [201, -3, 180, None, None]


def test_sequence_ids_are_dense_and_repeatable(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"))
    first = sequence_ids(df, "sid", ["a", "b"], start=1, buckets=17)
    ids = sorted(r.sid for r in first.collect())
    assert ids == list(range(1, 5001))
    again = sequence_ids(df.repartition(7), "sid", ["a", "b"], start=1, buckets=17)
    a = sorted((r.a, r.b, r.sid) for r in first.collect())
    b = sorted((r.a, r.b, r.sid) for r in again.collect())
    assert a == b


def test_exclude_prefixes(spark):
    # labels made up for the test
    df = spark.createDataFrame([("INVALID: X",), ("invalid x",), ("X INVALID",), (None,), ("Collapsed (1)",)], "n string")
    assert sorted(r.n for r in C.exclude_prefixes(df, "n").collect()) == ["X INVALID", "invalid x"]


def test_drop_sparse_columns(spark):
    rows = []
    for i in range(10):
        a = None if i < 8 else 1.0
        b = None if i < 4 else (float("nan") if i < 9 else 2.0)
        c = None if i % 2 else float("nan")
        rows.append((i, a, b, c))
    df = spark.createDataFrame(rows, "k int, a double, b double, c double").drop("k")
    df = df.withColumn("a", F.when(F.col("a").isNull() & F.lit(True), None).otherwise(F.col("a")))
    out, dropped = C.drop_sparse_columns(df.select("a", "b", "c").withColumnRenamed("a", "x"))
    # a is 80 % missing and stays; b 90 %, c 100 % are dropped
    assert out.columns == ["x"] and dropped == ["b", "c"]


def test_drop_sparse_columns_empty_table_keeps_all(spark):
    df = spark.createDataFrame([], "a double, b string")
    out, dropped = C.drop_sparse_columns(df)
    assert out.columns == ["a", "b"] and dropped == []


def test_insert_if_absent(spark):
    store = TableStore(spark, new_workspace(spark, "test_insert"))
    store.create("t", spark.createDataFrame([], "k int, v string").schema)
    store.append("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    batch = spark.createDataFrame([(1, "b"), (2, "c"), (2, "d")], "k int, v string")
    store.insert_if_absent("t", batch, ["k"], ["v"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "c")]
    store.insert_if_absent("t", batch, ["k"], ["v"])
    assert store.count("t") == 2


def test_upsert_updates_only_chosen_columns(spark):
    store = TableStore(spark, new_workspace(spark, "test_upsert"))
    schema = "user_id long, first_name string, level string"
    store.create("u", spark.createDataFrame([], schema).schema)
    store.upsert("u", spark.createDataFrame([(1, "Ann", "paid")], schema), ["user_id"], ["level"])
    store.upsert("u", spark.createDataFrame([(1, "Anna", None), (2, "Bo", "free")], schema), ["user_id"], ["level"])
    assert sorted(tuple(r) for r in store.read("u").collect()) == [(1, "Ann", None), (2, "Bo", "free")]


def test_sequence_ids_split_hot_copies(spark):
    # a third of the rows are copies of one row, forcing the block path
    hot = spark.range(0, 3000).select(F.lit(1).alias("a"), F.lit(1).alias("b"))
    cold = spark.range(0, 6000).select((F.col("id") % 50).alias("a"), (F.col("id") % 7).alias("b"))
    df = hot.unionByName(cold)
    out = sequence_ids(df, "sid", ["a", "b"], start=5, buckets=13, chunk_rows=64)
    rows = out.collect()
    assert sorted(r.sid for r in rows) == list(range(5, 5 + 9000))
    again = sequence_ids(df.repartition(5), "sid", ["a", "b"], start=5, buckets=13, chunk_rows=64)
    assert sorted((r.a, r.b, r.sid) for r in rows) == sorted((r.a, r.b, r.sid) for r in again.collect())


def test_failed_replace_keeps_the_stored_rows(spark):
    location = new_workspace(spark, "test_replace")
    schema = spark.createDataFrame([], "k long").schema
    store = TableStore(spark, location)
    store.create("t", schema)
    store.replace("t", spark.range(3).withColumnRenamed("id", "k"))
    failing = spark.range(5).select(
        F.when(F.col("id") == 4, F.raise_error(F.lit("failed on purpose"))).otherwise(F.col("id")).alias("k")
    )
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r.k for r in store.read("t").collect()) == [0, 1, 2]
    reopened = TableStore(spark, location)
    reopened.create("t", schema)
    assert sorted(r.k for r in reopened.read("t").collect()) == [0, 1, 2]
    reopened.upsert("t", spark.range(2, 4).withColumnRenamed("id", "k"), ["k"], [])
    assert sorted(r.k for r in reopened.read("t").collect()) == [0, 1, 2, 3]


def test_replacing_a_table_leaves_only_its_new_rows_stored(spark):
    location = new_workspace(spark, "test_replaced")
    store = TableStore(spark, location)
    for n in (3, 2):
        store.replace("t", spark.range(n))
        # also what a reader without the store sees
        assert store.count("t") == spark.read.parquet(f"{location}/t").count() == n
