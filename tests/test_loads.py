"""Load modes of stored tables: strict types, partitions that become empty, sorted files, resets."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.loads import TableStore, conform
from starloom.plans import music as M
from starloom.plans import music_jobs as MJ
from starloom.session import new_workspace, prepare
from starloom.tables import LISTEN_EVENTS, SONG_RECORDS, read_table

INTEGER = T.StructType([T.StructField("n", T.IntegerType())])


def _store(spark) -> TableStore:
    return TableStore(prepare(spark), new_workspace(spark, "test_loads"))


@pytest.mark.parametrize("value", ["abc", "99999999999"])
def test_a_value_that_does_not_convert_fails_the_load(spark, value):
    store = _store(spark)
    store.create("t", INTEGER)
    with pytest.raises(PySparkException):
        store.replace("t", spark.createDataFrame([(value,)], "n string"))
    assert store.count("t") == 0


def test_nan_becomes_null_in_whole_numbers(spark):
    prepare(spark)
    rows = conform(spark.createDataFrame([(float("nan"),), (3.0,)], "n double"), INTEGER).collect()
    assert [r.n for r in rows] == [None, 3]


def test_reloading_an_empty_partition_empties_it(spark):
    store = _store(spark)
    store.create("t", T.StructType([*INTEGER.fields, T.StructField("month", T.IntegerType())]), ["month"])
    for month in (1, 2):
        store.overwrite_partition("t", {"month": month}, spark.createDataFrame([(month * 10,)], "n int"))
    store.overwrite_partition("t", {"month": 1}, spark.createDataFrame([], "n int"))
    assert [tuple(r) for r in store.read("t").collect()] == [(20, 2)]


def test_sorted_partitions_have_files_that_follow_each_other(spark):
    store = _store(spark)
    store.create("t", T.StructType([*INTEGER.fields, T.StructField("month", T.IntegerType())]), ["month"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(4000).select((F.col("id") * 7919 % 4000).cast("int").alias("n"), F.lit(1).alias("month"))
    store.replace("t", rows, sort_within=["n"])
    prepare(spark)
    files = store.read("t").groupBy(F.input_file_name()).agg(F.min("n"), F.max("n")).collect()
    spans = sorted((r[1], r[2]) for r in files)
    assert len(spans) > 1 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_reset_star_empties_the_tables_and_they_load_again(spark, sf0001):
    store = _store(spark)
    events, records = (read_table(spark, sf0001, t) for t in (LISTEN_EVENTS, SONG_RECORDS))
    counts = []
    for _ in range(2):
        MJ.load_upsert_star(store, events, records)
        counts.append([store.count(t) for t in M.STAR_TABLES])
        MJ.reset_star(store, "upsert")
        assert [store.count(t) for t in M.STAR_TABLES] == [0] * len(M.STAR_TABLES)
    assert counts[0] == counts[1] and all(counts[0])
