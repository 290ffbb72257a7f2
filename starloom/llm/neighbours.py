"""Each document's next one in descending order of id, and texts edited with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def row_key() -> Column:
    """What tells the rows of (doc_id, text) apart, also where ids are missing or repeat."""
    return F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))


def next_rows(docs: DataFrame) -> DataFrame:
    """(key, next_key, n_chars, copies) for the different rows of ``docs`` (doc_id, text).

    The next row is that with the next smaller doc_id, and after the smallest
    comes the largest.  Rows without id are the smallest, and rows that share an
    id are in order of a hash of their text.  ``copies`` counts equal rows.  The
    rows are sorted in ranges, and one row for each range carries the order over
    its end.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(row_key().alias("key"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
    rows = rows.groupBy("key").agg(F.max("n_chars").alias("n_chars"), F.count("*").alias("copies"))
    rows = rows.repartitionByRange("key").withColumn("part", F.spark_partition_id()).checkpoint()
    ends = rows.groupBy("part").agg(F.max("key").alias("last"))
    largest = F.max("last").over(Window.partitionBy())
    ends = ends.select("part", F.coalesce(F.lag("last").over(Window.orderBy("part")), largest).alias("before"))
    within = Window.partitionBy("part").orderBy("key")
    rows = rows.withColumn("next_key", F.lag("key").over(within)).join(ends, "part")
    return rows.select("key", F.coalesce("next_key", "before").alias("next_key"), "n_chars", "copies")


def with_edited(docs: DataFrame, order: DataFrame) -> DataFrame:
    """(key, text, edited) for every row: the last third of ``edited`` is the beginning of the next document.

    ``order`` comes from :func:`next_rows`.  Only the beginnings that are needed
    travel from one document to another.
    """
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    wanted = order.select(F.col("next_key").alias("key"), F.col("key").alias("for_key"), cut.alias("cut"))
    texts = docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    given = texts.join(wanted, "key").select(F.col("for_key").alias("key"), "cut", F.expr("left(text, cut)").alias("new_end"))
    # equal rows give the same beginning, which is needed once
    rows = texts.join(given.dropDuplicates(["key"]), "key")
    edited = F.concat(F.expr("left(text, length(text) - cut)"), "new_end")
    return rows.select("key", "text", edited.alias("edited"))
