"""Shuffling a corpus into shards, in two passes, each within bounded memory.

The first pass scatters the rows by a seeded hash over buckets small enough for
a task's memory.  The second shuffles every bucket as Fisher and Yates do and
writes it.  The buckets in a row are one random order of the whole corpus, and
the shards are equal stretches of it, so their row counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes of rows in a bucket, about; a task holds a few times that.
BUCKET_BYTES = 16 << 20
# What a row takes besides its text.
ROW_BYTES = 64


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``docs`` (text and any other columns) below ``path``, one folder for each shard, and return them read back.

    Every row gets its ``shard`` and its ``slot``, its place in the shard from
    0 without gaps; input columns of these names are replaced.  Null and empty
    texts are dealt like all others, and copies of a text spread over all
    shards, as the hash takes the whole row.  With fewer rows than shards some
    shards have no folder; without rows there is none, and the result is empty.  The shuffled rows go straight to the files, so a
    task that is run again replaces its own rows and no others.
    """
    docs = docs.drop("shard", "slot")
    own = docs.columns
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    rows, total = docs.agg(F.count("*"), F.sum(size)).first()
    buckets = max(1, math.ceil((total or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *own), F.lit(buckets)).alias("bucket")

    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy(bucket).count()
    starts = starts.select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    filled = docs.select(bucket, F.struct(*own).alias("row")).repartition(buckets, "bucket")
    filled = filled.groupBy("bucket").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    # two numbers for each bucket of many megabytes, so the starts are small beside any corpus
    shuffled = filled.join(F.broadcast(starts), "bucket").select("before", F.shuffle("rows", seed).alias("rows"))
    dealt = shuffled.select("before", F.posexplode("rows").alias("at", "row"))
    dealt = dealt.select((F.col("before") + F.col("at")).alias("place"), "row")
    dealt = dealt.withColumn("shard", F.expr(f"CAST(place * {shards} DIV {max(rows, 1)} AS INT)"))
    first = F.expr(f"(shard * {rows}L + {shards - 1}) DIV {shards}")
    dealt = dealt.select("row.*", "shard", (F.col("place") - first).alias("slot"))
    dealt.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)
