"""Surrogate keys: hash keys, repeatable sequence ids and unique ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.util import as_col
from starloom.session import stored_once

# Hash buckets by which rows are sorted first when they are numbered.
ID_BUCKETS = 1 << 16
# Rows of one task whose copies are kept together when rows are numbered.
CHUNK_ROWS = 10_000


def hash_key(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id's decimal text followed directly by
    the start time as ``yyyy-MM-dd HH:mm:ss``.  NULL in either gives NULL."""
    return F.md5(
        F.concat(
            as_col(session_id).cast("string"),
            F.date_format(as_col(start_time), "yyyy-MM-dd HH:mm:ss"),
        )
    )


def unique_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add distinct bigint ids with gaps, without a shuffle."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def sequence_ids(
    df: DataFrame,
    id_col: str,
    order_cols: Sequence[str],
    start: int = 1,
    buckets: int = ID_BUCKETS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps, repeatably.

    Rows are sorted over all tasks, first by one of ``buckets`` hash buckets and then
    by ``order_cols`` and the other columns.  They are stored in that order with their
    place in their partition, so that an id is that place after the rows of the
    partitions before.  The same input always gets the same numbers, however it is
    partitioned.  Copies of a row are interchangeable: they are also sorted by
    where they come from, in chunks of ``chunk_rows``, so very many copies are spread over
    tasks.

    ``df`` is shuffled and stored once, at once.
    """
    names = df.columns
    order = [F.col(c).asc_nulls_first() for c in [*order_cols, *(c for c in names if c not in order_cols)]]
    dealt = df.withColumn("_seq_bucket", F.pmod(F.xxhash64(*names), F.lit(buckets)))
    dealt = dealt.withColumn("_seq_chunk", F.floor(F.monotonically_increasing_id() / chunk_rows))
    order = ["_seq_bucket", *order, "_seq_chunk"]
    placed = dealt.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored_once(placed.select(*names, F.monotonically_increasing_id().alias("_seq_place")), "numbered_rows")

    # the place holds the partition above its lowest 33 bits, and the row's number in the partition in these
    partition = F.shiftright("_seq_place", 33).alias("_seq_partition")
    earlier = Window.orderBy("_seq_partition").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(partition).agg(F.count(F.lit(1)).alias("_seq_size"))
    # one short row per partition
    offsets = sizes.select("_seq_partition", F.coalesce(F.sum("_seq_size").over(earlier), F.lit(0)).alias("_seq_offset"))
    numbered = placed.withColumn("_seq_partition", partition).join(F.broadcast(offsets), "_seq_partition")
    row = F.col("_seq_place").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.select(*names, (F.col("_seq_offset") + row + start).cast("bigint").alias(id_col))
