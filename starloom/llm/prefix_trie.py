"""Trie of conversations: which of them begin with the same turns, and what sharing these would save.

The conversations are sorted, so those that share a beginning stand together.
Each task gets a stretch of the sorted row and the length of the beginning that
neighbours share.  Every beginning of every conversation is then looked up by
itself: two binary searches over range minima of these lengths find how far to
the left and right the conversations share it.  The ones between are its members.

Beginnings at the edge of a stretch may go on in the next one.  These are the
beginnings of a stretch's first and last conversation, so they are few; they
are put together at the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

# Turns in a stretch of sorted conversations, at most about.
STRETCH_TURNS = 1_000_000
NODES = (
    "stretch int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long, text_bytes long, ends string, at_start boolean, at_end boolean"
)
NODES_ARROW = pa.schema(
    [("stretch", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary())]
    + [(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "text_bytes")]
    + [("ends", pa.string()), ("at_start", pa.bool_()), ("at_end", pa.bool_())]
)


class RangeMinimum:
    """Minima of all ranges of a power of two in length, and searches over them."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for at in np.unique(level):
            own = level == at
            values = self.levels[at]
            found[own] = np.minimum(values[first[own]], values[last[own] - (1 << at) + 1])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row, from ``start`` on in the direction of ``step``, are ``least`` or more."""
        size, reached = len(self.levels[0]), np.zeros(len(start), np.int64)
        for at in reversed(range(len(self.levels))):
            low = start + step * reached - (0 if step > 0 else (1 << at) - 1)
            inside = (low >= 0) & (low + (1 << at) <= size)
            values = self.levels[at]
            reached += (inside & (values[np.clip(low, 0, len(values) - 1)] >= least)).astype(np.int64) << at
        return reached


def shared_lengths(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of first turns that each conversation shares with the one before; -1 for the first."""
    shared = np.zeros(len(lengths), np.int64)
    shared[:1], same, depth = -1, np.arange(1, len(lengths)), 0
    while len(same):
        same = same[(lengths[same] > depth) & (lengths[same - 1] > depth)]
        same = same[turns[starts[same] + depth] == turns[starts[same - 1] + depth]]
        shared[same] += 1
        depth += 1
    return shared


def sorted_nodes(stretch: int, conv_ids: np.ndarray, digests: pa.Array, sizes: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    """All different beginnings of sorted conversations, one row for each.

    ``key`` is set for those at an edge.  They count only what lies within the
    stretch, and only below other such beginnings, and ``ends`` lists the
    conversations that end there; for all others it is the digest of this list.
    """
    rows, starts = len(lengths), np.cumsum(lengths) - lengths
    shared = shared_lengths(digests.dictionary_encode().indices.to_numpy(), starts, lengths)
    minima = RangeMinimum(shared)

    # every beginning of every conversation: depth turns of conversation row
    row = np.repeat(np.arange(rows), lengths + 1)
    depth = np.arange(len(row)) - np.repeat(starts + np.arange(rows), lengths + 1)
    first = row - minima.reach(row, depth, -1)
    last = row + minima.reach(row + 1, depth, 1)
    new = first == row
    # the beginnings that a conversation is the first to have follow one another
    news = np.bincount(row[new], minlength=rows)
    before, lowest = np.cumsum(news) - news, shared + 1
    at = lambda owner, depth: before[owner] + depth - lowest[owner]
    is_root = depth == 0
    parent = np.where(is_root, -1, at(np.roll(first, 1), depth - 1))[new]
    row, depth, last = row[new], depth[new], last[new]

    at_start, at_end = row == 0, last == rows - 1
    edge = at_start | at_end
    convs, smallest = last - row + 1, RangeMinimum(conv_ids).between(row, last)
    text_bytes = np.where(depth > 0, np.append(sizes, 0)[np.minimum(starts[row] + depth - 1, len(sizes))], 0)
    children = np.bincount(parent[(parent >= 0) & ~edge], minlength=len(row))
    below = np.append(before, len(row))[last + 1]  # a node and all below it follow one another, up to here
    total = lambda values: (sums := np.append(0, np.cumsum(np.where(edge, 0, values))))[below] - sums[:-1]
    leaves, saved = total(children == 0), total((convs - 1) * text_bytes)

    # conversations that are equal follow one another, in order of their ids
    other = np.flatnonzero(np.append((shared[1:] != lengths[1:]) | (lengths[1:] != lengths[:-1]), True)) + 1
    until = other[np.searchsorted(other, row, side="right")]
    ids = conv_ids.astype(str)
    lists = [",".join(ids[a:b]) if ends else "" for a, b, ends in zip(row, until, depth == lengths[row])]
    lists = [ids if on_edge else hashlib.sha256(ids.encode()).hexdigest() for ids, on_edge in zip(lists, edge)]

    keys: list[bytes | None] = [None] * len(row)
    for node in np.flatnonzero(edge):
        keys[node] = b"" if depth[node] == 0 else hashlib.sha256(keys[parent[node]] + digests[starts[row[node]] + depth[node] - 1].as_py()).digest()
    above = [keys[p] if p >= 0 else None for p in parent]
    columns = [np.full(len(row), stretch), keys, above, depth, smallest, np.where(parent >= 0, smallest[parent], 0), convs, children, leaves, saved, text_bytes, lists, at_start, at_end]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES_ARROW)], schema=NODES_ARROW)


def _nodes_of_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    digests, sizes = (pa.concat_arrays(table[c].chunks).flatten() for c in ("digests", "sizes"))
    lengths = pc.list_value_length(table["digests"]).to_numpy().astype(np.int64)
    nodes = sorted_nodes(table["stretch"][0].as_py(), table["conv_id"].to_numpy(), digests, sizes.to_numpy(), lengths)
    for at in range(0, len(nodes), 10_000):
        yield nodes.slice(at, 10_000)


def _digests_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each key's lists joined by commas; the lists of a key follow one another."""
    key, found = None, None
    result = lambda: pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [found.hexdigest()]}, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))
    for batch in batches:
        for own, ids in zip(batch["key"], batch["ends"]):
            if own.as_py() != key:
                if found:
                    yield result()
                key, found = own.as_py(), hashlib.sha256(ids.as_py().encode())
            else:
                found.update(b"," + ids.as_py().encode())
    if found:
        yield result()


def listed_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) for ``turns`` (conv_id, turn, role, text): the digest and text size of each, in order.

    Turns are ordered by number, null first, and where it repeats by role and text.  A
    null role or text is like an empty one.  Turns without a conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    listed = rows.withColumn("at", F.row_number().over(order)).select(
        "conv_id", F.struct("at", digest.alias("digest"), F.octet_length("text").cast("long").alias("size")).alias("turn")
    )
    listed = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.withColumn("turns", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))))


def prefix_trie(conversations: DataFrame, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """One row for each different beginning of ``conversations`` (conv_id, turns), which has one row per conversation.

    ``turns`` lists (digest, size) of each turn, and turns with equal digests are
    the same.  Returns depth, the smallest conv_id of the members and of the parent's
    members, n_convs, n_children, n_leaves, saved_bytes (sizes that are spared below
    and at a node if each is kept once) and ends_sha256, the digest of the ids that
    end there.  All conversations share the root, also those without turns; without
    conversations there is none.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    paths = conversations.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes")).checkpoint()
    turns = paths.agg(F.sum(F.size("digests") + 1)).first()[0] or 0
    stretches = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(turns / stretch_turns))
    ordered = paths.repartitionByRange(stretches, "digests", "conv_id").sortWithinPartitions("digests", "conv_id")
    nodes = ordered.withColumn("stretch", F.spark_partition_id()).mapInArrow(_nodes_of_stretch, NODES).checkpoint()

    pieces = nodes.where("key IS NOT NULL")
    edges = _edge_nodes(pieces)
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    # a node within a stretch may hang on one at its edge, whose members are known only now
    parents = pieces.select("stretch", F.col("key").alias("parent_key")).join(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")), "parent_key")
    within = nodes.where("key IS NULL").join(parents, ["stretch", "parent_key"], "left")
    within = within.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).withColumnRenamed("ends", "ends_sha256")
    return within.select(*columns).unionByName(edges.select(*columns))


def _edge_nodes(pieces: DataFrame) -> DataFrame:
    """Put together the nodes that lie at the edges of stretches, from their ``pieces`` in each stretch."""
    merged = pieces.groupBy("key", "parent_key", "depth").agg(
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_children").alias("n_children"),
        F.max("text_bytes").alias("text_bytes"),
        F.min("stretch").alias("owner"),
    )
    hanging = merged.where("parent_key IS NOT NULL").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("hanging"))
    merged = merged.join(hanging, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("hanging", F.lit(0))).checkpoint()

    # each node counts in the first stretch that has it, for itself and all above it there
    found = pieces.select("stretch", "key", "depth", "at_start", "at_end", "n_leaves", "saved_bytes").join(merged.drop("depth"), "key")
    owned = F.col("owner") == F.col("stretch")
    own = {"n_leaves": F.col("n_children") == 0, "saved_bytes": (F.col("n_convs") - 1) * F.col("text_bytes")}
    deeper = Window.partitionBy("stretch").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for name, value in own.items():
        below = lambda side: F.sum(F.when(owned & side, value.cast("long")).otherwise(0)).over(deeper)
        start, end = F.col("at_start"), F.col("at_end")
        added = F.when(start, below(start)).otherwise(0) + F.when(end, below(end)).otherwise(0) - F.when(start & end, below(start & end)).otherwise(0)
        found = found.withColumn(f"all_{name}", F.col(name) + added)
    sums = found.groupBy("key").agg(*[F.sum(f"all_{name}").alias(name) for name in own])

    lists = pieces.where("ends <> ''").select("key", "stretch", "ends").repartition("key").sortWithinPartitions("key", "stretch")
    digests = lists.select("key", "ends").mapInArrow(_digests_of_lists, "key binary, ends_sha256 string")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    edges = merged.join(sums, "key").join(digests, "key", "left").join(parents, "parent_key", "left")
    return edges.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
