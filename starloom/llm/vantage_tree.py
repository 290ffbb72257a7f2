"""Nearest neighbours by inner product, with one vantage-point tree for each shard of the vectors.

A vantage-point tree needs distances that obey the triangle inequality.  So each
vector gets one more component that brings all of a shard to the same length,
and queries are scaled to length one with that component zero: then the nearest
vector is the one with the largest inner product.  At each node of the tree the
inequality tells how near the other side can be at best, and the side is left
out if that is farther than ``factor`` times the distance of the k-th vector
found so far.  A factor of one gives exact search, a smaller one looks at less.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

SHARD_ROWS = 1 << 15
QUERY_ROWS = 1 << 13
LEAF_ROWS = 512
# Scores this close are told apart by the exact sum only.
CLOSE = 1e-9


class Tree:
    """Vantage-point tree over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.vectors, self.bound = vectors, float(lengths.max())
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.bound - lengths, 0))])
        self.root = self.build(np.arange(len(vectors)))

    def build(self, rows: np.ndarray):
        """A leaf (its rows), or a vantage point, a radius and the nodes within and beyond it."""
        if len(rows) <= LEAF_ROWS:
            return rows
        # of a few points, the one whose distances differ most separates best
        tried = rows[np.linspace(0, len(rows) - 1, 5).astype(int)]
        some = self.points[rows[:: max(1, len(rows) // 256)]]
        spread = [np.linalg.norm(some - self.points[t], axis=1).std() for t in tried]
        vantage = self.points[tried[int(np.argmax(spread))]]
        far = np.linalg.norm(self.points[rows] - vantage, axis=1)
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        return vantage, float(far[order[half]]), self.build(rows[order[:half]]), self.build(rows[order[half:]])

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) that hold every query's ``k`` best rows found, ties included."""
        scaled = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        best = np.full((len(queries), k), -np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def reach(active: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(1 + self.bound - 2 * best[active].min(axis=1), 0))

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                scores = scaled[active] @ self.vectors[node].T
                who, which = np.nonzero(scores >= best[active].min(axis=1, keepdims=True) - CLOSE)
                found.append((active[who], node[which], scores[who, which]))
                both = np.concatenate([best[active], scores], axis=1)
                best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
                return
            vantage, radius, within, beyond = node
            away = np.sqrt(np.maximum(1 + vantage @ vantage - 2 * (scaled[active] @ vantage[:-1]), 0))
            inside = away < radius
            for near, far, mine in ((within, beyond, inside), (beyond, within, ~inside)):
                visit(near, active[mine])
                gap = np.abs(away[mine] - radius)
                visit(far, active[mine][gap <= factor * reach(active[mine]) + CLOSE])

        visit(self.root, np.arange(len(queries)))
        who, which, scores = map(np.concatenate, zip(*found))
        kept = scores >= best.min(axis=1)[who] - CLOSE
        return who[kept], which[kept]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is neither zero nor holds a null or a component that is not finite."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, factor: float = 1.0, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` its ``k`` nearest of ``vectors``, itself left out.

    Both have the columns vec_id and vector.  Scores are inner products of the
    original vectors in double precision; ties go to the smaller vec_id.
    Vectors that are null, zero, or hold a null or a component that is not
    finite take no part, and only vectors of equal length meet.  Of equal
    vectors the ``k`` + 1 smallest ids stand for all, as others can't be among
    the nearest; ids that repeat count once for each different vector.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors, queries = (
        usable(df.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))).distinct()
        for df in (vectors, queries)
    )
    copies = Window.partitionBy("vector").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    vectors, queries = vectors.checkpoint(), queries.checkpoint()
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    width = F.size("vector").alias("width")
    held = vectors.select("vec_id", "vector", width, shard.alias("shard"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "vector", width, block.alias("block")).select("*", every(shards).alias("shard"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not (left.num_rows and right.num_rows):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        rows, wanted = matrix(left["vector"]), matrix(right["vector"])
        ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        # one more than asked for, as a query may find itself
        who, which = Tree(rows).search(wanted, min(k + 1, len(rows)), factor)
        other = query_ids[who] != ids[which]
        who, which = who[other], which[other]
        scores = (wanted[who] * rows[which]).sum(axis=1)
        order = np.lexsort((ids[which], -scores, who))
        who, which, scores = who[order], which[order], scores[order]
        first = np.searchsorted(who, who)
        top = np.arange(len(who)) - first < k
        return pa.table([query_ids[who[top]], ids[which[top]], scores[top]], names=names)

    keys = ["shard", "block", "width"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
