"""Near-duplicate documents by SimHash fingerprints, searched by the generalised pigeonhole principle.

Two fingerprints of 64 bits are linked if at most ``MAX_BITS`` bits differ.
The bits are cut into partitions, and partition i gets a threshold t_i so that
the sum of t_i + 1 is one more than ``MAX_BITS``; then any two linked
fingerprints differ in at most t_i bits of some partition i.  Bits that go
together across the corpus share a partition, and the thresholds, some of them
-1 (the partition is not searched), are those for which the corpus is expected
to need the least work.  Candidates found in a partition are checked on all 64
bits.

Only distinct fingerprints take part, so exact copies cost nothing.  Where very
many different fingerprints share a partition's value, checking every pair
would take the square of their number.  Those are linked by the points between
them instead: two fingerprints differ in at most 4 bits exactly if some value
lies within 2 bits of both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.session import ensure_checkpoint_dir

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
# Bits that go together are kept in groups of this many; partitions are made of whole groups.
GROUP_BITS = 4
# Rows of keys that one task checks at a time.
SLOT_ROWS = 500_000
# More different fingerprints than this under one key are linked by the points between them.
HOT_KEY = 20_000
# Keys of up to this many fingerprints are checked all at once, larger ones each on its own.
SMALL_KEY = 32


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: a bit is set if over half the shingles' hashes have it."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    bounds = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in bounds], ">u8")
    counts = np.zeros(BITS, np.int64)
    for start in range(0, last, 1 << 16):
        some = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit number; 0 for a null text or one without words."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_text(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return of(text)


def bits_of(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each value, the lowest bit first."""
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def summed(prints: DataFrame, measure, size: int) -> np.ndarray:
    """Sum over all ``prints`` of ``measure(values)``, an array of ``size`` numbers for each batch."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += measure(batch.column("print").to_numpy(zero_copy_only=False)).ravel()
        yield pa.RecordBatch.from_pydict({"at": np.arange(size, dtype="i4"), "value": total})

    parts = prints.select("print").mapInArrow(partial, "at int, value double").groupBy("at").agg(F.sum("value"))
    total = np.zeros(size)
    for at, value in parts.collect():  # ``size`` rows, a few thousand at most
        total[at] = value
    return total


def correlated_groups(prints: DataFrame, n: int) -> list[list[int]]:
    """The 64 bits in groups of GROUP_BITS that go together most, by their correlation over all fingerprints."""
    both = summed(prints, lambda v: (b := bits_of(v).astype(np.float64)).T @ b, BITS * BITS).reshape(BITS, BITS)
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    tie = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    left, groups = set(range(BITS)), []
    while left:
        group = [max(sorted(left), key=lambda b: tie[b, sorted(left)].max())]
        left.remove(group[0])
        while len(group) < GROUP_BITS:
            group.append(max(sorted(left), key=lambda b: tie[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def distance_chances(prints: DataFrame, groups: list[list[int]], n: int) -> list[np.ndarray]:
    """For each group of bits, how likely two fingerprints differ in 0, 1, ... of its bits.

    Exact over the whole corpus, as it comes from the counts of every value of the group.
    """
    values = 1 << GROUP_BITS
    weights = 1 << np.arange(GROUP_BITS)

    def counts(found: np.ndarray) -> np.ndarray:
        bits = bits_of(found).astype(np.int64)
        return np.array([np.bincount(bits[:, g] @ weights, minlength=values) for g in groups], np.float64)

    tables = summed(prints, counts, len(groups) * values).reshape(len(groups), values) / max(n, 1)
    apart = np.bitwise_count(np.arange(values)[:, None] ^ np.arange(values)[None, :])
    return [np.bincount(apart.ravel(), np.outer(t, t).ravel(), GROUP_BITS + 1) for t in tables]


def keys_per_print(width: int, threshold: int) -> float:
    """Keys that a fingerprint gets in a partition: about half its bits are set, up to ``threshold`` are cleared."""
    return sum(math.comb(width // 2, k) for k in range(threshold + 1))


def search_plan(prints: DataFrame, n: int, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Partitions of the bits (those to search) and their thresholds, for the least expected work.

    For two to eight partitions of equal width, dynamic programming shares out
    the thresholds: the best cost of the first partitions is known for every
    sum of t_i + 1 so far.  The cost of a partition is its keys and the pairs
    of fingerprints expected to meet in it.
    """
    groups = correlated_groups(prints, n)
    chances = distance_chances(prints, groups, n)
    best: tuple[float, list] = (math.inf, [])
    for parts in range(2, 9):
        cuts = [round(i * len(groups) / parts) for i in range(parts + 1)]
        states: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for a, b in zip(cuts, cuts[1:]):
            bits = [bit for group in groups[a:b] for bit in group]
            near = np.array([1.0])
            for table in chances[a:b]:
                near = np.convolve(near, table)
            costs = {-1: 0.0}
            for t in range(max_bits + 1):
                # writing and sorting a key costs about as much as checking twenty pairs
                costs[t] = 20 * n * keys_per_print(len(bits), t) + n * n / 2 * near[: t + 1].sum()
            reached: dict[int, tuple[float, list]] = {}
            for used, (cost, plan) in states.items():
                for t, more in costs.items():
                    to = used + t + 1
                    if to <= max_bits + 1 and cost + more < reached.get(to, (math.inf,))[0]:
                        reached[to] = cost + more, plan + ([(bits, t)] if t >= 0 else [])
            states = reached
        best = min(best, states[max_bits + 1], key=lambda x: x[0])
    return best[1]


def partition_keys(values: np.ndarray, bits: list[int], threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys under which fingerprints meet if they differ in up to ``threshold`` of ``bits``.

    A key is the partition's value with up to ``threshold`` of its set bits
    cleared; two values meet at what they have in common.  Yields the positions
    in ``values`` and their keys.
    """
    own = values & np.array(sum(1 << b for b in bits), np.uint64).astype(np.int64)
    for k in range(threshold + 1):
        for some in combinations(bits, k):
            mask = np.array(sum(1 << b for b in some), np.uint64).astype(np.int64)
            at = np.flatnonzero((own & mask) == mask)
            yield at, own[at] ^ mask


def distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of bits that differ; numpy counts the bits of a negative number's absolute value, hence the view."""
    return np.bitwise_count((one ^ other).view(np.uint64))


def linked(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join up the fingerprints of one key as all pairs within ``max_bits`` would."""
    links, left = [], prints
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            origin = np.full(len(left), -1)
            for start in range(0, len(front), 256):
                some = front[start : start + 256]
                near = distance(some[:, None], left[None, :]) <= max_bits
                origin = np.where((origin < 0) & near.any(axis=0), start + near.argmax(axis=0), origin)
            found = origin >= 0
            links.extend(zip(front[origin[found]].tolist(), left[found].tolist()))
            front, left = left[found], left[~found]
    return links


def links_in_slot(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links among fingerprints that share a key."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    found = [np.empty((0, 2), np.int64)]
    small = np.repeat(sizes <= SMALL_KEY, sizes)
    for step in range(1, min(SMALL_KEY, sizes.max(initial=0))):
        at = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step]))
        at = at[distance(prints[at], prints[at + step]) <= max_bits]
        found.append(np.stack([prints[at], prints[at + step]], axis=1))
    for start, size in zip(starts[sizes > SMALL_KEY], sizes[sizes > SMALL_KEY]):
        found.append(np.array(linked(prints[start : start + size], max_bits), np.int64).reshape(-1, 2))
    return np.concatenate(found)


def near_links(prints: DataFrame, n: int, max_bits: int = MAX_BITS, hot_key: int = HOT_KEY) -> DataFrame:
    """Links (a, b) that join all ``prints`` (distinct; n of them) within ``max_bits`` of each other."""
    plan = search_plan(prints, n, max_bits)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False)
            for part, (bits, threshold) in enumerate(plan):
                for at, key in partition_keys(values, bits, threshold):
                    yield pa.RecordBatch.from_pydict(
                        {"part": np.full(len(at), part, "i4"), "key": key, "print": values[at]}
                    )

    keys = prints.select("print").mapInArrow(keyed, "part int, key long, print long")
    hot = keys.groupBy("part", "key").count().where(F.col("count") > hot_key).select("part", "key").checkpoint()
    rows = n * sum(keys_per_print(len(bits), t) for bits, t in plan)
    slots = max(1, math.ceil(rows / SLOT_ROWS))

    def check(slot: pd.DataFrame) -> pd.DataFrame:
        found = [
            links_in_slot(same["key"].to_numpy(), same["print"].to_numpy(), max_bits) for _, same in slot.groupby("part")
        ]
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    usual = keys if hot.isEmpty() else keys.join(hot, ["part", "key"], "left_anti")
    usual = usual.withColumn("slot", F.pmod(F.xxhash64("part", "key"), F.lit(slots)))
    links = usual.groupBy("slot").applyInPandas(check, "a long, b long")
    if hot.isEmpty():
        return links
    return links.union(links_by_points(keys.join(hot, ["part", "key"], "left_semi").select("print").distinct(), max_bits))


def links_by_points(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that have a value between them, without comparing pairs.

    Every value within half of ``max_bits`` of a fingerprint is listed, and all
    fingerprints around a value are linked to the smallest of them.
    """
    reach = max_bits // 2

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False)
            for k in range(reach + 1):
                for some in combinations(range(BITS), k):
                    mask = np.array(sum(1 << b for b in some), np.uint64).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"point": values ^ mask, "print": values})

    points = prints.mapInArrow(around, "point long, print long")
    least = points.groupBy("point").agg(F.min("print").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = points.join(least, "point").select(F.col("least").alias("a"), F.col("print").alias("b"))
    return links.where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a document reaches over links,
    itself included.  Null texts, empty ones and those without words have
    fingerprint 0 and are linked like any other.  Rows without doc_id take part
    too; a component of only such rows has no id.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that a value in the middle links exactly")
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")).checkpoint()
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(near_links(classes, classes.count(), max_bits))
    classes = classes.join(components.withColumnRenamed("node", "print"), "print", "left")
    classes = classes.withColumn("component", F.coalesce("component", "print"))
    ids = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(classes.join(ids, "component").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )
