"""Long repeats over a whole corpus, found byte by byte, and texts without them.

Every string of ``LEAST`` bytes has a place that only its own bytes decide: that of
the smallest hash among its ``ANCHOR``-byte substrings, its anchor.  So equal strings
meet if texts are compared by anchor alone.  The strings of an anchor lie side by
side, and together they are its context, a little longer than one of them.

1. Anchors that the corpus has once are left out, and with them most of the text.
2. Of equal contexts all but the first repeat it as a whole.
3. Different contexts of one anchor may share strings still.  Their text goes to one
   task, which sorts all suffixes and scans the lengths of their common prefixes with
   a stack: each interval of this tree is a repeat with all its occurrences.  It is
   maximal if the bytes before them differ; otherwise a longer one takes its place.
   An anchor with a great many contexts is split into its strings instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir, new_workspace

LEAST = 100
ANCHOR = 36
# More contexts of one anchor than this are not compared in one task.
MANY_CONTEXTS = 20_000
# Bytes of text that are scanned for anchors, and bytes of contexts that are sorted, at a time.
SCAN_BYTES = 1 << 20
SORT_BYTES = 2 << 20
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A substring's hash is the sum of its bytes' numbers times powers of an odd factor, modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15
BYTE_NUMBERS = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
MIX = np.uint64(0xD6E8FEB86659FD93)
PLACE = np.uint64((1 << 32) - 1)


def _powers(factor: int, count: int) -> np.ndarray:
    found = np.full(count, factor, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


class Hashes:
    """Hashes of all substrings of ``text``, each from two sums."""

    powers = _powers(FACTOR, SCAN_BYTES + LEAST)
    inverse = _powers(pow(FACTOR, -1, 1 << 64), SCAN_BYTES + LEAST)

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTE_NUMBERS[text] * self.powers[: len(text)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def each(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length]


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def find_anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, strings, anchor, context) of every context in ``text``, whose documents end at ``ends``.

    A context starts at ``start`` and has so many ``strings`` of ``LEAST`` bytes, one
    starting at each byte; the others are the hashes of its anchor and of all its text.
    """
    found = []
    for low in range(0, max(len(text) - LEAST + 1, 0), SCAN_BYTES):
        hashes = Hashes(part := text[low : low + SCAN_BYTES + LEAST - 1])
        anchors = hashes.each(ANCHOR)
        mixed = anchors * MIX
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        first = smallest_within(mixed & ~PLACE | np.arange(len(mixed), dtype=np.uint64), LEAST - ANCHOR + 1)
        place = (first & PLACE).astype(np.int64)
        starts = np.arange(len(place))
        starts = starts[starts + low + LEAST <= ends[np.searchsorted(ends, starts + low, side="right")]]
        if len(starts):
            new = np.flatnonzero(np.append(True, (np.diff(place[starts]) != 0) | (np.diff(starts) != 1)))
            count, start = np.diff(np.append(new, len(starts))), starts[new]
            found.append((start + low, count, anchors[place[start]], hashes.of(start, start + count + LEAST - 1)))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else tuple(np.zeros((4, 0), np.uint64))


def _anchors_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset :][: len(batch) + 1].astype(np.int64)
        if offsets[-1] == offsets[0]:
            continue
        text = np.frombuffer(batch["text"].buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets -= offsets[0]
        start, strings, anchor, context = find_anchors(text, offsets[1:])
        owner = np.searchsorted(offsets[1:], start.astype(np.int64), side="right")
        columns = [batch["doc_id"].take(pa.array(owner)), batch["tie"].take(pa.array(owner))]
        columns += [pa.array((start.astype(np.int64) - offsets[owner]).astype(np.int32)), pa.array(strings.astype(np.int32))]
        columns += [pa.array(c.view(np.int64)) for c in (anchor, context)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tie", "start", "strings", "anchor", "context"])


def prefix_intervals(common: np.ndarray) -> list[tuple[int, int, int]]:
    """(length, first, last) of each interval of sorted suffixes that share ``length`` bytes and no more.

    ``common`` has the length of the prefix that each suffix shares with the one
    before, 0 where it is too short to count.
    """
    found, stack = [], []
    for at, length in enumerate([*common.tolist(), 0]):
        first = at - 1
        while stack and stack[-1][0] > length:
            longer, first = stack.pop()
            found.append((longer, first, at - 1))
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


def maximal_repeats(texts: list[bytes], strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """All maximal repeats of ``LEAST`` bytes or more that start among the first ``strings`` bytes of each text.

    Returns the text and the offset of each sorted suffix, and (length, first, last)
    for each repeat: the suffixes from ``first`` to ``last`` are its occurrences.
    """
    owner = np.repeat(np.arange(len(texts)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    # suffixes that share no string with another one are left out before sorting
    number = {}
    alike = np.array([number.setdefault(texts[t][o : o + LEAST], len(number)) for t, o in zip(owner.tolist(), offset.tolist())], np.int64)
    shared = np.bincount(alike, minlength=1)[alike] > 1
    owner, offset = owner[shared], offset[shared]
    if not len(owner):
        return owner, offset, []
    lengths = np.array([len(t) for t in texts])[owner] - offset
    suffixes = np.array([texts[t][o:] for t, o in zip(owner.tolist(), offset.tolist())])
    order = np.argsort(suffixes, kind="stable")
    owner, offset, lengths = owner[order], offset[order], lengths[order]
    rows = suffixes[order].view(np.uint8).reshape(len(order), -1)
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(1), differs.argmax(1), rows.shape[1])
    common = np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))
    intervals = prefix_intervals(np.append(0, np.where(common >= LEAST, common, 0)))
    # the byte before, or a number of its own where a text begins
    before = np.array([texts[t][o - 1] if o else -1 - at for at, (t, o) in enumerate(zip(owner.tolist(), offset.tolist()))])
    changes = np.append(0, np.cumsum(before[1:] != before[:-1]))
    return owner, offset, [(length, first, last) for length, first, last in intervals if changes[last] > changes[first]]


def later_occurrences(texts: list[bytes], strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the stretches of ``texts`` that repeat an earlier one, in the order given."""
    owner, offset, repeats = maximal_repeats(texts, strings)
    begins = np.cumsum([0, *map(len, texts)])
    # within a group of texts with the same anchor an earlier text is an earlier place
    place, covered = begins[owner] + offset, np.zeros(len(owner), np.int64)
    for length, first, last in repeats:
        own = covered[first : last + 1]
        earliest = place[first : last + 1].argmin()
        kept = own[earliest]
        np.maximum(own, length, out=own)
        own[earliest] = kept
    change = np.zeros(begins[-1] + 1, np.int64)
    np.add.at(change, place[covered > 0], 1)
    np.add.at(change, (place + covered)[covered > 0], -1)
    inside = np.cumsum(change) > 0
    # a stretch ends with its text
    edges = np.flatnonzero(np.append(inside[:1], inside[1:] != inside[:-1]))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(begins, start, side="right") - 1
    cut = np.searchsorted(begins, end, side="left") - 1
    parts = cut - text + 1
    text = np.repeat(text, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, end = np.maximum(np.repeat(start, parts), begins[text]), np.minimum(np.repeat(end, parts), begins[text + 1])
    return text, start - begins[text], end - begins[text]


def _repeats_of_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the contexts of each anchor; those of one anchor follow one another, the earliest first."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) < SORT_BYTES:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        anchors = table["anchor"].to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
        if last:
            yield from _compared(table.slice(0, last))
        waiting = table.slice(last).to_batches()
    if waiting:
        yield from _compared(pa.Table.from_batches(waiting))


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    text, start, end = later_occurrences(table["text"].to_pylist(), table["strings"].to_numpy())
    table = table.select(["doc_id", "tie", "start"]).combine_chunks().take(pa.array(text))
    at = table["start"].to_numpy()
    for batch in table.select(["doc_id", "tie"]).append_column("start", pa.array((at + start).astype(np.int32))).append_column("end", pa.array((at + end).astype(np.int32))).to_batches():
        yield batch


SPANS = "doc_id long, tie long, start int, end int"


def repeated_spans(docs: DataFrame, many_contexts: int = MANY_CONTEXTS) -> DataFrame:
    """(doc_id, tie, start, end): bytes of ``docs`` (doc_id, tie, text) covered by strings that also start earlier.

    ``text`` is binary.  Earlier is a smaller (doc_id, tie), or an earlier start in
    the same text.  Spans of a text may overlap.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_workspace(spark, "repeats")
    anchors = "doc_id long, tie long, start int, strings int, anchor long, context long"
    docs.mapInArrow(_anchors_of_documents, anchors).write.parquet(f"{path}/anchors")
    found = spark.read.parquet(f"{path}/anchors")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("context") < F.max("context")).alias("varies"))
    # written first, so that Spark can split the join where an anchor is very common
    repeated = repeated.where("n > 1").drop("n").checkpoint()
    found.join(repeated, "anchor").write.parquet(f"{path}/repeated")

    found = spark.read.parquet(f"{path}/repeated")
    place = F.struct("doc_id", "tie", "start")
    firsts = found.groupBy("anchor", "context", "strings", "varies").agg(F.min(place).alias("first")).checkpoint()
    copies = found.join(firsts.drop("strings", "varies"), ["anchor", "context"]).where(place > F.col("first"))
    whole = copies.select("doc_id", "tie", "start", (F.col("start") + F.col("strings") + LEAST - 1).alias("end"))

    varied = firsts.where("varies").select("first.*", "strings", "anchor")
    wanted = varied.groupBy("doc_id", "tie").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("wanted"))
    wanted = wanted.select(F.col("doc_id").alias("_doc_id"), F.col("tie").alias("_tie"), "wanted")
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("tie") == F.col("_tie")))
    texts = texts.select("doc_id", "tie", "text", F.explode("wanted").alias("own")).select("doc_id", "tie", "text", "own.*")
    piece = F.substring("text", F.col("start") + 1, F.col("strings") + LEAST - 1)
    texts = texts.select("doc_id", "tie", "start", "strings", "anchor", piece.alias("text"))
    texts.dropDuplicates(["doc_id", "tie", "start"]).write.parquet(f"{path}/contexts")

    contexts = spark.read.parquet(f"{path}/contexts")
    many = contexts.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > many_contexts).select("anchor").checkpoint()
    few = contexts.join(many, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "tie", "start")
    parts = few.mapInArrow(_repeats_of_contexts, SPANS)
    return whole.union(parts).union(_repeated_strings(contexts.join(many, "anchor", "left_semi")))


def _repeated_strings(contexts: DataFrame) -> DataFrame:
    """The strings of ``contexts`` that also start earlier, each counted by itself."""
    at = F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("at")
    strings = contexts.select("doc_id", "tie", "start", "text", at)
    strings = strings.select("doc_id", "tie", (F.col("start") + F.col("at")).alias("start"), F.substring("text", F.col("at") + 1, F.lit(LEAST)).alias("string"))
    place = F.struct("doc_id", "tie", "start")
    firsts = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    later = strings.join(firsts, "string").where(place > F.col("first"))
    return later.select("doc_id", "tie", "start", (F.col("start") + LEAST).alias("end"))


REMOVED = "removed array<struct<start:int, end:int>>, kept binary"


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The merged spans of each text, and what is left of it."""
    removed, kept = [], []
    for text, own in zip(texts, spans):
        text, merged = text.as_py(), []
        for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        edges = [0, *(edge for span in merged for edge in (span["start"], span["end"])), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append(merged)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())], ["removed", "kept"])


def remove_repeats(docs: DataFrame, many_contexts: int = MANY_CONTEXTS) -> DataFrame:
    """Take out of ``docs`` (doc_id, text) every byte covered by ``LEAST`` bytes that also start earlier.

    Adds to all columns ``removed``, the spans (start, end) of bytes taken out, and
    ``kept``, the other bytes.  Texts are compared as UTF-8, so ``kept`` may hold parts
    of a character.  Null texts are empty.  A document without doc_id comes before all
    others, and documents that share one are in order of a hash of their texts; rows that
    are equal in both count as one document and each get its result.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("removed", "kept")]
    text = F.coalesce("text", F.lit("")).cast("binary")
    tie = F.xxhash64("text")
    before = spark.conf.get(CLEANUP, None)
    # every step is written, and what it shuffled is of no use after that
    spark.conf.set(CLEANUP, "true")
    try:
        spans = repeated_spans(docs.select("doc_id", tie.alias("tie"), text.alias("text")), many_contexts)
        spans = spans.groupBy("doc_id", "tie").agg(F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint()
    finally:
        spark.conf.set(CLEANUP, before or "false")
    spans = spans.select(F.col("doc_id").alias("_doc_id"), F.col("tie").alias("_tie"), "spans")
    found = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (tie == F.col("_tie")), "left")
    without = F.arrow_udf(_without, REMOVED)
    return found.select(*own, without(text, "spans").alias("_found")).select(*own, "_found.*")
