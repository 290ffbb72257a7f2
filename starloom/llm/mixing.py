"""Mixing sources to target weights by systematic sampling.

Every source gets a target share of the mix.  A document's expected number of
copies is its source's target over the source's size.  Within the source the
documents stand in a row, the expected copies are summed up along it, one
random offset is added, and a document is emitted once for each whole number
that the sum passes at it.  So each document comes its expected number of times,
rounded up or down, and the source as a whole comes out near its target, the
nearer because the row is ordered by size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast
from starloom.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are summed as whole multiples of this fraction, so every run gets the same sums.
UNIT = 1 << 26
# Documents of one source and size class are spread over so many groups, each summed in one task.
GROUPS = 256


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add the column ``target`` to ``sizes``, one row per source (source, source_size).

    Sources ordered by code point, null last, take ``weights`` in turn,
    repeating.  Together they get ``share`` times all sizes, in proportion to
    the weights, but none gets over ``most`` times its own size; what one can't
    take goes to the others by weight.  Then each target is the smaller of the
    source's limit and its weight times one common level.  With the sources
    ordered by how soon they are full, the level is found where it first stays
    below the next source's limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    rows = rows.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everywhere)
    target = F.least(F.col("limit"), F.coalesce(F.col("weight") * level, F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add to ``docs`` (doc_id, source, size) source_size, target and ``copies``.

    Columns of these names in the input are replaced; all others are kept.
    A null source is a source like any other, a source whose sizes are all 0
    gets no copies.  Ties and repeated rows are ordered by id and then by hash,
    so reruns with the same seed agree.
    """
    docs = docs.drop("source_size", "target", "copies")
    own = docs.columns
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    # a key that is never null, to join by
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    targets = source_targets(sizes, weights, share, most)
    targets = targets.select(key.alias("_source"), "source_size", "target").checkpoint()
    # one short row for each source: where they are few, no document is dealt by its source
    rows = docs.withColumn("_source", key).join(bounded_broadcast(targets), "_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("_units", F.round(expected * UNIT).cast("long"))

    # sixteen size classes to each doubling keep the row nearly in order of size
    rows = rows.withColumn("_class", F.floor(16 * F.log2(F.col("size") + 1.0)))
    rows = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *own))
    rows = rows.withColumn("_group", F.pmod("_hash", F.lit(GROUPS)))
    place = ["_source", "_class", "_group"]
    # kept, as it is read twice: a short row for each source, class and group
    groups = rows.groupBy(*place).agg(F.sum("_units").alias("_sum")).checkpoint()
    # summed up along the classes of a source first, then along the groups of a class
    classes = groups.groupBy("_source", "_class").agg(F.sum("_sum").alias("_class_sum"))
    earlier = Window.partitionBy("_source").orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "_source"), F.lit(UNIT))
    start = F.coalesce(F.sum("_class_sum").over(earlier), F.lit(0)) + offset
    classes = classes.select("_source", "_class", start.alias("_class_start"))
    before = Window.partitionBy("_source", "_class").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).join(classes, ["_source", "_class"])
    groups = groups.select(*place, (F.col("_class_start") + F.col("_before")).alias("_start"))
    within = Window.partitionBy(*place).orderBy("size", "doc_id", "_hash").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_end", F.sum("_units").over(within)).join(groups, place)
    end = F.col("_start") + F.col("_end")
    copies = F.floor(end / UNIT) - F.floor((end - F.col("_units")) / UNIT)
    return rows.select(*own, "source_size", "target", copies.cast("int").alias("copies"))


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: every row of ``docs`` (doc_id, source, text) as often as it is drawn."""
    own = docs.columns
    sized = docs.select(F.struct(*own).alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    drawn = with_copies(sized, seed=seed, **targets).where("copies > 0")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
