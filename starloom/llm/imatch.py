"""Document fingerprints by I-Match over several random parts of a lexicon.

The lexicon holds the terms that are neither too common to tell documents apart
nor too rare to survive an edit: those within a band of inverse document
frequency.  Of each document the distinct lexicon terms are sorted and hashed,
once over the whole lexicon and once for each of ``PARTS`` random parts of it.
An edit changes only the hashes of parts that hold a changed term, so the share
of equal hashes tells how near two documents are.  The parts come in three
sizes, so that short and long documents alike have parts with about one of their
terms, which tell the most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms in 0.5 to 10 percent of all documents.
IDF_BAND = (math.log(10), math.log(200))
# A term belongs to a part with a chance of one in so many; there are PARTS // 3 parts of each size.
PART_CHANCES = (64, 256, 1024)
PARTS = 63
# Two documents are compared by the smallest parts of which so many hold terms of either.
TELLING_PARTS = 8
# What separates terms: everything in ASCII that is neither letter nor digit.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Short hash of no terms at all.
EMPTY = 43
# The hash over the whole lexicon has 64 bits, held as so many numbers of 16, since for texts
# without terms in any part it is all that tells them apart.
WHOLE = 4


def distinct_terms(text: Column) -> Column:
    """Distinct lower-case terms of a whole text; a null text has none."""
    terms = F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_TERMS)
    return F.array_remove(F.array_distinct(terms), "")


def lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """(term, parts) for every term of ``docs`` (text) within the band, ``parts`` being a bit for each random part.

    Each of its terms occurs in a fixed share of the documents at least, so
    there are no more of them than the terms of an average document over that
    share, however many documents there are.
    """
    documents = docs.count()
    frequency = docs.select(F.explode(distinct_terms(F.col("text"))).alias("term")).groupBy("term").count()
    idf = F.log(F.lit(float(max(documents, 1))) / F.col("count"))
    chosen = frequency.where(idf.between(*idf_band))
    parts = F.lit(0).cast("long")
    for part in range(PARTS):
        drawn = F.pmod(F.xxhash64(F.lit(part), "term"), F.lit(PART_CHANCES[part // (PARTS // len(PART_CHANCES))])) == 0
        parts = parts.bitwiseOR(F.when(drawn, F.lit(1 << part)).otherwise(0))
    return chosen.select("term", parts.alias("parts"))


def short_hash(terms: Column) -> Column:
    """Hash of a list of terms from 1 to 65535; an empty list gives EMPTY, as xxhash64 then returns its seed, 42."""
    return (F.pmod(F.xxhash64(terms), F.lit(65535)) + 1).cast("int")


def whole_hash(number: Column) -> list[Column]:
    """The 64 bits of ``number`` as WHOLE numbers from 0 to 65535, highest first."""
    return [F.shiftright(number, 16 * at).bitwiseAND(F.lit(0xFFFF)).cast("int") for at in reversed(range(WHOLE))]


def hashes(texts: DataFrame, keys: list[str], terms: DataFrame) -> DataFrame:
    """Add ``hashes`` to the distinct ``keys`` of ``texts`` (keys, text): WHOLE + PARTS numbers.

    The first WHOLE are the hash of all the document's lexicon terms, or of all
    its terms if the lexicon has none of them.  Then comes one for each part,
    EMPTY if the document has no term in it.  Equal texts have equal hashes; null and empty
    texts have the same.
    """
    rows = texts.select(*keys, distinct_terms(F.col("text")).alias("terms"))
    rows = rows.withColumn("all", F.xxhash64(F.array_sort("terms")))
    rows = rows.select(*keys, "all", F.posexplode_outer("terms").alias("at", "term"))
    # bounded by the share of documents that each of its terms is in
    found = rows.join(F.broadcast(terms), "term", "left").where("parts IS NOT NULL OR at IS NULL OR at = 0")
    entry = F.when(F.col("parts").isNotNull(), F.struct("term", "parts"))
    found = found.groupBy(*keys).agg(F.first("all").alias("all"), F.array_sort(F.collect_set(entry)).alias("found"))
    first = F.when(F.size("found") > 0, F.xxhash64(F.col("found.term"))).otherwise(F.col("all"))
    # most terms are in no part, so they are left out once and not once for each part
    drawn = F.filter("found", lambda entry: entry["parts"] != 0).alias("drawn")
    found = found.select(*keys, first.alias("first"), drawn)
    return found.select(*keys, F.array(*whole_hash(F.col("first")), *map(part_hash, range(PARTS))).alias("hashes"))


def part_hash(part: int) -> Column:
    """Hash of those entries in the column ``drawn`` that belong to ``part``; EMPTY if there are none."""
    return short_hash(F.filter("drawn", lambda entry: entry["parts"].bitwiseAND(F.lit(1 << part)) != 0))


def as_text(numbers: Column) -> Column:
    """Fingerprint as text: four hexadecimal digits for each number."""
    return F.lower(F.array_join(F.transform(numbers, lambda h: F.lpad(F.hex(h), 4, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among those that either document has, from 0 to 1; documents without terms are alike."""
    pairs = F.zip_with(one, other, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    either = lambda start, length: F.filter(F.slice(pairs, start, length), lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    same = (F.slice(one, 1, WHOLE) == F.slice(other, 1, WHOLE)).cast("int")
    # the hash over the whole lexicon counts as one, and every document has it
    chosen = F.concat(F.array(F.struct(same.alias("a"), F.lit(1).alias("b"))), either(WHOLE + 1, PARTS))
    size = PARTS // len(PART_CHANCES)
    for group in range(len(PART_CHANCES)):
        telling = either(WHOLE + 1 + group * size, size)
        chosen = F.when(F.size(telling) >= TELLING_PARTS, telling).otherwise(chosen)
    return F.aggregate(chosen, F.lit(0.0), lambda n, p: n + (p["a"] == p["b"]).cast("int")) / F.size(chosen)
