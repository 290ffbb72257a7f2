"""From raw documents to token ids: language filter, near-duplicate removal, source mix, encoding.

``STAGES`` lists the stages.  Each takes (spark, docs, tables_dir) and returns a
DataFrame, which is written and read again before the next stage.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, language_id, mixing, simhash
from starloom.llm.batches import prepare_texts
from starloom.llm.jobs import bpe_tokens
from starloom.session import new_workspace

# A text whose likeliest language is less likely than this is no text in any known language.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents have."""
    prepare_texts(spark)
    found = language_id.predict(docs, language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)
    return found.where(known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Rows are told apart by their id and a hash of the whole row, so documents
    without id, or with an id that others have too, are kept or dropped by their
    text like all others.  Of rows that are equal in every column one stays.
    """
    prepare_texts(spark)
    own = docs.columns
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*own).alias("hash"))
    keyed = docs.withColumn("_key", key)
    found = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    firsts = found.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select(*own)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that the sources come near their target weights; some come twice, some not at all."""
    prepare_texts(spark)
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document with the digests that prove the round trip."""
    prepare_texts(spark)
    return bpe_tokens(docs, bpe.default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    path = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
