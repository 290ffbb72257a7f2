"""Jobs over the tables ``documents``, ``pages`` and ``embeddings`` of a folder.

Each takes ``(spark, tables_dir)``, applies one operator of this package to a
whole table and returns one row per document, page or neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, html_text, imatch, language_id, mixing, neighbours, repeats, sharding, simhash, token_files, warc
from starloom.llm.batches import prepare_texts
from starloom.llm.vantage_tree import nearest
from starloom.session import ensure_checkpoint_dir, new_workspace
from starloom.tables import read_table

# Documents whose id has this remainder are kept out of training, to measure accuracy on.
HELD_OUT, FOLDS = 2, 4
END_ID = 2
SMALLEST_REVISIT = 100


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    prepare_texts(spark)
    texts = html_text.main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id among those it is linked to."""
    prepare_texts(spark)
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record tells: size and digest of the payload, and what it revisits.

    Pages are written as web archives and read back.  Of pages with equal
    payloads the one with the smallest id holds the payload, and the others
    refer to it, unless the payload is too small to save anything.  Pages that
    share an id are each archived with their own payload.  A page without id
    refers to an equal page that has one, and holds its payload if there is none.
    """
    prepare_texts(spark)
    warc.register(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    large = pages.where(F.col("payload_bytes") >= SMALLEST_REVISIT).select("page_id", "payload_digest")
    firsts = large.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = F.col("page_id").isNull() | (F.col("page_id") > F.col("first"))
    revisits = large.join(firsts.where("first IS NOT NULL"), "payload_digest").where(later).distinct()
    revisits = revisits.select(F.col("page_id").alias("of_page"), F.col("payload_digest").alias("of_digest"), "first")
    same_page = F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("payload_digest") == F.col("of_digest"))

    address = lambda page: F.concat(F.lit("urn:page:"), F.col(page).cast("string"))
    again = F.col("first").isNotNull()
    records = pages.join(revisits, same_page, "left").select(
        F.coalesce(address("page_id"), F.lit("urn:page:")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(~again, F.col("payload")).alias("payload"),
        "payload_bytes",
        "payload_digest",
        address("first").alias("refers_to"),
    )
    path = new_workspace(spark, "archives")
    records.write.format("warc").mode("append").save(path)

    read = spark.read.format("warc").load(path)
    page = lambda column: F.expr(f"try_cast(substring_index({column}, ':', -1) AS BIGINT)")
    stored = F.col("payload").isNotNull()
    return read.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2, repeating."""
    ensure_checkpoint_dir(prepare_texts(spark))
    docs = read_table(spark, tables_dir, "documents")
    # the mix reads the sizes three times, the texts only once
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.with_copies(sized).select("doc_id", "size", "source_size", "target", taken)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files they are written to."""
    prepare_texts(spark)
    path = new_workspace(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, bpe.default_tokenizer("word_bpe_49k.json"), END_ID)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    prepare_texts(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    model = language_id.train(docs.where("NOT held_out"))
    return language_id.predict(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot after shuffling the corpus into 16 shards of equal row counts."""
    prepare_texts(spark)
    shards = sharding.write_shards(read_table(spark, tables_dir, "documents"), new_workspace(spark, "shards"))
    text = F.col("text").cast("binary")
    return shards.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edited text, and how like they are.

    The edited text ends in the beginning of the next document.  ``near_edited``
    compares a document with its edited text, ``near_next`` with that next document.
    Equal rows count as one there, and each of them is returned.
    """
    prepare_texts(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    order = neighbours.next_rows(docs)
    texts = neighbours.with_edited(docs, order)
    # one row for each text; the digest travels with the edited one only, as every row is repeated for its terms
    own = F.struct(F.lit(False).alias("is_edited"), F.col("text"), F.lit(None).cast("binary").alias("digest"))
    edited = F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"), F.unhex(F.sha2("edited", 256)).alias("digest"))
    rows = texts.select("key", F.inline(F.array(own, edited)))
    prints = imatch.hashes(rows, ["key", "is_edited", "digest"], imatch.lexicon(docs)).groupBy("key").agg(
        F.max(F.when(~F.col("is_edited"), F.col("hashes"))).alias("own"),
        F.max(F.when(F.col("is_edited"), F.col("hashes"))).alias("edited"),
        F.lower(F.hex(F.max("digest"))).alias("edited_sha256"),
    ).checkpoint()
    following = prints.select(F.col("key").alias("next_key"), F.col("own").alias("next"))
    found = prints.join(order, "key").join(following, "next_key")
    found = found.select(
        F.col("key.doc_id").alias("doc_id"),
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        imatch.as_text(F.col("own")).alias("fingerprint"),
        imatch.as_text(F.col("edited")).alias("edited_fingerprint"),
        imatch.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        imatch.likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.sequence(F.lit(1), F.col("copies")).alias("copies"),
    )
    return found.withColumn("copies", F.explode("copies")).drop("copies")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id is divisible by 20."""
    prepare_texts(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of what comes before, and a digest of the rest."""
    prepare_texts(spark)
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    prepare_texts(spark)
    return bpe_tokens(read_table(spark, tables_dir, "documents"), bpe.default_tokenizer("byte_bpe_50k.json")).drop("ids")


def bpe_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of each of ``docs`` (doc_id, text), their number and digest, and digest of the decoded text."""
    encoded = docs.select("doc_id", bpe.encode(F.coalesce("text", F.lit("")), tokenizer).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), tokenizer))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
