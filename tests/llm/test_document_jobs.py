"""Jobs over whole tables against plain Python, with missing, repeated and empty rows.

All texts and pages are made up for the tests.
"""

import hashlib
import zlib

import pytest

from starloom.llm import jobs, mixing
from starloom.llm.batches import prepare_texts

PAGES = "page_id long, url string, html string"
DOCUMENTS = "doc_id long, text string, source string, lang string"
A, B = "<p>" + "a" * 200, "<p>" + "b" * 200


def table(spark, folder, name: str, rows: list[tuple], schema: str) -> str:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def archived(spark, folder, payloads: list[tuple]) -> list[tuple]:
    path = table(spark, folder, "pages", [(i, None, html) for i, html in payloads], PAGES)
    found = jobs.archived_pages(spark, path).collect()
    return [(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in found]


def as_record(page_id, html, refers_to=None) -> tuple:
    payload = (html or "").encode()
    kind = "response" if refers_to is None else "revisit"
    return page_id, hashlib.sha256(payload).hexdigest(), len(payload), kind, refers_to


def same(found: list[tuple], expected: list[tuple]) -> bool:
    return sorted(found, key=repr) == sorted(expected, key=repr)


def test_the_smallest_page_of_equal_payloads_is_the_response(spark, tmp_path):
    short, long = "s" * 99, "é" * 50
    found = archived(spark, tmp_path, [(4, A), (3, A), (9, A), (1, short), (2, short), (5, long), (6, long), (7, None), (8, "")])
    expected = [as_record(3, A), as_record(4, A, 3), as_record(9, A, 3), as_record(1, short), as_record(2, short)]
    assert same(found, expected + [as_record(5, long), as_record(6, long, 5), as_record(7, None), as_record(8, "")])


def test_pages_that_share_an_id_keep_their_own_payloads(spark, tmp_path):
    found = archived(spark, tmp_path, [(1, A), (5, A), (5, B), (None, A), (None, B), (None, "c" * 200)])
    expected = [as_record(1, A), as_record(5, A, 1), as_record(5, B), as_record(None, A, 1), as_record(None, B, 5)]
    assert same(found, expected + [as_record(None, "c" * 200)])


def test_shards_of_a_table(spark, tmp_path):
    texts = [None, "", "é", *["copy"] * 30]
    path = table(spark, tmp_path, "documents", [(i, t, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    found = sorted(jobs.sharded_documents(spark, path).collect(), key=lambda r: r.doc_id)
    assert [(r.size, r.text_crc32) for r in found] == [(len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts]
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert set(slots) == set(range(16)) and {len(s) for s in slots.values()} == {2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("job", [jobs.sharded_documents, jobs.document_tokens, jobs.mixed_documents, jobs.document_fingerprints])
def test_a_table_without_documents_gives_no_rows(spark, tmp_path, job):
    assert job(spark, table(spark, tmp_path, "documents", [], DOCUMENTS)).count() == 0


def test_tables_without_pages_or_vectors_give_no_rows(spark, tmp_path):
    path = table(spark, tmp_path, "pages", [], PAGES)
    assert jobs.archived_pages(spark, path).count() == 0 and jobs.page_texts(spark, path).count() == 0
    table(spark, tmp_path, "embeddings", [], "vec_id long, embedding array<float>")
    assert jobs.nearest_embeddings(spark, path).count() == 0


def plain_targets(sizes: dict) -> dict:
    """Each source's target: weights 3, 1, 2 in order of name, none above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, left, total = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, set(order), 1.5 * sum(sizes.values())
    found = {}
    while left:
        level = (total - sum(found.values())) / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * level > 2 * sizes[s]}
        found |= {s: 2.0 * sizes[s] for s in full} or {s: weights[s] * level for s in left}
        left = left - full if full else set()
    return found


def test_the_mix_meets_plain_targets(spark, tmp_path):
    rows = [(i, "w " * (i % 50), ["a", "b", "c", None, "e"][min(i % 11, 4)], None) for i in range(3000)]
    path = table(spark, tmp_path, "documents", rows, DOCUMENTS)
    found, sizes = jobs.mixed_documents(spark, path).collect(), {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets = plain_targets(sizes)
    for source in sizes:
        ids = {i for i, _, s, _ in rows if s == source}
        own = [r for r in found if r.doc_id in ids]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(r.target == pytest.approx(targets[source]) and r.taken <= 2 * r.size for r in own)
        assert sum(r.taken for r in own) == pytest.approx(targets[source], rel=0.02)
    assert sorted(map(tuple, found)) == sorted(map(tuple, jobs.mixed_documents(spark, path).collect()))


def test_no_documents_are_dealt_by_source_alone(spark, tmp_path):
    prepare_texts(spark)
    docs = spark.createDataFrame([(i, f"s{i % 3}", i) for i in range(100)], "doc_id long, source string, size long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mixing.with_copies(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_source = [line for line in plan.splitlines() if "Exchange hashpartitioning(_source#" in line and "_class" not in line]
    # only the sums of the size classes, a few hundred rows for each source, are dealt so
    assert len(by_source) == 1
