"""Every stage of the corpus pipeline on odd rows, which are made up for the tests."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import bpe

COLUMNS = "doc_id long, text string, source string, lang string, size string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    sounds = {"aa": ["ka", "ri", "mo", "tu"], "bb": ["sch", "ung", "eit", "ber"]}
    text = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), f"s{i % 3}", lang, "clash", None) for i in range(200) for lang in ["ab"[i % 2] * 2]]
    rows += [(200 + i, rows[0][1], None, None, None, None) for i in range(30)]  # copies of the first text
    rows += [rows[1], rows[1]]  # equal rows
    rows += [(2, text("aa"), "s0", "aa", None, None), (None, text("bb"), "s1", "bb", None, None)]  # repeated id, no id
    rows += [(300, None, "s1", "aa", None, None), (301, "", "s1", None, None, None), (302, rows[3][1] * 300, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, docs, name, stage):
    found = stage(spark, docs, "")
    assert found.count() > 0
    if (name, stage) != corpus_pipeline.STAGES[-1]:
        assert found.columns == docs.columns
    assert stage(spark, docs.where("false"), "").count() == 0


def test_documents_without_known_language_go(spark, docs):
    found = corpus_pipeline.identify_language(spark, docs, "")
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    assert kept == {*range(230), None, 302}


def test_one_document_of_each_group_stays(spark, docs):
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in found)
    assert ids == sorted([-1, *range(200), 2, 300, 302])
    assert len({r.text for r in found}) == len(found)


def test_encoded_corpus_holds_the_ids_of_every_text(spark, docs):
    library = Tokenizer.from_file(bpe.default_tokenizer("byte_bpe_50k.json"))
    few = docs.where("doc_id < 5")
    texts = sorted(library.encode(r.text, add_special_tokens=False).ids for r in few.collect())
    found = corpus_pipeline.encode(spark, few, "").collect()
    assert sorted(r.ids for r in found) == texts
    assert all(r.n_tokens == len(r.ids) for r in found)
