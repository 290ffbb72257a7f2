"""Repeat removal against a search through all strings.  All texts are made up for the tests."""

import random

import numpy as np
import pytest

from starloom.llm import repeats
from starloom.llm.batches import prepare_texts


def plain(texts: list[bytes]) -> list[tuple[bytes, int]]:
    """What is left of each text, and the number of stretches taken out."""
    seen, found = set(), []
    for text in texts:
        removed = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - repeats.LEAST + 1):
            string = text[at : at + repeats.LEAST]
            if string in seen:
                removed[at : at + repeats.LEAST] = True
            seen.add(string)
        kept = bytes(b for b, gone in zip(text, removed) if not gone)
        found.append((kept, int(removed[0]) + int((np.diff(removed.astype(int)) == 1).sum())))
    return found


def made_up_texts(seed: int, count: int) -> list[str | None]:
    draw = random.Random(seed)
    words = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(n))
    passages = [words(draw.randint(10, 80)) for _ in range(6)]
    texts = [None, "", "x" * 99, "x" * 300, "x" * 250, "ab" * 200, words(500), "\0" * 150, "a" + "\0" * 120]
    for _ in range(count):
        parts = [words(draw.randint(0, 30)) if draw.random() < 0.5 else draw.choice(passages) for _ in range(draw.randint(1, 5))]
        texts.append(draw.choice(["", " "]).join(parts))
        if draw.random() < 0.3:  # nearly the same text again
            at = draw.randint(0, len(texts[-1]))
            texts.append(texts[-1][:at] + words(1) + texts[-1][at + 3 :])
    return texts + texts[20:25]


@pytest.mark.parametrize("many_contexts", [repeats.MANY_CONTEXTS, 2])
def test_what_is_left_equals_a_search_through_all_strings(spark, many_contexts):
    prepare_texts(spark)
    texts = made_up_texts(1, 150)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    found = repeats.remove_repeats(docs, many_contexts).orderBy("doc_id").collect()
    expected = plain([(t or "").encode() for t in texts])
    assert [(bytes(r.kept), len(r.removed)) for r in found] == expected and [r.text for r in found] == texts


def test_documents_without_an_id_of_their_own(spark):
    prepare_texts(spark)
    long, other = "one text of more than a hundred bytes, " * 3, "another text that is more than a hundred bytes long, " * 2
    rows = [(5, long), (5, long), (None, other), (1, other), (7, long + other)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {(r.doc_id, r.text): len(r.kept) for r in found}
    assert len(found) == 5 and kept[5, long] == len(long) and kept[None, other] == len(other) and kept[1, other] == kept[7, long + other] == 0
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeats_come_with_all_occurrences():
    shared = bytes(range(1, 121))
    texts = [b"a" + shared + b"x", b"b" + shared + b"y", b"c" + shared[:110] + b"z"]
    owner, offset, groups = repeats.maximal_repeats(texts, np.array([22, 22, 12]))
    found = {(length, tuple(sorted(owner[first : last + 1].tolist()))) for length, first, last in groups}
    assert found == {(120, (0, 1)), (110, (0, 1, 2))}


@pytest.mark.parametrize("scanned", [repeats.SCAN_BYTES, 700])
def test_every_string_has_one_context_that_its_bytes_decide(monkeypatch, scanned):
    monkeypatch.setattr(repeats, "SCAN_BYTES", scanned)
    texts = [(t or "").encode() for t in made_up_texts(4, 30)]
    all_text, ends, anchors, found = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), {}, []
    for start, strings, anchor, _ in zip(*(c.tolist() for c in repeats.find_anchors(all_text, ends))):
        for at in range(start, start + strings):
            found.append(at)
            assert anchors.setdefault(all_text[at : at + repeats.LEAST].tobytes(), anchor) == anchor
    assert found == [end - len(t) + at for t, end in zip(texts, ends) for at in range(len(t) - repeats.LEAST + 1)]
