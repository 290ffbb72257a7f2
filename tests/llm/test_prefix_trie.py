"""Conversation trie against a plain one.  All conversations are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from starloom.llm.batches import prepare_texts
from starloom.llm.prefix_trie import listed_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict) -> list[tuple]:
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv_id)
    found = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if conversations[c] == path)
        parent = min(nodes[path[:-1]]) if path else None
        found.append((len(path), min(members), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def trie_of(spark, conversations: dict, **settings) -> list[tuple]:
    prepare_texts(spark)
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    listed = listed_turns(spark.createDataFrame(rows, TURNS))
    # conversations without turns have no rows, but may come out of an earlier step
    without = spark.createDataFrame([(c,) for c, turns in conversations.items() if not turns], "conv_id long")
    listed = listed.unionByName(without.withColumn("turns", F.array().cast(listed.schema["turns"].dataType)))
    return sorted(map(tuple, prefix_trie(listed, **settings).collect()), key=repr)


@pytest.mark.parametrize("stretch_turns", [10, 1_000_000])
def test_trie_equals_a_plain_one(spark, stretch_turns):
    draw = random.Random(2)
    conversations = {i: tuple((draw.choice("ua"), draw.choice(["", "é", "no"])) for _ in range(draw.randint(0, 5))) for i in range(120)}
    conversations |= {200 + i: (("u", "hot"), ("a", "yes")) for i in range(60)}  # equal ones over many tasks
    conversations |= {300: (("u", "hot"),) * 50, 301: (("u", "hot"),) * 40 + (("a", ""),)}
    assert trie_of(spark, conversations, stretch_turns=stretch_turns) == plain_trie(conversations)


def test_trie_of_one_conversation_and_of_none(spark):
    for conversations in ({7: (("u", "a"),)}, {7: ()}, {}):
        assert trie_of(spark, conversations) == plain_trie(conversations)


def test_turns_with_nulls_and_ties_come_in_a_fixed_order(spark):
    prepare_texts(spark)
    rows = [(1, 0, "u", "x"), (1, None, None, None), (1, 0, "a", "é"), (None, 0, "u", "lost"), (2, 5, "", ""), (2, 5, None, None)]
    found = {r.conv_id: r.turns for r in listed_turns(spark.createDataFrame(rows, TURNS)).collect()}
    assert [t["size"] for t in found[1]] == [0, 2, 1] and found[2][0] == found[2][1] and found[1][0] == found[2][0] and set(found) == {1, 2}
