"""The tree of conversations against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlake.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def built_turn_by_turn(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1]) if path else 0
    return {(found[0], len(path), members[path[:-1]][0] if path else None, len(found), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(ends[path]).encode()).hexdigest()) for path, found in members.items()}


@pytest.mark.parametrize("ranges", ["1", "8", "60"])
def test_equals_a_tree_built_turn_by_turn(spark, ranges):
    draw = random.Random(2)
    rows = []
    for conv in range(600):
        if conv % 3 == 0:  # a third are copies of one conversation
            said = ["hello", "hi", "bye"]
        else:
            said = draw.choices(["hello", "hi", None, "", "Ünïcode 👍"], k=draw.randint(1, 6))
        rows += [(conv * 7 - 100, turn if turn else draw.choice([None, 0]), "user" if turn % 2 else None, text) for turn, text in enumerate(said)]
    rows += [(5000, turn, "user", "again") for turn in range(300)] + [(5001, turn, "user", "again") for turn in range(299)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 as path", "'x' as node")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = [tuple(r) for r in conversation_trie(table).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == len(set(got))
    assert set(got) == built_turn_by_turn(rows)


def test_empty_table_and_rows_without_conversation(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversation_trie(spark.createDataFrame([(None, 0, "user", "hi")], SCHEMA)).count() == 0
