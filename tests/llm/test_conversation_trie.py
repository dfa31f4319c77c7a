"""The conversation trie against nested loops over all beginnings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from contrail.llm.conversation_trie import conversation_trie
from contrail.llm.node_slots import SlotTable

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string, whole int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[: len(node)] == node] for node in members}

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    rows = set()
    for node, ids in members.items():
        below = list(subtree(node))
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.add((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
            sum(not children[m] for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def made_up_conversations(seed: int, count: int, longest: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chat turns from few words, so that many beginnings are shared."""
    rng = random.Random(seed)
    roles = ["user", "assistant", ""]
    return {7 * k - 30: [(rng.choice(roles), rng.choice(["", "é日", "hello", "x"])) for _ in range(rng.randrange(1, longest))]
            for k in range(count)}


def rows_of(conversations: dict) -> list[tuple]:
    rows = [(c, t if t else None, role or None, text or None, "clash", "clash", 1)
            for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("block_rows", [50, 200_000])
def test_every_node(spark, block_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40 if block_rows == 50 else 10_000)
    try:
        conversations = made_up_conversations(1, 200, 9)
        conversations[5000] = [("user", "hello")] * 120  # a long one, cut between blocks, and its copy
        conversations[5001] = [("user", "hello")] * 121
        turns = spark.createDataFrame([*rows_of(conversations), (None, 1, "user", "lost", "", "", 1)], SCHEMA).repartition(4)
        named = spark.createDataFrame([(c,) for c in [*conversations, 9000, 9001, 9001, None]], "conv_id long")
        found = [tuple(r) for r in conversation_trie(turns, named, block_rows).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found))
    assert set(found) == expected(conversations | {9000: [], 9001: []})


def test_shuffled_owner_lookup(spark):
    """Owners of shared parents are also found where no side may be broadcast."""
    spark.conf.set("contrail.broadcast.maxBytes", "0")
    try:
        conversations = made_up_conversations(4, 150, 4)
        found = conversation_trie(spark.createDataFrame(rows_of(conversations), SCHEMA)).collect()
    finally:
        spark.conf.unset("contrail.broadcast.maxBytes")
    assert {tuple(r) for r in found} == expected(conversations)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_distinct_and_checked():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**63), 2**63 - 1, 5000), rng.integers(0, 3, 5000)
    a[:3], b[:3] = 7, [0, 1, 2]
    table = SlotTable(a, b)
    assert sorted(table.find(a, b)) == list(range(5000))
    assert (table.find(a, b + 3) == -1).all()
