"""The prefix tree against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from eventide.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (
            min(held), len(node), min(members[node[:-1]]) if node else -1, len(held), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, held in members.items()
    )


def found(result) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in result.select(COLUMNS).collect())


def test_trees_of_short_and_long_conversations(spark):
    """Made-up turns: shared openings, exact copies, and conversations that run
    through several bands, one splitting off another deep down."""
    rng = random.Random(5)
    turns = [(role, text) for role in ("user", "assistant") for text in ("a", "bé", "")]
    talks = {c: [rng.choice(turns) for _ in range(rng.randint(0, 6))] for c in range(0, 9000, 30)}
    deep = [rng.choice(turns) for _ in range(600)]
    talks |= {9001: deep, 9002: deep[:450] + [("user", "other")] * 40, 9003: deep, 9004: deep[:256], 9005: deep[:255]}
    rows = [(c, t, role, text, 0) for c, said in talks.items() for t, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == tree(talks)


def test_odd_turns(spark):
    """Made-up rows: null turns come first, null texts are empty, a repeated row
    is a second turn, and rows without a conversation are left out."""
    rows = [
        (1, 0, "user", "x", 0), (1, None, None, None, 0), (2, None, "", "", 0), (2, 5, "user", "x", 0), (2, 5, "user", "x", 0),
        (3, 0, "user", "long " * 50_000, 0), (4, 0, "user", "long " * 50_000, 0), (None, 0, "user", "x", 0),
    ]
    long = ("user", "long " * 50_000)
    want = {1: [("", ""), ("user", "x")], 2: [("", ""), ("user", "x"), ("user", "x")], 3: [long], 4: [long]}
    table = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie(table)) == tree(want)
    assert prefix_trie(table.limit(0)).collect() == []
