"""The prefix tree against one built in plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shoplens.llm.prefix_tree import prefix_tree

ROWS = "conv_id long, turn long, role string, text string, depth int, key string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items()}


def rows_of(conversations):
    return [(c, i, role or None, text or None, 1, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]


def shared_beginnings() -> dict[int, list[tuple[str, str]]]:
    r = random.Random(5)
    made = {i: [] for i in range(-2, 90)}
    for i in made:
        giver = made[r.randrange(-2, i)] if i > 0 else []
        own = [(r.choice(["user", "assistant", ""]), r.choice(["é", "", "yes", "no, " * 5])) for _ in range(r.randrange(12))]
        made[i] = giver[: r.randrange(12)] + own
    long = [("user", str(k % 7)) for k in range(150)]  # spans several bands of bands
    return made | {100: long, 101: long[:140] + [("user", "other")] * 3, 102: long[:70], 103: long}


def test_every_node_of_shared_and_deep_conversations(spark):
    conversations = shared_beginnings()
    rows = rows_of(conversations)
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "conv_id long")
    found = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, ROWS), ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(conversations)


def test_many_conversations_end_at_one_node(spark):
    conversations = {i: [("user", "same")] for i in range(3000)}
    found = {tuple(r) for r in prefix_tree(spark.createDataFrame(rows_of(conversations), ROWS)).collect()}
    assert found == plain_tree(conversations)


def test_rows_without_conversation_null_turns_and_repeated_rows(spark):
    rows = [(None, 1, "user", "lost", 1, ""), (1, 2, "user", "b", 1, ""), (1, None, None, "a", 1, ""),
            (1, 2, "user", "b", 1, ""), (2, 7, "", "a", 1, "")]
    found = {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == plain_tree({1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a")]})


@pytest.mark.parametrize("named, nodes", [([], 0), ([4, 3], 1)])
def test_no_turns(spark, named, nodes):
    tree = prefix_tree(spark.createDataFrame([], ROWS), spark.createDataFrame([(c,) for c in named], "conv_id long"))
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in tree.collect()] == [(3, 0, 2, 1)] * nodes
