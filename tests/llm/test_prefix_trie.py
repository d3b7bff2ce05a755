"""The prefix tree against one that is built from all prefixes.

All turns here are made up for the tests.
"""

import hashlib
import random
import re

import pytest

from aeroloom.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, container string"


def plain_trie(convs):
    """``convs`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1]))
                    for n in below if n)
        ends = sorted(c for c in own if len(convs[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                    sum(len(n) == len(node) + 1 for n in below), len(leaf), saved,
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("limit", [1, 4, 1000])
def test_nodes_equal_those_of_all_prefixes(spark, limit, monkeypatch):
    monkeypatch.setattr(prefix_trie, "JOINED_IDS", 3)
    rng = random.Random(limit)
    texts = ["", "one", "two words", "a\tb\nc", "é"]
    convs = {}
    for c in range(60):
        base = convs[rng.randrange(c)][:rng.randint(0, 4)] if c and rng.random() < 0.7 else []
        convs[c * 7 - 20] = convs[c] = base + [(rng.choice(["user", "bot"]), rng.choice(texts))
                                               for _ in range(rng.randint(0, 2))]
    convs |= {1000 + i: convs[5] for i in range(20)}  # many copies of one conversation
    rows = [(c, i, role or None, text or None, "x")
            for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    lists = prefix_trie.turn_lists(spark.createDataFrame(rows, TURNS))
    empty = spark.createDataFrame([(c,) for c, turns in convs.items() if not turns], "conv_id long")
    lists = lists.unionByName(empty, allowMissingColumns=True).selectExpr(
        "conv_id", "coalesce(turns, array()) AS turns")
    assert got(prefix_trie.prefix_trie(lists, limit)) == plain_trie(convs)


def test_odd_turns(spark):
    rows = [(1, None, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", ""),
            (2, 5, None, None, ""), (None, 1, "user", "lost", ""), (3, 1, "user", "long " * 50_000, "")]
    lists = prefix_trie.turn_lists(spark.createDataFrame(rows, TURNS))
    assert got(prefix_trie.prefix_trie(lists)) == plain_trie(
        {1: [("user", "b"), ("user", "a"), ("user", "a")], 2: [("", "")],
         3: [("user", "long " * 50_000)]})
    assert prefix_trie.prefix_trie(lists.limit(0)).count() == 0
