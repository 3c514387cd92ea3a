"""The trie of conversations against one built turn by turn in memory, on made-up turns."""

import hashlib
import random

import pytest

from orderlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, x string, first long"


def plain_trie(rows, others=()):
    paths = {c: [] for c in [*others, *(r[0] for r in rows)] if c is not None}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", hashlib.sha256((r[3] or "").encode()).hexdigest())):
        if c is not None:
            paths[c].append((role or "", text or ""))
    members = {}
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(o) == len(n) + 1 and o[: len(n)] == n for o in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in ids if len(paths[c]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = members[node[:-1]][0] if node else None
        found.append((ids[0], len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def trie(spark, rows, others=None):
    turns = spark.createDataFrame([(*r, 1, "clash", 2) for r in rows], SCHEMA)
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, others).collect()), key=str)


def conversations(seed, n=120, longest=30):
    """Made-up conversations that branch off each other at any turn, some of them copies."""
    draw, known = random.Random(seed), [[]]
    for _ in range(n):
        start = draw.choice(known)
        known.append(start[: draw.randrange(len(start) + 1)] + [(draw.choice(["user", "bot", None]), draw.choice(["a b", "c", "", None, "d e  f"])) for _ in range(draw.choice([0, 0, 1, 5, longest]))])
    return [(7 * c, t, *turn) for c, path in enumerate(known) for t, turn in enumerate(path)]


@pytest.mark.parametrize("seed", [1, 2])
def test_every_node(spark, seed):
    rows = conversations(seed)
    assert trie(spark, rows) == plain_trie(rows)


def test_long_conversation_in_stretches_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRETCH", 4)
    monkeypatch.setattr(prefix_trie, "IDS", 3)
    long = [(5, t, "user", f"w{t % 3}") for t in range(70)]
    copies = [(c, t, "user", f"w{t % 3}") for c in (-4, *range(8, 20)) for t in range(12)]
    odd = [(7, None, "user", "w0"), (7, 4, "user", "x"), (7, 4, "user", "x"), (7, 4, None, None), (None, 1, "user", "lost")]
    assert trie(spark, long + copies + odd) == plain_trie(long + copies + odd)


def test_conversations_without_turns_belong_to_the_root(spark):
    rows = [(3, 1, "user", "hello there"), (4, 1, "user", "hello there")]
    others = spark.createDataFrame([(1,), (3,), (None,), (20000,)], "conv_id long")
    assert trie(spark, rows, others) == plain_trie(rows, (1, 20000))
    assert trie(spark, [], others) == plain_trie([], (1, 3, 20000))
    assert trie(spark, []) == []
