"""The prefix trie against a plain dictionary of prefixes, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from brewstat.llm.prefix_trie import centroid_totals, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, weight int"


def brute_trie(rows, silent=()):
    convs = {c: [] for c in silent}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [(r, t) for _, _, r, t in sorted(turns)] for c, turns in convs.items()}
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, inside in members.items():
        subtree = [m for m in members if m[:len(node)] == node]
        grown = {m[:-1] for m in members if m}
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                 sum(len(m) == len(node) + 1 for m in subtree), sum(m not in grown for m in subtree),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in subtree if m),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("largest", [1, 4, 1000])
def test_trie_matches_brute_force(spark, largest):
    rng = random.Random(largest)
    rows = []
    for c in range(60):
        turns = [rng.choice(["hi", "é", "", None]) for _ in range(rng.choice([1, 2, 3, 5, 9]))]
        rows += [(c, i, "user" if i % 2 else None, t, "x", 7) for i, t in enumerate(turns)]
    rows += [(c, i, "user", "same", "x", 7) for c in range(100, 140) for i in range(3)]  # copies
    rows += [(7, None, "user", "first", "x", 7), (7, 0, "user", "tie", "x", 7), (7, 0, "user", "tie", "x", 7)]
    rows += [(200, i, "user", f"long {i}", "x", 7) for i in range(40)] + [(None, 0, "user", "nobody", "x", 7)]
    silent = [(3,), (500,), (-4,)]
    got = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame(silent, "conv_id long"), largest).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_trie(rows, [c for c, in silent])


def test_trie_of_nothing_and_of_silent_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_trie(nothing).count() == 0
    [root] = prefix_trie(nothing, spark.createDataFrame([(2,), (1,)], "conv_id long")).collect()
    assert tuple(root) == (1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,2").hexdigest())


def test_centroid_totals_of_a_long_chain_and_random_forests():
    chain = centroid_totals([-1, *range(2999)], np.ones((3000, 1), dtype="int64"))
    assert chain[:, 0].tolist() == list(range(3000, 0, -1))
    rng = random.Random(3)
    parents = [-1 if rng.random() < 0.1 or not i else rng.randrange(i) for i in range(400)]
    values = np.array([[rng.randrange(9), 1] for _ in parents])
    want = values.copy()
    for v in reversed(range(400)):
        if parents[v] >= 0:
            want[parents[v]] += want[v]
    assert (centroid_totals(parents, values) == want).all()
