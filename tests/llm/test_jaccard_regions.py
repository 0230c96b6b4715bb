"""The Jaccard join against all pairs, on texts made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from brewstat.llm.jaccard_regions import shared_at_least, similar_documents, spare

DOCS = "doc_id long, text string, size long, node string, component string"


def brute_groups(rows, percent=85, words=4):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(words, len(found))
        sets.append({tuple(found[i:i + k]) for i in range(len(found) - k + 1)} if found else set())
    label = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            label = [label[i] if c == label[j] else c for c in label]
    lowest = {c: min((r[0] for r, x in zip(rows, label) if x == c and r[0] is not None), default=None) for c in set(label)}
    return sorted(((r[0], len(s), lowest[c]) for r, s, c in zip(rows, sets, label)), key=str)


def texts(rng):
    """Near copies at all distances around the limit, in one large and many small groups, plus odd texts."""
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    out = [None, "", " \n\t", "one", "ONE", "one two", "a b c", "a b c d", "a b c d e", "é ß É", "a a a a a a a", "a a a a"]
    for size, copies in ((100, 60), (40, 8), (300, 8), (12, 8), (700, 4)):
        base = rng.choices(words, k=size)
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                text[rng.randrange(size)] = rng.choice(words)
            out.append(" ".join(text[rng.randrange(1 + size // 20):]))
    out += [" ".join(passage + rng.choices(words, k=n)) for n in (5, 9, 10, 11, 12, 60, 200) for _ in range(3)]
    return out + [" ".join(rng.choices(words, k=50)) for _ in range(30)] + out[15:20]


@pytest.mark.parametrize("bound", [300, 2500, 1 << 20])
def test_groups_match_all_pairs(spark, bound):
    rng = random.Random(bound)
    rows = list(enumerate(texts(rng)))
    rng.shuffle(rows)
    rows += [rows[0], rows[5], (None, rows[9][1]), (None, "nobody has this text"), (None, None), (3, "second text of an id")]
    table = spark.createDataFrame([(i, t, 1, "n", "c") for i, t in rows], DOCS)
    got = similar_documents(table, bound=bound).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_groups(rows)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_partners_share_enough_of_their_first_shingles():
    rng = random.Random(8)
    for _ in range(3000):
        a, b, both = rng.randrange(12), rng.randrange(12), rng.randrange(1, 90)
        if 100 * both < 85 * (a + b + both):
            continue
        pool = rng.sample(range(1000), a + b + both)
        x, y = sorted(pool[:a + both]), sorted(pool[a:])
        first = [set(s[:spare(len(s)) * 4 // 3 + 1]) for s in (x, y)]
        assert len(first[0] & first[1]) >= max(shared_at_least(len(x)), shared_at_least(len(y)))
