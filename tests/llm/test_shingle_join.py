"""Similar documents against a comparison of all pairs, on made-up rows."""

import random

import numpy as np

from tidyfeed.llm.components import connected_components
from tidyfeed.llm.shingle_join import least_difference, near_duplicates, parity_sketch


def brute_force(rows, percent=80, width=5):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted(((d, len(s), least.get(top(i), d)) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def test_equals_all_pairs(spark):
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 3)))

    rows, passage = [], [word() for _ in range(40)]
    for i in range(60):
        base = [word() for _ in range(rng.randint(3, 80))] + passage * (i % 3 == 0)
        for _ in range(rng.choice([1, 1, 2, 6])):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows) * 7 % 1009, rng.choice([" ", "\n", "  "]).join(text).title()))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), rows[0], rows[0],
             (None, rows[1][1]), (None, "alone here"), (rows[2][0], "same id other text " * 3), (2005, "w " * 40000)]
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, kind int")
    got = near_duplicates(docs).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows)
    assert near_duplicates(docs.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 50)]
    loops = [(7, 7), (300, 301), (301, 300)]
    got = connected_components(spark.createDataFrame(chain + star + loops, "u long, v long")).collect()
    want = {(i, 0) for i in range(1, 41)} | {(100 + i, 100) for i in range(1, 50)} | {(301, 300)}
    assert {tuple(r) for r in got} == want


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size in (1, 5, 64, 65, 3000):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for kept in (0, size // 2, size):
            b = np.concatenate([a[:kept], rng.integers(0, 1 << 63, size // 3, dtype=np.uint64)])
            if len(b):
                sketches = [np.frombuffer(parity_sketch(np.unique(x)), dtype=np.uint8) for x in (a, b)]
                assert least_difference(*sketches) <= len(np.setxor1d(a, b))
