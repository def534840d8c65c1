"""Repeated passages planted in made-up texts."""

import random

import numpy as np

from tidyfeed.llm.passages import BestBefore, chains, repeated_passages


def test_tree_equals_plain_maximum():
    rng = random.Random(1)
    tree, entries = BestBefore(30), []
    for i in range(200):
        place, value = rng.randrange(30), rng.random()
        tree.add(place, (value, i))
        entries.append((place, value, i))
        at = rng.randrange(31)
        assert tree.before(at) == max([(v, k) for p, v, k in entries if p < at], default=(-1e18, -1))


def test_chains_rise_in_both_texts_and_split_at_wide_gaps():
    x, y = np.array([0, 10, 20, 15, 900]), np.array([5, 15, 25, 2, 905])
    assert [c.tolist() for c in chains(x, y)][0] == [0, 1, 2]
    assert [4] in [c.tolist() for c in chains(x, y)]


def test_planted_passages(spark):
    rng = random.Random(2)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]

    exact, fuzzy, short = words(60), words(120), words(30)
    changed = list(fuzzy)
    changed[40:41] = words(2)
    changed[80] = "zzzz"
    texts = {
        1: words(30) + exact + words(20), 2: words(200) + exact, 3: fuzzy, 4: words(50) + changed + words(50),
        5: words(90), 6: short + words(60), 7: words(60) + short, 8: words(12) + exact + words(3), 9: [], 10: ["one"],
    }
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(11, None), (None, "a b c"), (5, " ".join(texts[5]))]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, chain int")
    found = {(r.doc_id, r.other_doc_id): r for r in repeated_passages(docs).collect()}
    assert set(found) == {(2, 1), (8, 1), (4, 3)}
    assert found[2, 1][1:3] == (200, 60) and found[2, 1].other_first_word == 30 and found[2, 1].similarity == 1
    assert found[4, 3].first_word == 50 and found[4, 3].n_words == 121 and found[4, 3].similarity > 0.95
    assert repeated_passages(docs.where("false")).count() == 0


def test_passages_that_repeat_themselves_and_parts_of_unlike_copies(spark):
    rng = random.Random(5)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]

    sentence, same, twice = words(12), words(70), words(60)
    texts = {
        1: words(40) + 5 * sentence + words(30), 2: words(90) + 5 * sentence + words(10),
        3: same + words(40) + same[::-1], 4: same + words(40) + same[::-1][:30] + words(60),
        5: twice + words(9), 6: twice + twice, 7: words(30) + 52 * ["la"] + words(30), 8: words(50) + 52 * ["la"],
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    covered = {}
    for r in repeated_passages(docs).collect():
        covered.setdefault((r.doc_id, r.other_doc_id), set()).update(range(r.first_word, r.first_word + r.n_words))
    assert set(covered) == {(2, 1), (4, 3), (6, 5), (8, 7)}
    assert covered[2, 1] == set(range(90, 150))
    assert covered[4, 3] >= set(range(70))
    assert covered[6, 5] == set(range(120))
    assert covered[8, 7] == set(range(50, 102))


def test_whole_passages_whose_halves_stood_in_earlier_documents(spark):
    rng = random.Random(7)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]

    texts = {}
    for i in range(0, 400, 10):
        left, right = words(40), words(40)
        texts |= {i: words(30) + left + words(20), i + 1: right + words(50), i + 2: words(9) + left + right + words(40),
                  i + 3: words(60) + left + right + words(5)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.other_doc_id): r for r in repeated_passages(docs).collect()}
    assert set(found) == {(i + 3, i + 2) for i in range(0, 400, 10)}
    assert all(r.first_word >= 60 and r.n_words >= 70 for r in found.values())
