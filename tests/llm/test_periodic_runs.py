"""Periodic runs against a comparison of every word with every lag."""

import random

from tidyfeed.llm.periodic_runs import periodic_runs, text_runs


def plain(words):
    found = []
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            size = end + lag - start
            if size >= max(6, 4 * lag) and not any((s, n) == (start, size) for s, n, _ in found):
                found.append((start, size, lag))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.choice("abcde") for _ in range(rng.choice([1, 2, 3, 7, 18, 33, 70]))]
        words += (part * rng.randint(1, 7))[: rng.randint(1, 400)] + [str(rng.random())] * rng.randint(0, 1)
    return words


def test_runs_equal_plain_comparison():
    rng = random.Random(8)
    for _ in range(300):
        texts = [made_up_words(rng) for _ in range(4)]
        assert text_runs([" ".join(words).encode() for words in texts]) == [plain(words) for words in texts]


def test_long_texts_of_one_word_and_of_a_long_period():
    assert text_runs([b"a " * 500_000, b" ".join(b"%d" % (i % 30_011) for i in range(150_000))]) == [
        [(0, 500_000, 1)], [(0, 150_000, 30_011)]]


def test_documents(spark):
    rows = [(1, "x  y\n" * 4 + "z"), (2, None), (3, ""), (4, "é é é é é é, b"), (None, "a b"), (1, "x  y\n" * 4 + "z")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic_runs(docs).collect()), key=str)
    assert found == sorted([(1, [(0, 8, 2)], "x y z"), (1, [(0, 8, 2)], "x y z"), (2, [], ""), (3, [], ""),
                            (4, [], "é é é é é é, b"), (None, [], "a b")], key=str)
    assert periodic_runs(docs.where("false")).count() == 0
