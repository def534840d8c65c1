"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from tests.conftest import data_dir
from tidyfeed.llm.collocations import collocations


def plain(rows, least=10, top=2000):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(upper)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i: i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    many = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    held = {(g, part) for (g, w), a in many.items() if len(w) == 3 for part in (w[:2], w[1:]) if 100 * a >= 50 * f[g, part]}
    found = {}
    for (g, w), a in many.items():
        if (g, w) not in held:
            cuts = [(10**6 * a * a // (f[g, w[:k]] * f[g, w[k:]]), k, f[g, w[:k]], f[g, w[k:]]) for k in range(1, len(w))]
            score, _, left, right = min(cuts)
            found.setdefault(g, []).append((-score, -a, " ".join(w).encode(), left, right))
    return {(g, i, p.decode(), -a, left, right, n[g], -s) for g, rows in found.items()
            for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


def result(docs, **settings):
    return {tuple(r)[:8] for r in collocations(docs, **settings).collect()}


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    assert result(docs) == plain([(r.lang, r.text) for r in docs.collect()])


def test_made_up_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["Red", "red", "fox", "é", "ox", "a\tb", "it.", ",", "x\ny", "the"]) for _ in range(rng.randint(0, 60)))
             for _ in range(300)]
    rows = [(rng.choice(["en", "fr", None]), t) for t in texts] + [("en", None), ("xx", ""), ("en", " ,. ")] + [("en", texts[0])] * 5
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long")
    for top in (3, 2000):
        assert result(docs, top=top) == plain(rows, top=top)
    assert result(docs.where("text is null")) == set()


def test_expressions_hold_what_always_stands_together(spark):
    texts = [f"w{i} we hold these truths to be v{i}. these w{i} truths" for i in range(12)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    found = {r.phrase: r.expression for r in collocations(docs).collect()}
    assert found["hold these truths"] == found["we hold these"] == "we hold these truths to be"
    assert "these truths" not in found
