"""Line run removal against a brute-force version on made-up rows."""

import random

import numpy as np

from tidyfeed.llm.line_dedup import remove_repeated_lines


def brute_force(rows, min_chars):
    """Compare every two lines: a line goes if it is in a stretch of enough characters that stood earlier."""
    texts = sorted({r for r in rows if r[1] is not None})
    places, words = [], []
    for doc, (_, text) in enumerate(texts):
        found = [(i, line.strip(" ")) for i, line in enumerate(text.split("\n")) if line.strip(" ")]
        places += [(doc, i) for i, _ in found] + [None]
        words += [line for _, line in found] + [doc]  # a document's end equals nothing
    codes = np.array([sorted(set(map(str, words))).index(str(w)) for w in words])
    follow, longest = np.zeros(len(words) + 1, dtype=int), np.zeros(len(words), dtype=int)
    for i in range(len(words) - 1, -1, -1):  # follow[j]: how many lines from i and from j on are equal
        follow[:-1] = np.where(codes == codes[i], follow[1:] + 1, 0) if places[i] else 0
        longest[i + 1:] = np.maximum(longest[i + 1:], follow[i + 1: -1])
    gone = set()
    for j, n in enumerate(longest.tolist()):
        if sum(len(w) for w in words[j: j + n]) >= min_chars:
            gone.update(places[j: j + n])
    out = {}
    for doc, key in enumerate(texts):
        lines, kept, blank = key[1].split("\n"), [], []
        cut = False
        for i, line in enumerate(lines):
            if not line.strip(" "):
                blank.append(line)
                continue
            if not (cut and (doc, i) in gone):
                kept += blank
            cut, blank = (doc, i) in gone, []
            kept += [] if cut else [line]
        kept += blank
        any_cut = any((doc, i) in gone for i in range(len(lines)))
        out[key] = "" if any_cut and not "".join(kept).strip(" ") else "\n".join(kept)
    return sorted((d, out.get((d, t), t)) for d, t in rows)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    lines = [rng.choice("abcdef") * rng.randint(1, 12) for _ in range(14)] + ["", " ", "x" * 40]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14)))) for i in range(120)]
    rows += [(500, ""), (501, "\n\n"), rows[3], rows[3], (502, rows[4][1]), (503, "long\n" * 3000)]
    docs = spark.createDataFrame([(t, i, 0, "k") for i, t in rows], "text string, doc_id long, first int, row_key string")
    got = remove_repeated_lines(docs, min_chars=20)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == brute_force(rows, 20)


def test_short_last_lines_of_copies_go_too(spark):
    text = "\n".join(["a" * 15, "b" * 15, "", "c" * 25, "d" * 3, "e" * 2, ""])
    docs = spark.createDataFrame([(1, text), (2, text), (3, "new\n" + text + "f")], "doc_id long, text string")
    got = dict(remove_repeated_lines(docs, 20).select("doc_id", "text").collect())
    assert got == {1: text, 2: "", 3: "new\nf"}


def test_nulls_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None), (1, None), (None, "a" * 30), (2, "a" * 30)], "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in remove_repeated_lines(docs, 20).collect()}
    assert got == {(None, None), (1, None), (None, "a" * 30), (2, "")}
    assert remove_repeated_lines(docs.where("false")).count() == 0
