"""Languages of whole and mixed texts, and the search for the best labels."""

import itertools
from binascii import crc32

import numpy as np

from tests.conftest import data_dir
from tidyfeed.llm.languages import best_labels, label_languages, text_words


def test_best_labels_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(300):
        scores = (rng.normal(size=(rng.integers(1, 7), rng.integers(2, 4))) * 3).astype("float32")

        def value(labels):
            return sum(s[k] for s, k in zip(scores, labels)) - 2.5 * sum(a != b for a, b in zip(labels, labels[1:]))

        best = max(map(value, itertools.product(range(scores.shape[1]), repeat=len(scores))))
        assert abs(value(best_labels(scores, 2.5).tolist()) - best) < 1e-4


def test_words_are_letters_of_one_script():
    text = "İt's naïve, Привет мир1 日本語のテスト"
    found = [text[a:b] for part in text_words(text) for a, b in zip(part.starts, part.ends)]
    assert found == ["İt", "s", "naïve", "Привет", "мир", "日本語", "のテスト"]
    long = "word ünd " * 40000
    assert sum(len(part.starts) for part in text_words(long)) == 80000


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    rows = {r.doc_id: r.lang for r in docs.collect()}
    held = [i for i in rows if crc32(str(i).encode()) % 4 == 2]
    learned = docs.where(~docs.doc_id.isin(held))
    found = {r.doc_id: r.lang for r in label_languages(docs, learned).collect()}
    assert np.mean([found[i] == rows[i] for i in held]) > 0.98


def test_mixed_and_odd_texts(spark):
    # Made-up sentences; each language is learned from its own.
    greek, english = "η γάτα κοιμάται στο σπίτι και ονειρεύεται ", "the cat sleeps in the house and dreams of fish "
    german = "die Katze schläft nicht im Haus und träumt von Fischen "
    labelled = spark.createDataFrame([(greek * 5, "el"), (english * 5, "en"), (german * 5, "de"), (None, "en"), ("x", None)],
                                     "text string, lang string")
    texts = [english * 3 + german * 3 + greek, None, "", " 12 !", "привет", "the " * 100000, english]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate([*texts, english])], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in label_languages(docs, labelled).collect()}
    assert [s.lang for s in found[0].spans] == ["en", "de", "el"]
    assert texts[0][found[0].spans[1].start: found[0].spans[1].end] == (german * 3).strip()
    assert [tuple(found[i])[1:] for i in (1, 2, 3)] == [("und", 0.0, [])] * 3
    assert found[4].lang in ("el", "en", "de") and found[5].lang == "en"
    assert tuple(found[6])[1:] == tuple(found[7])[1:] and found[6].score > 0.9
    assert {r.lang for r in label_languages(docs, labelled.where("false")).collect()} == {"und"}
    assert label_languages(docs.where("false"), labelled).count() == 0
