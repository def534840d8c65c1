"""Text, address and vector operators against plain versions, on made-up rows."""

import os
from binascii import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidyfeed.llm.decontamination import find_leaks
from tidyfeed.llm.licenses import scan_licenses
from tidyfeed.llm.packing import pack_documents
from tidyfeed.llm.queries import URL_RULES, word_tokenizer
from tidyfeed.llm.quality import score_quality
from tidyfeed.llm.token_counts import count_tokens
from tidyfeed.llm.url_rules import judge_urls
from tidyfeed.llm.vector_search import top_vectors

TEXTS = [
    None, "", " \n", "Hello, world!", "It's John's;  can't. 'S 't", "ÉTÉ été. ÊTRE… naïve—test, ß. Ω, İstanbul",
    "<|endoftext|> a<|ENDOFTEXT|>b <|startoftext|>.", "x" * 3000, "1,204.50 $$$ ### a.b.c ...!? don't.", "e\u0301. \u00a0x\u2003y",
    "word " * 9000, "日本語。テスト, \x1c \x85 ok", "(a) [b] {c} \"d\" e's. f'll, ÷. ×, é×.",
]


@pytest.fixture()
def docs(spark):
    texts = TEXTS + TEXTS[3:4]
    with open(__file__, encoding="utf-8") as source:
        texts.append(source.read())
    return spark.createDataFrame([(t, i, "k") for i, t in enumerate(texts)], "text string, doc_id long, n_words string")


def test_token_counts_and_packing_equal_the_library(docs):
    library = Tokenizer.from_file(word_tokenizer())
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, word_tokenizer()).collect()} == {k: len(v) for k, v in ids.items()}
    rows = pack_documents(docs, word_tokenizer(), capacity=512).collect()
    for r in rows:
        part = (ids[r.doc_id] + [1])[r.start: r.start + r.length]
        assert r.ids_crc32 == crc32(np.array(part, dtype="<u4").tobytes()) and len(part) == r.length
    assert sum(r.length for r in rows) == sum(len(v) + 1 for v in ids.values())
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and len(ends) <= sum(ends.values()) // 512 + 2


def test_license_places(spark):
    rows = [(1, "Released under the MIT License. Under the MIT-license"), (2, "CC BY-NC 4.0, apache license version 2"), (3, None),
            (4, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files, to deal in all of the Software without restriction"), (5, "under the mit x license")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][1:7] == (9, 2, 1, 5, "mit", "mit")
    assert got[2][2:6] == (2, 0, 5, "apache-2,cc-by-nc")
    assert got[3][1:] == (0, 0, None, None, "", "", 0.0)
    assert got[4].n_base == 0 and got[4].labels == "mit" and got[4].score == 1
    assert got[5].labels == ""


def test_url_rules(spark):
    urls = {1: "http://a.example.com/en/1", 2: "https://WWW.example.com/en/?q", 3: "x://b.net/es", 4: "x://b.net/es/1#t",
            5: None, 6: "no address", 7: "http://com?x", 8: "http://telecom/en/"}
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(
        spark.createDataFrame([(k, v, "h") for k, v in urls.items()], "page_id long, url string, host string"), URL_RULES).collect()}
    assert got[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[3][2] is None and got[4][2:] == ("net/es/", "block")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][:3] == ("com", "", None) and got[8][2] is None


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)).round(1).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 12), rows[7]]
    got = top_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), shard_rows=150, query_rows=3)
    whole = np.floor(256 * vectors.astype("float64")).astype("int64")
    want = {(q, k + 1, int(i), int(whole[i] @ whole[q])) for q in range(0, 400, 50)
            for k, i in enumerate(sorted((i for i in range(400) if i != q), key=lambda i: (-(whole[i] @ whole[q]), i))[:5])}
    assert {tuple(r) for r in got.collect()} == want


def test_vectors_with_large_components(spark):
    vectors = {0: [1.0, 2.0], 1: [20000.0, 1.0], 2: [30000.0, 0.0], 3: [30000.0, 1.0], 4: [3.0, 3.0], 50: [1e6, -1e6]}
    got = top_vectors(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), k=3)
    whole = {i: [int(256 * x) for x in v] for i, v in vectors.items()}
    want = set()
    for q in (0, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:3]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_leaks(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta eta theta", "iota kappa"), (2, None, None)],
                                  "item_id long, question string, answer string")
    hit = "w " * 500 + "Alpha beta, gamma delta epsilon zeta eta theta? Iota kappa" + " v" * 40
    rows = [(1, hit), (2, "alpha beta gamma delta"), (3, None), (4, "")]
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in got] == [(1, 1, 1.0, 1.0)]


def test_quality_on_held_out_documents(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    got = score_quality(spark.read.parquet(f"{base}/documents.parquet"), labels).join(labels, "doc_id").where("held_out")
    right = got.selectExpr("avg(cast(predicted = quality as double))").first()[0]
    assert right > 0.93
