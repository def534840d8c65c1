"""The corpus pipeline over made-up tables."""

import random

import corpus_pipeline


def test_stages_hand_on_all_columns_and_take_effect(spark, scratch):
    rng = random.Random(4)

    def text(n):
        return " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 6))) for _ in range(n)) + "."

    item = text(30)
    good = [text(80) for _ in range(60)]
    texts = good + [good[0], good[1].replace("a", "b", 1), good[2] + " " + item] + ["$$$ ### " * (20 + i) for i in range(60)] + ["", None]
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 63), 0) for i in range(123)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert not kept["quality classifier"] & set(range(63, 123)) and kept["quality classifier"] >= set(range(63))
    assert kept["line dedup"] == kept["quality classifier"] - {60}  # a mere copy, of which no line is left
    assert len({1, 61} & kept["near duplicates"]) == 1
    assert 62 not in kept["benchmark decontamination"] and kept["benchmark decontamination"] >= set(range(3, 60))
    assert kept["packing"] == kept["benchmark decontamination"]
