"""Words that stand together more often than they would by chance, from exact phrase counts.

Pairs of neighbouring words are the nodes of a weighted graph, and every three words in a row are an
edge between two overlapping pairs. Only edges are counted. A pair stands as often as edges leave it,
plus the times it ends a piece of text; a word follows from the pairs it begins in the same way.
Edges that always follow each other form a path: one fixed expression.

Words are told apart by 64-bit hashes until the result is known, so that rows stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.llm.storage import stored
from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import byte_set, mix, text_bytes, word_edges, word_hashes

#: What separates words, and what ends a piece of text.
WORDS = byte_set(b" \t.,;:!?\n\v\f\r")
_ENDS = ~byte_set(b".,;:!?\n\v\f\r")
_GROUP_BYTES = 1 << 23
_MARKS = 1 << 22


def piece_edges(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``raw``, and how many words follow it in its piece: 0, 1 or 2 (or more)."""
    hashes = word_hashes(raw, WORDS)
    starts, _ = word_edges(raw, WORDS)
    piece = np.cumsum(_ENDS[np.frombuffer(raw, dtype=np.uint8)])[starts]
    follow = np.zeros(len(hashes), dtype=np.int8)
    follow[:-1] += piece[1:] == piece[:-1]
    follow[:-2] += piece[2:] == piece[:-2]
    return hashes, follow


def _counted(lang: str | None, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """One row per distinct edge of ``texts``, sorted, so that equal words stand next to each other."""
    parts = [piece_edges(raw) for raw in texts]
    first, follow = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    if not len(first):
        return
    words = [first, np.where(follow > 0, np.roll(first, -1), 0), np.where(follow > 1, np.roll(first, -2), 0)]
    order = np.lexsort(words[::-1])
    words = [w[order] for w in words]
    new = np.flatnonzero(np.any([np.diff(w, prepend=w[:1] + np.uint64(1)) != 0 for w in words], axis=0))
    counts = np.diff(new, append=len(order))
    columns = [pa.array(w[new].view(np.int64), mask=w[new] == 0) for w in words]
    whole = pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(new)), *columns, pa.array(counts)],
                                       ["lang", "w1", "w2", "w3", "n"])
    for at in range(0, len(new), 1 << 16):
        yield whole.slice(at, 1 << 16)


def edges(docs: DataFrame) -> DataFrame:
    """(lang, w1, w2, w3, n): how often each three words follow each other, counted by block of texts.

    Where a piece ends, w3 or w2 and w3 are null: every word of the corpus begins exactly one edge.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str | None, list[bytes]] = {}
        held = 0
        for batch in batches:
            for lang, raw in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                waiting.setdefault(lang, []).append(raw.lower())
                held += len(raw)
                if held > _GROUP_BYTES:
                    for key, texts in waiting.items():
                        yield from _counted(key, texts)
                    waiting, held = {}, 0
        for key, texts in waiting.items():
            yield from _counted(key, texts)

    return map_batches(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), count,
                       "lang string, w1 long, w2 long, w3 long, n long")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, w1, w2, w3, n): occurrences of all words, and of pairs and triples from ``least`` on.

    Edges are dealt by the pair that they leave, so that its count needs no further exchange. Each
    task sends an edge once for every block of texts, however common it is.
    """
    keys = ["lang", "w1", "w2"]
    leaving = Window.partitionBy(*keys).orderBy("w3")
    graph = stored(
        edges(docs).repartition(*keys).groupBy(*keys, "w3").agg(F.sum("n").alias("n"))
        .withColumn("pair", F.sum("n").over(leaving.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("first", F.row_number().over(leaving) == 1)
        .where(f"first or w3 is not null and n >= {least}"), "phrase-graph")
    none, nodes = F.lit(None).cast("long"), graph.where("first").select(*keys, F.col("pair").alias("n"))
    triples = graph.where(f"w3 is not null and n >= {least}").select(*keys, "w3", "n")
    pairs = nodes.where(f"w2 is not null and n >= {least}").withColumn("w3", none)
    words = nodes.groupBy("lang", "w1").agg(F.sum("n").alias("n")).withColumns({"w2": none, "w3": none})
    return stored(triples.unionByName(pairs).unionByName(words), "phrase-counts")


def _score(a: str, left: str, right: str) -> Column:
    """1,000,000 a^2 / (left right), rounded down; exact, as the products may pass 64 bits."""
    a, left, right = (f"cast({c} as decimal(20, 0))" for c in (a, left, right))
    return F.expr(f"cast(({a} * {a} * 1000000) div ({left} * {right}) as bigint)")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """(lang, w1, w2, w3, a, l, r, score) of all pairs and triples but those that belong to a longer one.

    A phrase is cut where that gives the lowest score. A pair goes if a triple around it makes up half
    of its occurrences.
    """
    words = counts.where("w2 is null").select("lang", F.col("w1").alias("w"), F.col("n").alias("f"))
    pairs = counts.where("w2 is not null and w3 is null").select("lang", "w1", "w2", F.col("n").alias("a"))
    triples = counts.where("w3 is not null").select("lang", "w1", "w2", "w3", F.col("n").alias("a"))

    def with_word(rows: DataFrame, word: str, name: str) -> DataFrame:
        return rows.join(words.select("lang", F.col("w").alias(word), F.col("f").alias(name)), ["lang", word])

    def with_pair(rows: DataFrame, u: str, v: str, name: str) -> DataFrame:
        return rows.join(pairs.select("lang", F.col("w1").alias(u), F.col("w2").alias(v), F.col("a").alias(name)), ["lang", u, v])

    around = (triples.select("lang", "w1", "w2", "a")
              .unionByName(triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
              .groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer")))
    free = pairs.join(around, ["lang", "w1", "w2"], "left").where("longer is null or 100 * longer < 50 * a")
    two = with_word(with_word(free, "w1", "l"), "w2", "r").select(
        "lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", _score("a", "l", "r").alias("score"))
    cut = with_pair(with_word(with_pair(with_word(triples, "w1", "l1"), "w2", "w3", "r1"), "w3", "r2"), "w1", "w2", "l2")
    lower = F.least(F.struct(_score("a", "l1", "r1").alias("score"), F.lit(1).alias("k"), F.col("l1").alias("l"), F.col("r1").alias("r")),
                    F.struct(_score("a", "l2", "r2").alias("score"), F.lit(2).alias("k"), F.col("l2").alias("l"), F.col("r2").alias("r")))
    three = cut.withColumn("cut", lower).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")
    return two.unionByName(three)


def paths(counts: DataFrame) -> DataFrame:
    """(lang, w1, w2, w3, path, at): the path of each triple, and its place there from 0.

    Two triples follow each other on a path if their common pair occurs as often as each of them: then
    nothing else leads to it or leaves it, and no piece starts or ends there. Every round doubles how
    far triples look back, up to the first of their path; a path is no longer than a piece of text.
    """
    key = F.xxhash64("lang", "w1", "w2", "w3")
    triples = counts.where("w3 is not null").withColumn("id", key)
    before = triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n", F.col("id").alias("up"))
    inner = counts.where("w2 is not null and w3 is null").select("lang", "w1", "w2", "n")
    steps = stored(triples.join(before.join(inner, ["lang", "w1", "w2", "n"]), ["lang", "w1", "w2", "n"], "left").select(
        "id", F.coalesce("up", "id").alias("up"), F.col("up").isNotNull().cast("long").alias("at")), "path-steps")
    while True:
        further = steps.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("at").alias("more")).where("more > 0")
        if steps.where("at > 0").select("up").join(further, "up", "left_semi").isEmpty():
            break
        steps = stored(steps.join(further, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"), (F.col("at") + F.coalesce("more", F.lit(0))).alias("at")), "path-steps")
    return triples.join(steps, "id").select("lang", "w1", "w2", "w3", F.col("up").alias("path"), "at")


def spelled(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(w, word) for the word hashes ``wanted`` (w), from the texts.

    A table of marks, of a fixed size, tells most other words before anything is moved.
    """
    marks = np.zeros(_MARKS, dtype=bool)
    marks[wanted.select(F.expr(f"w & {_MARKS - 1}").alias("m")).distinct().toPandas()["m"]] = True
    marks = docs.sparkSession.sparkContext.broadcast(marks)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, bytes] = {}
            for raw in map(bytes.lower, text_bytes(batch.column(0))):
                hashes = word_hashes(raw, WORDS)
                hits = np.flatnonzero(marks.value[(hashes & np.uint64(_MARKS - 1)).astype(np.int64)])
                hashes, at = np.unique(hashes[hits].view(np.int64), return_index=True)
                new = [(h, i) for h, i in zip(hashes.tolist(), hits[at].tolist()) if h not in found]
                if new:
                    starts, ends = word_edges(raw, WORDS)
                    found.update((h, raw[starts[i]: ends[i]]) for h, i in new)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary()).cast(pa.string())],
                                             ["w", "word"])

    return map_batches(docs.select("text"), find, "w long, word string").join(wanted, "w", "left_semi").dropDuplicates(["w"])


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, by how much they belong together.

    A-Z are lower-cased. Words end at spaces and tabs, pieces at ``.,;:!?`` and line breaks, and a
    phrase lies within a piece. Columns: lang, rank (from 1), phrase, a (its occurrences), l and r
    (those of its two parts, cut where that scores lowest), n (all words of the language), score
    (1,000,000 a^2 / (l r), rounded down), and expression: the longest words in a row that always come
    with the phrase. Ties go to the larger a, then to the phrase first in byte order.

    Phrases with less than ``least`` occurrences don't count, nor do pairs that stand in the same
    three words at least half of the time. A null language is ``und``; null and empty texts hold no
    words; repeated rows count as often as they stand there; other columns are ignored.
    """
    counts = phrase_counts(docs, least)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # All ties of the last place stay until their words are known.
    leading = stored(scored_phrases(counts).withColumn("place", F.rank().over(best)).where(F.col("place") <= top), "leading-phrases")

    routes = stored(paths(counts), "paths")
    held = leading.where("w3 is not null").join(routes, ["lang", "w1", "w2", "w3"]).select("path").distinct()
    wholes = routes.join(held, "path", "left_semi").groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("at", "w1", "w2", "w3"))).alias("steps")).select(
        "path", F.expr("array(steps[0].w1, steps[0].w2) || transform(steps, s -> s.w3)").alias("hashes"))
    placed = leading.join(routes, ["lang", "w1", "w2", "w3"], "left").join(wholes, "path", "left").select(
        "lang", F.coalesce("hashes", F.array("w1", "w2")).alias("hashes"), F.coalesce("at", F.lit(0)).cast("int").alias("at"),
        F.when(F.col("w3").isNull(), 2).otherwise(3).alias("size"), "a", "l", "r", "score").withColumn("id", F.xxhash64("lang", "hashes", "at"))
    placed = stored(placed, "placed-phrases")

    words = placed.select("id", F.posexplode("hashes").alias("i", "w"))
    named = words.join(spelled(docs, words.select("w").distinct()), "w").groupBy("id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]).alias("words"))
    total = counts.where("w2 is null").groupBy("lang").agg(F.sum("n").alias("n"))
    spelt = placed.join(named, "id").withColumn("phrase", F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " "))
    ranked = spelt.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", F.array_join("words", " ").alias("expression"))
