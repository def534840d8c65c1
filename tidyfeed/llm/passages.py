"""Long passages that documents repeat from earlier ones, also with small changes.

Sampled word runs (seeds) that two documents share are chained where they follow each other in both
texts, then the words between them are aligned. A seed is matched with its first place in the
corpus only, so text that thousands of documents share costs one match per document and seed. Where
a passage repeats a seed, its second one is matched with the first place of a second one and so on,
so that repeats rise in both texts too.

The halves of a passage may also have stood in two still earlier documents, whose first places would hide the
document that has the whole. So each two seeds in a row are matched as well, with the first place of the two
together, and the passage is found from where its halves meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.llm.storage import stored
from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import text_bytes, window_hashes, word_hashes

SEED_WORDS = 8
SEED_WINDOW = 16
#: Words beside a chain in which its passage may still go on without another seed; where one word
#: repeats on and on, only every ``SEED_WINDOW``-th seed is kept.
MARGIN = SEED_WORDS + 2 * SEED_WINDOW
#: Equal seeds at most so many words apart are numbered on; after a wider gap the count starts anew.
REPEAT_GAP = 64
#: What a chain loses for each word it skips, in either text.
GAP_COST = 0.1
MARKS = 1 << 20


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the smallest word run in every window of ``SEED_WINDOW`` runs."""
    if len(words) < SEED_WORDS:
        return words[:0], np.zeros(0, dtype=np.int64)
    runs = window_hashes(words, SEED_WORDS)
    width = min(SEED_WINDOW, len(runs))
    least = np.lib.stride_tricks.sliding_window_view(runs, width).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    # Where a word repeats on and on, equal runs follow each other: one in each window will do.
    first = np.r_[True, (np.diff(places) > 1) | (runs[places][1:] != runs[places][:-1])]
    since = np.arange(len(places)) - np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
    places = places[since % SEED_WINDOW == 0]
    return runs[places], places


def repeats(found: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each seed, how many equal ones lead up to it, each at most ``REPEAT_GAP`` words from the next."""
    order = np.lexsort((places, found))
    new = np.ones(len(found), dtype=bool)
    new[1:] = (np.diff(found[order]) != 0) | (np.diff(places[order]) > REPEAT_GAP)
    at = np.arange(len(found))
    out = np.empty(len(found), dtype=np.int64)
    out[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return out


def numbered(found: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seeds, numbers, places and whether the number is the seed's own.

    Seeds with a high number also get lower ones, counted anew after 1, 2, 4, ... repeats, to match
    documents that repeat them less often.
    """
    nth = repeats(found, places)
    parts, step = [(found, nth, places, np.ones(len(found), dtype=bool))], 1
    while (more := nth >= step).any():
        parts.append((found[more], nth[more] % step, places[more], np.zeros(more.sum(), dtype=bool)))
        step *= 2
    return tuple(np.concatenate(column) for column in zip(*parts))


def seed_rows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``numbered`` gives for a text's seeds and for each two in a row, placed where the first one is."""
    found, places = seeds(words)
    pairs = found[:-1] * np.uint64(0x9E3779B97F4A7C15) + found[1:]
    return tuple(np.concatenate(column) for column in zip(numbered(found, places), numbered(pairs, places[:-1])))


class BestBefore:
    """Fenwick tree of the highest (value, index) among all places before a given one."""

    def __init__(self, size: int):
        self.best = [(-1e18, -1)] * (size + 1)

    def add(self, place: int, entry: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if entry > self.best[place]:
                self.best[place] = entry
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        found = (-1e18, -1)
        while place > 0:
            if self.best[place] > found:
                found = self.best[place]
            place -= place & -place
        return found


def chains(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Indices of matches (x, y) in chains that rise in both texts, best chains first.

    A match adds the words it covers; a step costs ``GAP_COST`` for every word between the two
    matches in both texts, so that far-off matches begin a chain of their own.
    """
    order = np.lexsort((-y, x)).tolist()
    ranks = np.unique(y, return_inverse=True)[1].tolist()
    xs, ys = x.tolist(), y.tolist()
    tree, score, back = BestBefore(len(x)), [0.0] * len(x), [-1] * len(x)
    for i in order:
        reach = GAP_COST * (xs[i] + ys[i])
        value, j = tree.before(ranks[i])
        gain = value - reach
        score[i], back[i] = SEED_WORDS + max(0.0, gain), j if gain > 0 else -1
        tree.add(ranks[i], (score[i] + reach, i))
    found, used = [], set()
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = back[i]
        if chain:
            found.append(np.array(chain[::-1]))
    return found


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first ``keys`` columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *change.tolist()], [*change.tolist(), batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _seed_table(docs: DataFrame) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [seed_rows(word_hashes(raw.lower())) for raw in text_bytes(batch.column(1))]
            types = pa.int64(), pa.int32(), pa.int32(), pa.bool_()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[k].view(np.int64) if k == 0 else f[k] for f in found], pa.list_(t))
                                    for k, t in enumerate(types))], ["doc", "seed", "nth", "place", "own"])

    arrays = map_batches(docs.select("doc", "text"), compute,
                         "doc struct<doc_id:bigint,row_key:bigint>, seed array<long>, nth array<int>, "
                         "place array<int>, own array<boolean>")
    return arrays.select("doc.*", F.inline(F.arrays_zip("seed", "nth", "place", "own")))


def _chain_table(matches: DataFrame, min_words: int) -> DataFrame:
    """(row_key, other_key, xs, ys): chained matches long enough to belong to a passage."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 2):
            x, y = (group.column(k).to_numpy() for k in (2, 3))
            last = np.r_[x[1:] != x[:-1], True]  # of several numbers of one seed, the highest
            x, y = x[last], y[last]
            keep = [c for c in chains(x, y)
                    if x[c[-1]] - x[c[0]] + SEED_WORDS + 2 * MARGIN >= min_words]
            if keep:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group.column(k)[0].as_py()] * len(keep), pa.int64()) for k in (0, 1)]
                    + [pa.array([v[c] for c in keep], pa.list_(pa.int32())) for v in (x, y)],
                    ["row_key", "other_key", "xs", "ys"])

    near = matches.repartition("row_key").sortWithinPartitions("row_key", "other_key", "place", "other_place")
    return map_batches(near, compute, "row_key long, other_key long, xs array<int>, ys array<int>")


def _spans(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(chain, side, words): 32-bit hashes of the words of each wanted (row_key, chain, side, start, end)."""
    mark = F.pmod("row_key", F.lit(MARKS))
    marks = np.zeros(MARKS, dtype=bool)
    marks[wanted.select(mark.alias("mark")).distinct().toPandas()["mark"]] = True  # a fixed size
    marks = docs.sparkSession.sparkContext.broadcast(marks)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marks.value[batch.column(0).to_numpy() % MARKS])).select([0, 1])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for raw, spans in zip(text_bytes(batch.column(0)), batch.column(1)):
                words = word_hashes(raw.lower()).astype(np.uint32)
                found += [(s["chain"], s["side"], words[s["start"]: s["end"]].tobytes()) for s in spans.as_py()]
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))],
                ["chain", "side", "words"])

    by_document = wanted.groupBy("row_key").agg(F.collect_list(F.struct("chain", "side", "start", "end")).alias("spans"))
    texts = map_batches(docs.select("row_key", "text"), marked, "row_key long, text string").dropDuplicates(["row_key"])
    return map_batches(texts.join(by_document, "row_key").select("text", "spans"), cut,
                       "chain long, side int, words binary")


def _equal_between(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> list[int]:
    """Equal words from each match to the next."""
    equal = []
    for x, y, x2, y2 in zip(xs[:-1], ys[:-1], xs[1:], ys[1:]):
        n = min(x2 - x, y2 - y)
        left = a[x: x + n] == b[y: y + n]
        if left.all():
            equal.append(n)
        else:
            right = a[x2 - n: x2][::-1] == b[y2 - n: y2][::-1]
            equal.append(min(n, int(left.argmin()) + (n if right.all() else int(right.argmin()))))
    return equal


def align(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> tuple[int, int, int, int]:
    """(start, end, start in b, equal words) of the passage around chained matches of ``a`` and ``b``.

    Between two matches, words are equal from the left up to the first difference and from the right
    down to the last one. Outside, the passage goes on as long as equal words outweigh unequal ones.
    """
    equal = SEED_WORDS + sum(_equal_between(a, b, xs, ys))

    def beyond(p: np.ndarray, q: np.ndarray) -> tuple[int, int]:
        n = min(len(p), len(q))
        same = p[:n] == q[:n]
        gain = np.cumsum(np.where(same, 1, -2))
        if not n or gain.max() <= 0:
            return 0, 0
        end = int(gain.argmax()) + 1
        return end, int(same[:end].sum())

    end = xs[-1] + SEED_WORDS
    before, same_before = beyond(a[: xs[0]][::-1], b[: ys[0]][::-1])
    after, same_after = beyond(a[end:], b[ys[-1] + SEED_WORDS:])
    return int(xs[0] - before), int(end + after), int(ys[0] - before), int(equal + same_before + same_after)


def similar_parts(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray, min_words: int,
                  similarity: float) -> Iterator[tuple[int, int, int, int]]:
    """What ``align`` finds; a passage with too few equal words is parted where most words differ."""
    todo, differ = [(0, len(xs))], None
    while todo:
        i, j = todo.pop()
        x0, y0 = max(0, xs[i] - MARGIN), max(0, ys[i] - MARGIN)
        start, end, from_b, equal = align(a[x0: xs[j - 1] + SEED_WORDS + MARGIN], b[y0: ys[j - 1] + SEED_WORDS + MARGIN],
                                          xs[i:j] - x0, ys[i:j] - y0)
        if end - start < min_words:
            continue
        if equal >= similarity * (end - start):
            yield int(start + x0), int(end + x0), int(from_b + y0), equal
        elif j - i > 1:
            if differ is None:
                differ = np.diff(xs) - _equal_between(a, b, xs, ys)
            k = i + 1 + int(differ[i: j - 1].argmax())
            todo += [(k, j), (i, k)]


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that stood in an earlier document.

    One row per passage: its document and place, the earlier document and place, and the share of
    equal words. Documents count as ordered by ``doc_id``; words are compared with A-Z lower-cased.
    Passages within a single document are not reported.

    Null, empty and shorter texts have none. Rows that repeat both id and text are one document;
    null ids come first. Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "row_key", F.xxhash64("doc_id", "text")).select(F.struct("doc_id", "row_key").alias("doc"), "row_key", "text")
    place = F.struct("doc_id", "row_key", "place")
    first = F.min(F.when(F.col("own"), place)).over(Window.partitionBy("seed", "nth"))
    matches = (_seed_table(keyed).withColumn("origin", first).where("row_key != origin.row_key")
               .select("doc_id", "row_key", F.col("origin.doc_id").alias("other_doc_id"),
                       F.col("origin.row_key").alias("other_key"), "place", F.col("origin.place").alias("other_place")))
    matches = stored(matches, "seed-matches")
    chained = _chain_table(matches.select("row_key", "other_key", "place", "other_place"), min_words)
    chained = stored(chained.withColumn("chain", F.xxhash64("row_key", "other_key", "xs", "ys")), "chains")

    def side(number: int, key: str, places: str) -> DataFrame:
        return chained.select(F.col(key).alias("row_key"), "chain", F.lit(number).alias("side"),
                              F.greatest(F.lit(0), F.get(places, F.lit(0)) - MARGIN).alias("start"),
                              (F.element_at(places, -1) + SEED_WORDS + MARGIN).alias("end"))

    words = stored(_spans(keyed, side(0, "row_key", "xs").unionByName(side(1, "other_key", "ys"))), "passage-words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                key, other, xs, ys, a, b = (c[i] for c in batch.columns)
                xs, ys = (np.asarray(v.as_py()) for v in (xs, ys))
                x0, y0 = max(0, xs[0] - MARGIN), max(0, ys[0] - MARGIN)
                a, b = (np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in (a, b))
                rows += [(key.as_py(), other.as_py(), int(start + x0), end - start, int(from_b + y0), equal / (end - start))
                         for start, end, from_b, equal in similar_parts(a, b, xs - x0, ys - y0, min_words, similarity)]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.float64()])],
                ["row_key", "other_key", "first_word", "n_words", "other_first_word", "similarity"])

    sides = [words.where(F.col("side") == s).select("chain", F.col("words").alias(f"words_{s}")) for s in (0, 1)]
    joined = chained.join(sides[0], "chain").join(sides[1], "chain")
    found = map_batches(joined.select("row_key", "other_key", "xs", "ys", "words_0", "words_1"), compare,
                        "row_key long, other_key long, first_word long, n_words long, other_first_word long, "
                        "similarity double")
    ids = matches.select("row_key", "other_key", "doc_id", "other_doc_id").distinct()
    return found.join(ids, ["row_key", "other_key"]).select(
        "doc_id", "first_word", "n_words", "other_doc_id", "other_first_word", "similarity")
