"""Training documents that hold test items, found by search in an index of the items.

The items are few and the corpus is large, so the inverted index is built over the items and
every passage of every document is a query against it. Terms are pairs of neighbouring words: single
words are so common that nearly every passage would have to be scored. An item's score is the BM25
weight of its terms that the passage has, as a share of what the item itself scores: 1 means all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import LETTER_WORDS, text_bytes, window_hashes, word_hashes

SHINGLE = 5
BLOCK = 64
LEAKS = ("doc_id long, item_id long, first_word long, score double, question_overlap double, "
         "answer_overlap double")


@dataclass
class Postings:
    """Items that have a term, in order, with their scores and the highest score of each block."""

    items: np.ndarray
    scores: np.ndarray
    block_most: np.ndarray
    most: float


class ItemIndex:
    """BM25 inverted index of test items (id, question, answer)."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], k1: float = 1.2, b: float = 0.75):
        self.ids, self.questions, self.widths, self.answers, texts = [], [], [], [], []
        for item_id, question, answer in items:
            asked, given = (word_hashes((x or "").encode().lower(), LETTER_WORDS) for x in (question, answer))
            words = np.concatenate([asked, given])
            if len(asked) and len(words) > 1:
                self.ids.append(item_id)
                self.questions.append(np.unique(window_hashes(asked, SHINGLE)))
                self.widths.append(min(SHINGLE, len(asked)))
                self.answers.append(np.unique(given))
                texts.append(window_hashes(words, 2))
        self.longest = max(map(len, texts), default=0) + 1
        found = Counter(w for t in texts for w in np.unique(t).tolist())
        mean = np.mean([len(t) for t in texts]) if texts else 1.0
        entries: dict[int, list[tuple[int, float]]] = {w: [] for w in sorted(found)}
        for i, text in enumerate(texts):
            weights = {}
            for word, n in Counter(text.tolist()).items():
                rarity = np.log1p((len(texts) - found[word] + 0.5) / (found[word] + 0.5))
                weights[word] = rarity * n * (k1 + 1) / (n + k1 * (1 - b + b * len(text) / mean))
            whole = sum(weights.values())
            for word, weight in weights.items():
                entries[word].append((i, weight / whole))
        self.terms = np.array(list(entries), dtype=np.uint64)
        self.postings = []
        for rows in entries.values():
            at, scores = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
            blocks = np.maximum.reduceat(scores, np.arange(0, len(scores), BLOCK))
            self.postings.append(Postings(at, scores, blocks, float(scores.max())))
        self.most = np.array([p.most for p in self.postings] + [0.0])

    def known_terms(self, words: np.ndarray) -> np.ndarray:
        """Term number of each word with the next one; the number of terms for pairs no item has."""
        found = np.full(len(words), len(self.terms))
        if len(self.terms) and len(words) > 1:
            pairs = window_hashes(words, 2)
            at = np.searchsorted(self.terms, pairs).clip(max=len(self.terms) - 1)
            found[:-1] = np.where(self.terms[at] == pairs, at, len(self.terms))
        return found

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """(item, score) of all items that score ``threshold`` or more for distinct terms (block-max WAND).

        Cursors move through the posting lists in item order. Items before the pivot, the first one
        where the summed list maxima reach the threshold, can't score enough and are skipped; so
        is the pivot if the maxima of the blocks it lies in don't suffice.
        """
        cursors = [[self.postings[t], 0] for t in terms]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0].items[c[1]])
            total, pivot = 0.0, None
            for lists, at in cursors:
                total += lists.most
                if total >= threshold:
                    pivot = lists.items[at]
                    break
            if pivot is None:
                break
            for cursor in cursors:
                if cursor[0].items[cursor[1]] < pivot:
                    cursor[1] = int(np.searchsorted(cursor[0].items, pivot))
            cursors = [c for c in cursors if c[1] < len(c[0].items)]
            here = [c for c in cursors if c[0].items[c[1]] == pivot]
            if sum(c[0].block_most[c[1] // BLOCK] for c in here) >= threshold:
                score = float(sum(c[0].scores[c[1]] for c in here))
                if score >= threshold:
                    found.append((int(pivot), score))
            for cursor in here:
                cursor[1] += 1
            cursors = [c for c in cursors if c[1] < len(c[0].items)]
        return found

    def leaks(self, raw: bytes, threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """(item, first word of the passage, score, question and answer overlap) for one text.

        Passages are twice as long as the longest item and start every half, so each item lies
        whole in one of them.
        """
        words = word_hashes(raw.lower(), LETTER_WORDS)
        terms = self.known_terms(words)
        sums = np.concatenate([[0.0], np.cumsum(self.most[terms])])
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        best: dict[int, tuple] = {}
        for k in np.flatnonzero(sums[ends] - sums[starts] >= threshold - 1e-9).tolist():
            start, passage = int(starts[k]), words[starts[k]: ends[k]]
            distinct = np.unique(terms[starts[k]: ends[k]])
            for i, score in self.search(distinct[distinct < len(self.terms)].tolist(), threshold):
                asked = np.isin(self.questions[i], window_hashes(passage, self.widths[i])).mean()
                given = np.isin(self.answers[i], passage).mean() if len(self.answers[i]) else 1.0
                if min(asked, given) >= overlap and (i not in best or score > best[i][1]):
                    best[i] = (start, score, float(asked), float(given))
        return [(self.ids[i], *row) for i, row in sorted(best.items())]


def build_index(items: DataFrame, max_items: int = 200_000) -> ItemIndex:
    """Index of test items (item_id, question, answer). They must fit in memory: more than
    ``max_items`` are refused. Items without a question or with a single
    word are skipped; repeated rows count once."""
    rows = items.select(F.col("item_id").cast("long"), "question", "answer").distinct().limit(max_items + 1).collect()
    if len(rows) > max_items:
        raise ValueError(f"more than {max_items} test items; search them in parts")
    return ItemIndex(sorted(map(tuple, rows), key=repr))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """One row for each test item found in a document, with the best passage.

    Items scoring ``threshold`` or more are retrieved and then verified: ``overlap`` of the
    question's five-word runs and of the answer's words must stand in the passage. An item without
    an answer is judged by its question. Words are runs of letters and digits, A-Z lower-cased.

    Null and empty texts hold nothing. Repeated rows are searched each on their own, null ids are
    kept, other columns are ignored; without items the result is empty.
    """
    index = docs.sparkSession.sparkContext.broadcast(build_index(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *leak) for doc, raw in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)))
                    for leak in index.value.leaks(raw, threshold, overlap)]
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 3 + [pa.float64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "item_id", "first_word", "score", "question_overlap",
                                              "answer_overlap"])

    return map_batches(docs.selectExpr("cast(doc_id as bigint) doc_id", "text"), search, LEAKS)


def remove_leaking(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a test item, judged as in ``find_leaks``; all columns stay."""
    index = docs.sparkSession.sparkContext.broadcast(build_index(items))
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not index.value.leaks(raw, threshold, overlap)
                                         for raw in text_bytes(batch.column(at))], pa.bool_()))

    return map_batches(docs, keep, docs.schema)
