"""The languages of a text, found word by word, for texts that mix them too.

The script of a word leaves few candidate languages. Sequences of letters score it under each of
them, and a Viterbi search labels all words, where every change of language costs a penalty: single
odd words don't count, longer passages in another language become spans of their own.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.tasks import map_batches

#: First code points of the blocks of a script; a letter belongs to the last one at or before it.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "odia"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"),
    (0x1780, "khmer"), (0x1800, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"),
    (0x2C80, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, "other"),
    (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
#: Lengths of the letter sequences, and cells of their counts.
ORDERS = (2, 4)
CELLS = 1 << 16
#: A script counts for a language from this share of its letters on.
SCRIPT_SHARE = 0.01
#: What a word in a script that its language doesn't use costs.
FOREIGN = 20.0
_SEGMENT = 1 << 16


@lru_cache(maxsize=1)
def _script_of() -> np.ndarray:
    """Script number of every code point, from 1; 0 for all that are no letters."""
    letters = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool, count=0x110000)
    numbers = np.array([SCRIPT_NAMES.index(name) + 1 for _, name in SCRIPTS], dtype=np.uint8)
    return np.repeat(numbers, np.diff([*(first for first, _ in SCRIPTS), 0x110000])) * letters


@dataclass
class Words:
    """Some words of a text: runs of letters of one script."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    #: For each order the cell of the sequence from each place on, and the places where each word's
    #: sequences start and end.
    grams: list[tuple[np.ndarray, np.ndarray]]


def text_words(text: str) -> Iterator[Words]:
    """The words of ``text`` in segments of a bounded length, with their places in ``text``.

    Sequences take in one place on either side of a word, so that its edges count. Every word has at
    least one of each order; that of a very short word goes on into the next.
    """
    low = text.replace("İ", "i").lower()  # the only letter that lower() makes longer
    at = 0
    while at < len(low):
        end = min(len(low), at + _SEGMENT)
        while end < min(len(low), at + 2 * _SEGMENT) and low[end].isalpha():
            end += 1
        codes = np.frombuffer(f" {low[at:end]}    ".encode("utf-32-le"), dtype=np.uint32)
        scripts = _script_of()[codes]
        edges = np.flatnonzero(np.diff(scripts)) + 1
        starts, ends = edges[:-1], edges[1:]
        inside = scripts[starts] > 0
        starts, ends = starts[inside], ends[inside]
        if len(starts):
            letters = np.where(scripts > 0, codes, 0).astype(np.uint64)
            total, grams = letters * np.uint64(0x9E3779B97F4A7C15), []
            for order in range(2, max(ORDERS) + 1):
                total = letters[order - 1:] * np.uint64(0x9E3779B97F4A7C15) + total[:-1] * np.uint64(0xD1342543DE82EF95)
                if order in ORDERS:
                    places = np.stack([starts - 1, np.maximum(starts, ends + 2 - order)], axis=1)
                    grams.append(((total >> np.uint64(48)).astype(np.int64), places.ravel()))
            yield Words(starts + at - 1, ends + at - 1, scripts[starts], grams)
        at = end


@dataclass
class LanguageModel:
    """What was learned of each language."""

    languages: list[str]
    #: Logarithms of the shares of letter sequences: order, cell, language.
    weights: np.ndarray
    #: Which languages use a script: script number, language.
    candidates: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.where(self.candidates[words.scripts], 0, -FOREIGN).astype(np.float32)
        for table, (cells, places) in zip(self.weights, words.grams):
            scores += np.add.reduceat(table.take(cells, axis=0, mode="clip"), places, axis=0)[::2]
        return scores


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each row (a word) that give the greatest sum of scores, less ``penalty`` a change."""
    total = scores.sum(axis=0, dtype=np.float64)
    best = int(total.argmax())
    # What any stretch of words would gain in another language. Where that is at most half a penalty,
    # no set of changes pays off, and a single label is best.
    gains = np.cumsum(np.vstack([np.zeros(len(total)), scores - scores[:, best: best + 1]]), axis=0, dtype=np.float64)
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)
    now, sums = [0.0] * len(total), array("d")
    for row in scores.tolist():
        changed = max(now) - penalty
        now = [(x if x > changed else changed) + y for x, y in zip(now, row)]
        sums.extend(now)
    reached = np.frombuffer(sums).reshape(scores.shape)
    changes = reached < reached.max(axis=1, keepdims=True) - penalty  # the next word comes from another label
    labels, end = np.empty(len(scores), dtype=np.int64), len(scores)
    while end:
        label = int(reached[end - 1].argmax())
        start = end - 1
        while start and not changes[start - 1, label]:
            start -= 1
        labels[start:end] = label
        end = start
    return labels


def label_text(model: LanguageModel, text: str, penalty: float) -> tuple[str, float, list[dict]] | None:
    """Main language, its certainty and all spans of ``text``; None without a letter."""
    parts = list(text_words(text))
    if not parts or not model.languages:
        return None
    scores = np.concatenate([model.word_scores(p) for p in parts])
    starts, ends = (np.concatenate([getattr(p, k) for p in parts]) for k in ("starts", "ends"))
    labels = best_labels(scores, penalty)
    letters = np.bincount(labels, ends - starts, minlength=len(model.languages))
    main = int(letters.argmax())
    rivals = scores[labels == main].sum(axis=0, dtype=np.float64)
    certainty = 1 / np.exp(np.maximum(rivals - rivals[main], -700)).sum()
    first = np.flatnonzero(np.diff(labels, prepend=-1))
    spans = [{"start": int(starts[a]), "end": int(ends[b]), "lang": model.languages[labels[a]]}
             for a, b in zip(first, np.r_[first[1:] - 1, len(labels) - 1])]
    return model.languages[main], float(min(1.0, certainty) * letters[main] / letters.sum()), spans


def fit_languages(labelled: DataFrame, per_language: int = 4000, max_languages: int = 100) -> LanguageModel:
    """Learn from (text, lang): about ``per_language`` documents each of the ``max_languages`` most common.

    Both are bounds of what has to be read to learn letter sequences; documents are picked by a hash
    of their text.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = (known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(max_languages)
             .withColumn("share", F.lit(float(per_language)) / F.col("n")).select("lang", "share"))
    languages = sorted(r["lang"] for r in sizes.collect())
    number = {name: i for i, name in enumerate(languages)}
    width = len(ORDERS) * CELLS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), width + len(SCRIPT_NAMES) + 1), dtype=np.int64)
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for words in text_words(text):
                    for k, (cells, _) in enumerate(words.grams):
                        total[number[lang], k * CELLS: (k + 1) * CELLS] += np.bincount(cells, minlength=CELLS)
                    total[number[lang], width:] += np.bincount(
                        words.scripts, words.ends - words.starts, len(SCRIPT_NAMES) + 1).astype(np.int64)
        rows, cells = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(cells), pa.array(total[rows, cells])],
                                         ["language", "cell", "n"])

    picked = (known.join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("text", "lang"))
    found = (map_batches(picked, count, "language long, cell long, n long")
             .groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas())  # a bounded number of cells
    total = np.zeros((len(languages), width + len(SCRIPT_NAMES) + 1))
    total[found["language"], found["cell"]] = found["n"]
    counts = total[:, :width].reshape(len(languages), len(ORDERS), CELLS).transpose(1, 2, 0)
    # The sequences of different lengths overlap, so each length has its part of a vote.
    weights = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * CELLS)) / len(ORDERS)
    scripts = total[:, width:].T
    uses = scripts > SCRIPT_SHARE * scripts.sum(axis=0)
    return LanguageModel(languages, np.ascontiguousarray(weights, dtype=np.float32), uses | ~uses.any(axis=1, keepdims=True))


def label_languages(docs: DataFrame, labelled: DataFrame, penalty: float = 8.0, per_language: int = 4000) -> DataFrame:
    """(doc_id, lang, score, spans) for every document, learned from ``labelled`` (text, lang).

    ``lang`` is the language of most letters, ``score`` (0 to 1) their share times the certainty that
    they are in that language. ``spans`` (start, end, lang) cover the text from the first word to the
    last, in characters. Only the text counts.

    Null and empty texts, and those without a letter, are ``und`` with score 0 and no spans; so is
    everything when there is nothing to learn from. Letters of a script that no learned language uses
    could be in any of them. Repeated rows give repeated results, null ids stay, other columns are
    ignored. Memory grows with the number of words of the longest text.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled, per_language))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [label_text(model.value, text.as_py() or "", penalty) or ("und", 0.0, []) for text in batch.column(1)]
            langs, scores, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                ["doc_id", "lang", "score", "spans"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), label,
                       "doc_id long, lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
