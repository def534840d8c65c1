"""Stretches of words that repeat with a fixed period, and texts without those repeats.

A run holds at least four periods, so each of its words occurs in it at least four times. Words that
are rarer within a segment therefore split it, and the parts are counted again until nothing
changes. Prose falls apart this way; only what is left is compared with itself, shifted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import mix, text_bytes, word_edges, word_hashes

#: A run has at least this many periods and this many words.
PERIODS, SHORTEST = 4, 6
#: Lags below this are compared one by one, longer ones are looked up by blocks of words.
DENSE_LAGS = 16
#: Splitting stops after so many steps; the comparison is right for whatever is left by then.
STEPS = 100
_BASE = 0x9E3779B97F4A7C15
_GROUP_BYTES = 1 << 22


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches that can hold runs.

    ``words`` holds word hashes, ``segment`` the number of each word's text, in rising order. Words
    are counted in more cells than there are words; a shared cell can only keep a word that would go.
    """
    at = np.arange(len(words))
    for _ in range(STEPS):
        bits = max(8, (4 * len(at)).bit_length())
        cell = (mix(words[at] + segment.astype(np.uint64) * np.uint64(_BASE)) >> np.uint64(64 - bits)).astype(np.int64)
        stays = np.bincount(cell)[cell] >= PERIODS
        kept, old = at[stays], segment[stays]
        segment = np.cumsum((np.diff(kept, prepend=-1) > 1) | (np.diff(old, prepend=-1) != 0))
        long = np.bincount(segment)[segment] >= SHORTEST if len(kept) else stays[:0]
        stable = len(kept) == len(at) and long.all()
        at, segment = kept[long], segment[long]
        if stable:
            break
    edges = np.flatnonzero(np.diff(segment, prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield int(at[a]), int(at[b - 1]) + 1


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest (start, end) around ``at`` in which words ``lag`` apart are equal."""
    last, end, step = len(words) - lag, at, 64
    while end < last:
        stop = min(last, end + step)
        unlike = words[end:stop] != words[end + lag: stop + lag]
        if unlike.any():
            end += int(unlike.argmax())
            break
        end, step = stop, 2 * step
    start, step = at, 64
    while start > 0:
        stop = max(0, start - step)
        unlike = (words[stop:start] != words[stop + lag: start + lag])[::-1]
        if unlike.any():
            start -= int(unlike.argmax())
            break
        start, step = stop, 2 * step
    return start, end + lag


def _lengthened(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all stretches of 2 x ``width`` words, from those of ``width`` words."""
    return hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of one segment, by period.

    A run with a period from b to 2b holds a whole block of b words, from a multiple of b on, that
    stands again one period later. So a block is looked up in b places only, for every power of two
    b, and the work grows with n log n.
    """
    n, found = len(words), []
    covered = np.zeros(n, dtype=np.int64)  # end of the run that reaches furthest, of those around a word

    def add(start: int, end: int, lag: int) -> None:
        # Inside a run with a smaller period, ``lag`` is a multiple of that period.
        if end - start >= max(SHORTEST, PERIODS * lag) and covered[start] < end:
            found.append((start, end - start, lag))
            np.maximum(covered[start:end], end, out=covered[start:end])

    for lag in range(1, min(DENSE_LAGS - 1, n // PERIODS) + 1):
        edges = np.flatnonzero(np.diff(np.r_[False, words[lag:] == words[:-lag], False]))
        starts, ends = edges[::2], edges[1::2] + lag
        long = ends - starts >= PERIODS * lag
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            add(start, end, lag)

    block, hashes = 1, words
    while n >= PERIODS * block:
        if block >= DENSE_LAGS:
            rows = hashes[: len(hashes) // block * block].reshape(-1, block)
            row, shift = np.nonzero(rows[1:] == rows[:-1, :1])
            at, lags = row * block, shift + block
            new = covered[at] < at + lags + block
            at, lags = at[new], lags[new]
            order = np.lexsort((at, lags))
            before, reached = 0, 0
            for start, lag in zip(at[order].tolist(), lags[order].tolist()):
                if lag != before or start >= reached:
                    first, end = _stretch(words, start, lag)
                    add(first, end, lag)
                    before, reached = lag, end - lag
        hashes, block = _lengthened(hashes, block), 2 * block
    return found


def _without_repeats(raw: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``raw`` joined by one space, without those that a run repeats."""
    starts, ends = word_edges(raw)
    if runs:
        change = np.zeros(len(starts) + 1, dtype=np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        keep = np.cumsum(change)[:-1] == 0
        starts, ends = starts[keep], ends[keep]
    data = np.frombuffer(raw + b" ", dtype=np.uint8).copy()
    data[ends] = ord(" ")
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends + 1] -= 1
    return data[np.cumsum(edges[:-1], dtype=np.int8) > 0].tobytes()[:-1]


def text_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run in each text, by start and period."""
    hashes = [word_hashes(raw) for raw in texts]
    sizes = [len(h) for h in hashes]
    words, firsts = np.concatenate(hashes), np.cumsum([0, *sizes])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in frequent_segments(words, np.repeat(np.arange(len(texts)), sizes)):
        text = int(np.searchsorted(firsts, start, side="right")) - 1
        runs[text] += [(start + s - int(firsts[text]), n, p) for s, n, p in segment_runs(words[start:end])]
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text): the periodic runs of each document, and its text without the repeats.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of words with
    smallest period p, at least 4p and 6 words long, that no neighbouring word continues. Of each run
    the first p words stay; a word that any run repeats goes. The words left are joined by one space.

    Null texts, empty ones and those without words have no runs and an empty text. Repeated rows give
    repeated results, null ids stay and other columns are ignored. Very long texts take memory in
    proportion to their length.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([v.as_buffer().size if v.is_valid else 0 for v in batch.column(1)])
            cuts = np.flatnonzero(np.diff(sizes // _GROUP_BYTES, prepend=0, append=-1))
            for a, b in zip([0, *cuts.tolist()], cuts.tolist()):
                part = batch.slice(a, b - a)
                texts = list(text_bytes(part.column(1)))
                if texts:
                    runs = text_runs(texts)
                    left = pa.array(list(map(_without_repeats, texts, runs)), pa.binary())
                    rows = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(rows, kind), left.cast(pa.string())], ["doc_id", "runs", "text"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), find,
                       "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
