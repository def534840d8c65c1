"""Text quality scores: a kernel ridge model over document statistics, learned from labels.

Random Fourier features turn the Gaussian kernel into plain columns, so a fit needs only the
sums of the normal equations. Tasks add up their own rows; the sums have a fixed size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyfeed.llm.storage import stored
from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import text_bytes

#: Bytes by kind, for shares of a text: lower case, upper case, digits, spaces, line breaks,
#: sentence marks, other ASCII marks, non-ASCII.
_KINDS = np.stack([
    np.isin(np.arange(256), list(group)) for group in (
        b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
        b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", range(128, 256))], axis=1).astype(np.float64)
N_STATISTICS = 17


def text_statistics(raw: bytes) -> list[float]:
    """Statistics of a whole text that don't depend on its language or subject."""
    kinds = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _KINDS
    words = raw.split()
    n = max(1, len(words))
    count = Counter(words)
    most = sorted(count.values(), reverse=True)[:3]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeats = sum(map(bytes.__eq__, words[1:], words))
    marked = sum(1 for w, c in count.items() for _ in range(c) if w[-1:] in b"!#$%&*|+=<>~")
    return [
        *(kinds / max(1, len(raw))),
        np.log1p(len(raw)),
        np.log1p(len(words)),
        len(raw) / n,
        len(count) / n,
        np.log1p(len(count)) / np.log1p(n),
        (most[0] if most else 0) / n,
        repeats / n,
        marked / n,
        len(set(lines)) / max(1, len(lines)),
    ]


def _fold() -> Column:
    """Which fifth of the documents a row belongs to; labels of fold 0 are never learned."""
    return (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5).cast("int").alias("fold")


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, held_fold, x): statistics of each document's whole text; one row per input row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(raw) for raw in text_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "fold", "x"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _fold(), "text")
    return map_batches(rows, compute, "doc_id long, fold int, x array<double>")


@dataclass
class QualityModel:
    """Scaling, random features, weights and calibration steps of a fitted model."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(x), 1)), waves])

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(x), self.steps, self.shares)


def isotonic(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Non-decreasing shares closest to ones / rows: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for good, n in zip(ones.tolist(), rows.tolist()):
        blocks.append([good, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            good, n, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + good, blocks[-1][1] + n, blocks[-1][2] + k]
    return np.concatenate([np.full(int(k), good / n) for good, n, k in blocks])


def _summed(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Normal equations over all rows: each task adds up its rows, then groups of tasks are added."""
    width = len(model.phases) + 1

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["x"]))
                total += z.T @ np.column_stack([z, batch["y"]])
        yield pd.DataFrame({"row": range(width), "sums": list(total)})

    sums = (rows.mapInPandas(part, "row int, sums array<double>")
            .select("row", F.posexplode("sums").alias("col", "v")).groupBy("row", "col").agg(F.sum("v").alias("v")))
    total = np.zeros((width, width + 1))
    found = sums.toPandas()  # a fixed number of rows, whatever the input
    total[found["row"], found["col"]] = found["v"]
    return total[:, :-1], total[:, -1]


def fit_quality(labelled: DataFrame, n_features: int = 160, ridge: float = 1e-3, bins: int = 400,
                seed: int = 7) -> QualityModel | None:
    """Fit on rows (doc_id, x, y) with y 1 for good texts; None if there are no rows.

    Weights are learned on four fifths of the rows and calibrated on the rest.
    """
    moments = labelled.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std")).toPandas().sort_values("i")
    if not len(moments):
        return None
    rng = np.random.default_rng(seed)
    width = len(moments)
    model = QualityModel(
        moments["mean"].to_numpy(), np.maximum(moments["std"].to_numpy(), 1e-6),
        rng.normal(scale=1 / np.sqrt(width), size=(width, n_features)), rng.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + 1), np.array([0.0]), np.array([0.5]))
    calibrating = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    left, right = _summed(labelled.where(~calibrating), model)
    penalty = ridge * max(1.0, left[0, 0]) * np.eye(len(left))
    penalty[0, 0] = 1e-9
    model.weights = np.linalg.solve(left + penalty, right)

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = model.raw_score(np.stack(batch["x"])).clip(-0.5, 1.5)
                yield pd.DataFrame({"bin": np.rint((raw + 0.5) / 2 * bins).astype("int32"), "y": batch["y"]})

    held = (labelled.where(calibrating).mapInPandas(binned, "bin int, y double")
            .groupBy("bin").agg(F.sum("y").alias("ones"), F.count("*").alias("rows")).toPandas().sort_values("bin"))
    if len(held):
        model.steps = held["bin"].to_numpy() / bins * 2 - 0.5
        # Half a good and half a bad row in each bin keep scores off 0 and 1 in thin bins.
        model.shares = isotonic(held["ones"].to_numpy() + 0.05, held["rows"].to_numpy() + 0.1)
    return model


def _labelled(table: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, x, y) of the documents whose labels may be learned."""
    known = (labels.where(F.col("quality").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.avg("quality").cast("double").alias("y")))
    return stored(table.where("fold != 0").join(known, "doc_id").select("doc_id", "x", "y"), "labelled-statistics")


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from ``labels`` (doc_id, quality 0 or 1).

    Only statistics of the text enter a score. Documents whose crc32 of the id as text is
    divisible by 5 are held out: their labels are never learned.

    Null and empty texts are scored like any other. A document with several labels counts with
    their mean; null labels and labels without a document are ignored. Without any label every
    score is 0.5. Repeated rows and null ids are kept.
    """
    table = stored(statistics(docs.select("doc_id", "text")), "text-statistics")
    model = fit_quality(_labelled(table, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            scores = np.full(len(x), 0.5) if model is None else model.score(x)
            fold = batch.column(1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fold == 0), pa.array(scores),
                 pa.array((scores >= threshold).astype("int32"))], ["doc_id", "held_out", "score", "predicted"])

    return map_batches(table, score, "doc_id long, held_out boolean, score double, predicted int")


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more; all columns stay.

    The model is the one of ``score_quality``; without any label every row stays.
    """
    x = "_x"
    while x in docs.columns:
        x += "_"
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([text_statistics(raw) for raw in text_bytes(batch.column(at))], pa.list_(pa.float64()))
            yield batch.append_column(x, rows)

    # Texts are measured once; the model then reads nothing but the measures.
    schema = T.StructType([*docs.schema.fields, T.StructField(x, T.ArrayType(T.DoubleType()))])
    table = stored(map_batches(docs, add, schema), "measured-documents")
    model = fit_quality(_labelled(table.select(F.col("doc_id").cast("long").alias("doc_id"), _fold(), F.col(x).alias("x")), labels))
    if model is None:
        return table.drop(x)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype="float64")

    return table.where(score(x) >= threshold).drop(x)
