"""Exact nearest vectors by inner product, with posting lists and score bounds (MaxScore)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.llm.tasks import ship_package

#: Within this range of scaled components every product sum is exact in a double; vectors with larger
#: ones are compared in whole numbers of any size.
_RANGE = 2**22


class Shard:
    """Vectors of one shard with a posting list for each dimension and sign.

    A posting list names the vectors whose component has that sign; only these can gain score
    from a query component of the same sign, at most ``most`` times its size.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.postings, self.most = {}, {}
        for d in range(vectors.shape[1]):
            for sign in (1, -1):
                values = sign * self.vectors[:, d]
                at = np.flatnonzero(values > 0)
                self.postings[d, sign] = at, values[at]
                self.most[d, sign] = values.max(initial=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(score, vector id) of the k best vectors other than the query's own, best first."""
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        terms = [(abs(query[d]) * self.most[d, s], d, s) for d in np.flatnonzero(query)
                 for s in [1 if query[d] > 0 else -1]]
        terms.sort()
        seen = np.zeros(len(self.ids), dtype=bool)
        seen[own] = True
        best: list[tuple[int, int]] = []

        def probe(at: np.ndarray) -> None:
            nonlocal best
            at = at[~seen[at]]
            seen[at] = True
            scores = (self.vectors[at] @ query).astype(np.int64)
            best = sorted([*best, *zip((-scores).tolist(), self.ids[at].tolist())])[:k]

        def least() -> float:
            return -best[-1][0] if len(best) == k else -np.inf

        probe(np.arange(min(len(self.ids), 16 * k)))
        # Non-essential terms: the weakest ones, which together can't lift a vector into the best k.
        bounds = np.cumsum([0.0, *(bound for bound, *_ in terms)])
        weak = int(np.searchsorted(bounds[1:], least(), side="left"))
        if least() <= 0:
            weak = 0
        gained = np.zeros(len(self.ids))
        for _, d, sign in terms[weak:]:
            at, values = self.postings[d, sign]
            gained[at] += abs(query[d]) * values
        left = bounds[weak]
        # Others are probed while their bound still competes, the most promising first.
        order = np.argsort(-gained, kind="stable")
        for start in range(0, len(order), 64 * k):
            at = order[start: start + 64 * k]
            if gained[at[0]] + left < least():
                break
            probe(at[gained[at] + left >= least()])
        return [(-score, vec) for score, vec in best]


def exact_scores(query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> list[tuple[int, int]]:
    """(score, vector id) of all vectors other than the query's own, for components of any size."""
    terms = [int(q) for q in query]
    return [(sum(q * int(x) for q, x in zip(terms, vector)), vec)
            for vec, vector in zip(ids.tolist(), vectors) if vec != query_id]


def top_vectors(vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256,
                shard_rows: int = 20_000, query_rows: int = 5_000) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector, exactly.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates are all rows but
    the query's own. Components become ``floor(scale * x)``. Vectors are dealt into shards and
    queries into blocks; a task answers one block on one shard, and only the best ``k`` of each
    shard are merged. Ties go to the smaller ``vec_id``.

    Vectors that are null or hold null or non-finite components take no part, nor do rows
    without an id. Rows that repeat a ``vec_id`` count once, with the smallest vector. Shorter
    vectors count as padded with zeros. A score beyond 64 bits
    among the best of a shard is an error.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    n = vectors.count()
    shards, blocks = max(1, round(n / shard_rows)), max(1, round(n / every / query_rows))
    deal = F.xxhash64("vec_id")
    candidates = (rows.withColumn("shard", F.pmod(deal, F.lit(shards)).cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (rows.where(F.col("vec_id") % every == 0)
               .withColumn("block", F.pmod(deal, F.lit(blocks)).cast("int"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def scaled(column: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(column), width))
        for i, x in enumerate(column):
            out[i, : len(x)] = np.floor(scale * np.asarray(x, dtype=np.float64))
        return out

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            width = max(asked["embedding"].map(len).max(), held["embedding"].map(len).max())
            ids, whole = held["vec_id"].to_numpy(), scaled(held["embedding"], width)
            large = np.abs(whole).max(axis=1, initial=0) > _RANGE
            shard = Shard(ids[~large], whole[~large])
            for query_id, query in zip(asked["vec_id"].tolist(), scaled(asked["embedding"], width)):
                if np.abs(query).max(initial=0) > _RANGE:
                    best = exact_scores(query_id, query, ids, whole)
                else:
                    best = shard.top(query_id, query, k) + exact_scores(query_id, query, ids[large], whole[large])
                best = sorted(best, key=lambda b: (-b[0], b[1]))[:k]
                found += [(query_id, vec, score) for score, vec in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    ship_package(vectors.sparkSession)
    best = (queries.groupBy("shard", "block").cogroup(candidates.groupBy("shard", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
