"""Documents whose sets of word runs are similar, joined through adaptive prefixes.

Two sets that reach the similarity share so many members that they must also share some of the
first few in any fixed order. Only these prefixes meet in a join. The order puts members of
crowded sketch cells last, so text that thousands of documents have in common seldom reaches a
prefix. A document whose prefix still looks costly gets a longer one and must then share
correspondingly more of it before its whole set is compared. Pairs that meet by chance are told by
short bit sketches first, so that few whole sets have to move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.llm.components import connected_components
from tidyfeed.llm.storage import stored
from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import mix, text_bytes, window_hashes, word_hashes

CELLS = 1 << 17
MARKS = 1 << 20
MOST_EXTRA = 6


def shingles(raw: bytes, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, A-Z lower-cased."""
    return np.unique(window_hashes(word_hashes(raw.lower()), width))


def least_needed(n: int, percent: int) -> int:
    """Shared prefix members that a set of ``n`` asks of a partner at least; grows with ``n``.

    About a third of the partners met by chance drop out with every further member asked for. It is
    worth asking for one more as long as that saves comparing more members than it adds to the prefix.
    """
    return min(-(-n * percent // 100), max(1, int(2.8 * np.log(0.18 * n))))


class Order:
    """The common order of all members, from counts of members by sketch cell."""

    def __init__(self, counts: np.ndarray, percent: int):
        usual = counts.mean() + 3 * np.sqrt(counts.mean()) + 1
        self.crowd = np.maximum(0, counts - usual)
        self.level = np.log2(1 + self.crowd / np.sqrt(usual)).astype(np.uint64)
        self.percent = percent

    def arrange(self, members: np.ndarray) -> tuple[np.ndarray, int, int]:
        """Members in order (crowd level in the top bits), prefix length, shared members needed."""
        cells = (members % np.uint64(CELLS)).astype(np.int64)
        keys = (self.level[cells] << np.uint64(58)) | (members >> np.uint64(6))
        order = np.argsort(keys)
        n = len(members)
        shortest = n - -(-n * self.percent // 100)
        least = least_needed(n, self.percent)
        crowd = np.cumsum(self.crowd[cells[order[: shortest + least + MOST_EXTRA]]])
        # In crowded lists, longer prefixes meet more entries but leave fewer pairs to compare.
        choices = range(least, min(least + MOST_EXTRA, n - shortest) + 1)
        needed = min(choices, key=lambda k: (crowd[shortest + k - 1] * (1 + 10 / k), k))
        return keys[order], shortest + needed, needed


def member_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents' members fall into each sketch cell; a fixed size for any corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, waiting = np.zeros(CELLS, dtype=np.int64), 0, []
        for batch in batches:
            for raw in text_bytes(batch.column(0)):
                waiting.append((shingles(raw, width) % np.uint64(CELLS)).astype(np.int64))
                held += len(waiting[-1])
                if held > CELLS:
                    total += np.bincount(np.concatenate(waiting), minlength=CELLS)
                    held, waiting = 0, []
        if held:
            total += np.bincount(np.concatenate(waiting), minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    found = (map_batches(docs.select("text"), count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(CELLS)
    counts[found["cell"]] = found["n"]
    return counts


def _kind(members: np.ndarray) -> int:
    """A hash of a whole set, whatever its order."""
    return int(mix(mix(members).sum(keepdims=True)).view(np.int64)[0])


def _prefixes(docs: DataFrame, order, width: int) -> DataFrame:
    """(doc_id, n, kind, least, prefix): set size, hash of the whole set, members that any partner
    must share, and the prefix."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kinds, least, prefixes = [], [], [], []
            for raw in text_bytes(batch.column(1)):
                members = shingles(raw, width)
                sizes.append(len(members))
                if len(members):
                    keys, end, _ = order.value.arrange(members)
                    kinds.append(_kind(members))
                    least.append(least_needed(-(-len(members) * order.value.percent // 100), order.value.percent))
                    prefixes.append(keys[:end].view(np.int64))
                else:
                    kinds.append(None)
                    least.append(None)
                    prefixes.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kinds, pa.int64()),
                 pa.array(least, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n", "kind", "least", "prefix"])

    return map_batches(docs, compute, "doc_id long, n long, kind long, least long, prefix array<long>")


def _mark(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS)).alias("mark")


def parity_sketch(members: np.ndarray) -> bytes:
    """One bit per cell: whether an odd number of members fall into it.

    The cells are a power of two and at least as many as the members.
    """
    cells = max(64, 1 << (len(members) - 1).bit_length())
    counts = np.bincount((members % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """Members that only one of two sets can have, at the least, by their sketches (as bytes).

    A member of both sets flips the same bit in both sketches, any other member flips one bit of one.
    """
    if len(a) > len(b):
        a, b = b, a
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def _whole_sets(docs: DataFrame, wanted: DataFrame, order, width: int) -> DataFrame:
    """(kind, members, end, needed, size, sketch) for ``wanted`` (kind, doc_id): sets in order, as
    32-bit parts, with their sketches.

    A table of marks, of a fixed size, tells most unwanted documents before anything is moved; the
    join sorts out the rest.
    """
    marks = np.zeros(MARKS, dtype=bool)
    marks[wanted.select(_mark("doc_id")).distinct().toPandas()["mark"]] = True
    marks = docs.sparkSession.sparkContext.broadcast(marks)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            batch = batch.filter(pa.array(marks.value[batch.column(0).to_numpy()]))
            for raw in text_bytes(batch.column(1)):
                members = shingles(raw, width)
                if len(members):
                    keys, end, needed = order.value.arrange(members)
                    rows.append((_kind(members), keys.astype(np.uint32).tobytes(), end, needed, len(members),
                                 parity_sketch(members)))
            columns = zip(*rows) if rows else [()] * 6
            types = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["kind", "members", "end", "needed", "size", "sketch"])

    return (map_batches(docs.select(_mark("doc_id"), "text"), compute,
                        "kind long, members binary, end int, needed int, size long, sketch binary")
            .join(wanted.select("kind"), "kind", "left_semi").dropDuplicates(["kind"]))


def _with_both(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` (u, v) with ``columns`` of u's set, then those of v's."""
    u, v = (sets.select(F.col("kind").alias(k), *(F.col(c).alias(f"{k}_{c}") for c in columns)) for k in ("u", "v"))
    return pairs.join(v, "v").join(u, "u").select("u", "v", *u.columns[1:], *v.columns[1:])


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sketches differ too much for the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(4).to_numpy()
            apart = [least_difference(*(np.frombuffer(s.as_buffer(), dtype=np.uint8) for s in both))
                     for both in zip(batch.column(3), batch.column(5))]
            keep = (100 + percent) * np.array(apart, dtype=np.int64) <= (100 - percent) * sizes
            yield batch.select([0, 1]).filter(pa.array(keep))

    return map_batches(_with_both(pairs, sets, ["size", "sketch"]), compare, "u long, v long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (u, v) whose sets reach the similarity."""
    likely = stored(_likely(pairs, sets, percent), "likely-pairs")
    # At most MARKS rows, so that most sets without a likely partner stay where they are.
    marks = likely.select(F.explode(F.array("u", "v")).alias("kind")).select(_mark("kind")).distinct()
    sets = sets.withColumn("mark", _mark("kind")).join(F.broadcast(marks), "mark", "left_semi")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            a_sets, a_ends, a_needs, b_sets, b_ends, b_needs = (batch.column(i) for i in range(2, 8))
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(c[i].as_buffer(), dtype=np.uint32) for c in (a_sets, b_sets))
                shared = np.intersect1d(a[: a_ends[i].as_py()], b[: b_ends[i].as_py()]).size
                similar = shared >= min(a_needs[i].as_py(), b_needs[i].as_py())
                if similar:
                    both = np.intersect1d(a, b).size
                    similar = 100 * both >= percent * (len(a) + len(b) - both)
                keep.append(similar)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return map_batches(_with_both(likely, sets, ["members", "end", "needed"]), compare, "u long, v long")


def _link_classes(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Components of similar classes. ``shared``: (member, kind, n, at, rank), the prefix join's
    lists; ``at`` is the member's place in the ordered set.

    Each pass compares some of the first entries of every list with all later ones, then merges what
    is linked. Entries of one component need no further comparison, so a list of near copies is done
    after a pass; lists of unlike documents are worked off in ever larger steps.
    """
    low, high, links, tested = 0, 1, None, None
    stars = None
    active = shared
    while True:
        if stars is not None:
            active = (shared.where(F.col("rank") >= low)
                      .join(stars.select(F.col("u").alias("kind"), F.col("v").alias("part")), "kind", "left")
                      .withColumn("part", F.coalesce("part", "kind")))
            mixed = active.groupBy("member").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a != b")
            active = stored(active.join(mixed.select("member"), "member", "left_semi"), "active-lists")
        else:
            active = active.withColumn("part", F.col("kind"))
        if active.isEmpty():
            return stars
        first = active.where(F.col("rank").between(low, high - 1)).select(
            "member", F.col("kind").alias("u"), F.col("n").alias("u_n"), F.col("at").alias("u_at"),
            F.col("rank").alias("u_rank"), F.col("part").alias("u_part"))
        # Shared members stand in the same order in both sets, so none but those from the first
        # shared one on can be common: enough must be left there.
        pairs = (first.join(active, "member").where(
            f"rank > u_rank and part != u_part and "
            f"(100 + {percent}) * least(n - at, u_n - u_at) >= {percent} * (n + u_n)")
            .select("u", F.col("kind").alias("v")).distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["u", "v"], "left_anti")
        pairs = stored(pairs, "pairs")
        found = _similar(pairs, sets, percent)
        links = found if links is None else stars.unionByName(found)
        stars = connected_components(links)
        tested = pairs if tested is None else tested.unionByName(pairs)
        low, high = high, 16 * high


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Each document's set size and the smallest id it is linked to, itself included.

    A document's set holds its distinct runs of ``width`` words (all words as one run if there are
    fewer). Two documents are linked when their sets have ``percent`` of their union in common;
    links carry on through further documents. Equal sets are joined as one class, so copies are
    never compared with each other.

    Null texts and texts without words have an empty set and no links: their component is their
    own id. Null ids are kept and count in a component only if all its ids are null. Repeated rows
    give repeated results, other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = docs.sparkSession.sparkContext.broadcast(Order(member_counts(texts, width), percent))
    table = stored(_prefixes(texts, order, width), "prefixes")
    lists = table.select(F.posexplode("prefix").alias("at", "member"), "kind", "n", "least")
    same = Window.partitionBy("member")
    met = stored(lists.withColumn("a", F.min("kind").over(same)).withColumn("b", F.max("kind").over(same))
                 .where("a != b").select("member", "kind", "n", "at", "least").distinct(), "shared-members")
    # Classes that share most members come first: they link most of a list at once.
    degree = stored(met.groupBy("kind", "least").agg(F.count("*").alias("degree")).where("degree >= least")
                    .select("kind", "degree"), "candidates")
    ranked = Window.partitionBy("member").orderBy(F.desc("degree"), "kind")
    shared = stored(met.join(degree, "kind").select(
        "member", "kind", "n", "at", (F.row_number().over(ranked) - 1).alias("rank")), "ranked-lists")
    wanted = stored(table.join(degree, "kind", "left_semi").groupBy("kind").agg(F.min("doc_id").alias("doc_id")),
                    "wanted-sets")
    sets = stored(_whole_sets(texts, wanted, order, width), "whole-sets")
    stars = _link_classes(shared, sets, percent)
    placed = table.select("doc_id", "n", "kind")
    if stars is not None:
        placed = (placed.join(stars.select(F.col("u").alias("kind"), "v"), "kind", "left")
                  .withColumn("kind", F.coalesce("v", "kind")).drop("v"))
    least = placed.where("kind is not null").groupBy("kind").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "kind", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
