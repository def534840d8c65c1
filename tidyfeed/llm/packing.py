"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from binascii import crc32
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.pretokens import pretokens
from tidyfeed.llm.storage import stored
from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import text_bytes

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's ids and ``end_id``, cut every ``capacity`` ids: place, length and checksum."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = pretokens(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), table.ids(text_bytes(batch.column(1)))):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.selectExpr("cast(doc_id as bigint) doc_id", "text"), pieces, PIECES)


def choose_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, by the sum-of-squares rule.

    The longest pieces come first. A piece goes where the sum over gaps of (open sequences
    with that gap) squared becomes smallest; a new sequence is opened only if none has room.
    """
    count = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by gap; full ones don't count
    open_by_gap: dict[int, list[int]] = {}
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps = np.flatnonzero(count[size:]) + size
        if len(gaps):
            change = np.where(gaps > size, 2 * count[gaps - size] + 1, 0) - 2 * count[gaps] + 1
            gap = int(gaps[np.argmin(change)])
            at = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_by_gap.setdefault(gap - size, []).append(at)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   group_rows: int = 20_000) -> DataFrame:
    """Place every document into sequences of at most ``capacity`` tokens; one row per piece.

    Documents are dealt at random into groups of about ``group_rows``, each packed in its own
    task; a group leaves about one sequence partly empty. Tokens are not returned: a piece names
    its document, start and length, and a checksum of its ids.

    Null and empty texts are the end id alone. Repeated rows are packed each on their own; null
    ids are kept; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    groups = max(1, round(pieces.count() / group_rows))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start", "ids_crc32"], ignore_index=True)
        sequence, offset = choose_sequences(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence * groups + rows["part"], offset=offset).drop(columns="part")

    return (pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("part").applyInPandas(pack, PIECES + ", sequence_id long, offset long"))
