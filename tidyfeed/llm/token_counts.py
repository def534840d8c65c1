"""Token counts of documents from per-document word frequencies, without token sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import mul

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidyfeed.llm.pretokens import pretokens
from tidyfeed.llm.tasks import map_batches
from tidyfeed.llm.texts import text_bytes

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    ``tokenizer`` is a tokenizers JSON file that every worker can open. The pieces of a distinct
    pre-token are counted once per worker and joined to each document's pre-token frequencies
    inside the task: the frequencies are nearly as large as the texts, so moving them to a
    corpus-wide table would cost more than counting a word again elsewhere.

    Null and empty texts have no tokens. Repeated rows are counted each on their own, null ids
    are kept, other columns are ignored.
    """

    def joined(frequency: Counter, known: dict[bytes, bytes]) -> int:
        """Tokens of a document: pieces of each distinct pre-token times its frequency, summed."""
        return sum(map(mul, map(len, map(known.__getitem__, frequency)), frequency.values())) // 4

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pretokens(tokenizer)
        for batch in batches:
            sizes = pc.coalesce(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            texts = text_bytes(batch.column(1))
            if table.separable:
                tokens = [joined(Counter(words), table.known) for _, words in table.split(texts)]
            else:
                tokens = [len(ids) // 4 for ids in table.ids(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.selectExpr(f"cast(`{doc_id}` as bigint) doc_id", f"`{text}` text")
    return map_batches(rows, counts, SCHEMA)
