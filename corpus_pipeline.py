"""The corpus pipeline: stages that turn raw documents into packed training sequences.

Every stage is a function of (session, documents, folder of landed tables). All but the last return
the columns of ``documents``, with ``n_chars`` kept in step with ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.decontamination import remove_leaking
from tidyfeed.llm.line_dedup import remove_repeated_lines
from tidyfeed.llm.packing import pack_documents
from tidyfeed.llm.quality import keep_good_documents
from tidyfeed.llm.queries import question_and_answer, table, word_tokenizer
from tidyfeed.llm.shingle_join import near_duplicates
from tidyfeed.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, table(spark, base, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without line runs that stood in an earlier one; a document of nothing else goes."""
    cut = remove_repeated_lines(docs, keep_emptied=False)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with nearly the same text; documents without words all stay.

    Rows are told apart by id and text together, so a repeated id does no harm and a repeated row goes.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct()
    rows = docs.select(key.alias("row_key"), F.struct("*").alias("row"))
    return (rows.join(kept.hint("shuffle_hash"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark items in them."""
    return remove_leaking(docs, question_and_answer(table(spark, base, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place of every document in training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is kept as a table."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
