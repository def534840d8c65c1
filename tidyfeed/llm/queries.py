"""The corpus operators applied to a folder of landed tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.collocations import collocations
from tidyfeed.llm.decontamination import find_leaks
from tidyfeed.llm.languages import label_languages
from tidyfeed.llm.licenses import scan_licenses
from tidyfeed.llm.line_dedup import remove_repeated_lines
from tidyfeed.llm.packing import pack_documents
from tidyfeed.llm.passages import repeated_passages
from tidyfeed.llm.quality import score_quality
from tidyfeed.llm.shingle_join import near_duplicates
from tidyfeed.llm.token_counts import count_tokens
from tidyfeed.llm.url_rules import judge_urls
from tidyfeed.llm.vector_search import top_vectors

#: Allow and block rules for hosts and path prefixes.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(table(spark, base, "documents"), table(spark, base, "labels"))


def license_wording(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and wording of every document."""
    return scan_licenses(table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return pack_documents(table(spark, base, "documents"), word_tokenizer())


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(table(spark, base, "documents"), word_tokenizer())


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return top_vectors(table(spark, base, "embeddings"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the address rules for every page."""
    return judge_urls(table(spark, base, "pages"), URL_RULES)


def line_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the line runs that stood earlier in the corpus."""
    return remove_repeated_lines(table(spark, base, "documents"))


def question_and_answer(items: DataFrame) -> DataFrame:
    """Test items as (item_id, question, answer): the last sentence is the answer."""
    parts = r"(?s)\A(.*[.!?])\s+(\S.*?)\s*\z"
    split = F.col("text").rlike(parts)
    return items.select(
        "item_id", F.when(split, F.regexp_extract("text", parts, 1)).otherwise(F.col("text")).alias("question"),
        F.when(split, F.regexp_extract("text", parts, 2)).alias("answer"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return find_leaks(table(spark, base, "documents"), question_and_answer(table(spark, base, "benchmark")))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_duplicates(table(spark, base, "documents"))


def copied_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words and more that stood in an earlier document."""
    return repeated_passages(table(spark, base, "documents"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents' own labels.

    Documents whose crc32 of the id as text leaves 2 when divided by 4 are held out: their labels are
    never learned.
    """
    docs = table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return label_languages(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")
