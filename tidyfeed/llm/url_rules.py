"""Allow and block rules for page addresses, looked up in a sorted array of rule digests."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidyfeed.llm.tasks import map_batches

SCHEMA = "page_id long, host string, path string, rule string, verdict string"


def rule_array(rules: Iterable[tuple[str, str]]) -> np.ndarray:
    """Rules as (verdict, host and path) in one array sorted by the 64-bit xxhash of the rule.

    Hosts are lower-cased; a later rule replaces an earlier one with the same host and path.
    """
    by_rule = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        by_rule[_ascii_lower(host) + slash + path] = verdict
    encoded = [(xxh64_intdigest(r.encode()), r.encode(), len(r.partition("/")[0]), len(r), v == "block")
               for r, v in by_rule.items()]
    width = max([1, *(len(r) for _, r, *_ in encoded)])
    table = np.array(encoded, dtype=[("key", "<u8"), ("rule", f"S{width}"), ("host", "<i4"), ("size", "<i4"),
                                     ("block", "?")])
    return np.sort(table, order="key", kind="stable")


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Save the rule array and send the file to every executor; returns its name there."""
    name = f"url-rules-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    np.save(path, rule_array(rules))
    spark.sparkContext.addFile(path)
    return name


def _ascii_lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def find_rules(table: np.ndarray, hosts: list[str], paths: list[str]) -> np.ndarray:
    """Position in ``table`` of the longest rule that fits each address, or -1.

    Every address gives one candidate per enclosing domain and per length that a rule's path
    has. All digests are searched at once; a hit counts only if the stored rule is the same text.
    """
    best = np.full(len(hosts), -1, dtype=np.int64)
    if not len(table):
        return best
    reach = np.unique(table["size"] - table["host"]).tolist()
    rows, texts = [], []
    for i, (host, path) in enumerate(zip(hosts, paths)):
        cuts = [path[:n] for n in reach if n <= len(path)]
        labels = host
        while labels:
            rows.extend([i] * len(cuts))
            texts.extend([(labels + cut).encode() for cut in cuts])
            labels = labels.partition(".")[2]
    if not texts:
        return best
    digests = np.array([xxh64_intdigest(t) for t in texts], dtype=np.uint64)
    low, high = (np.searchsorted(table["key"], digests, side) for side in ("left", "right"))
    for k in np.flatnonzero(high > low).tolist():
        for at in range(low[k], high[k]):  # more than one only where digests collide
            if table["rule"][at] == texts[k]:
                i, rank = rows[k], (table["size"][at], table["host"][at])
                if best[i] < 0 or rank > (table["size"][best[i]], table["host"][best[i]]):
                    best[i] = at
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow",
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, the longest fitting rule and its verdict for every page address.

    A rule such as ``example.com/en/`` fits its host and all subdomains where the path starts
    with the rule's path. ``default`` is the verdict where no rule fits. Executors map the rule
    file into memory, so a long list costs each of them its pages in use only.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased.
    A null address or one without ``://`` has an empty host and path. Repeated rows and null
    ids are kept, other columns are ignored.
    """
    name = ship_rules(pages.sparkSession, rules)
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    split = pages.select(
        F.col(f"`{page_id}`").cast("long").alias("page_id"),
        F.translate(F.regexp_extract(address, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                    "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(address, parts, 2).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.load(SparkFiles.get(name), mmap_mode="r")
        for batch in batches:
            found = find_rules(table, batch.column(1).to_pylist(), batch.column(2).to_pylist())
            rules_hit = [table["rule"][i].decode() if i >= 0 else None for i in found]
            verdicts = [("block" if table["block"][i] else "allow") if i >= 0 else default for i in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rules_hit, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return map_batches(split, judge, SCHEMA)
