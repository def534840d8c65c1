"""Removal of line runs that stood earlier in the corpus, with built-in functions only.

A run is the shortest stretch of whole lines that holds ``min_chars`` characters, from some line on
or back from some line: one long paragraph or many short lines. Each line of a longer repeated
stretch lies in a run that is repeated too: in the one from this line on or, near the end, in the
one back from the last line. So equal runs together give the longest repeated passages, which stay
where they stood first. The fingerprint of a run is the smallest line hash in it (winnowing), so two
equal runs always share a fingerprint, and runs whose fingerprint stands nowhere else drop out early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidyfeed.llm.storage import stored


def line_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """(row_key, doc_id, above, first, last, mark, run): every run with its fingerprint and its hash.

    ``above`` is the last line with words before the run, -1 if there is none.
    """
    lines = (docs.select("row_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
             .withColumn("words", F.trim("words")).where("words != ''")
             .select("row_key", "doc_id", "line", F.xxhash64("words").alias("hash"),
                     F.length("words").cast("long").alias("size"))
             .repartition("row_key").dropDuplicates(["row_key", "line"]))  # a repeated row counts once
    in_order = Window.partitionBy("row_key").orderBy("line")
    placed = (lines.withColumn("end", F.sum("size").over(in_order)).withColumn("begin", F.col("end") - F.col("size"))
              .withColumn("above", F.lag("line", 1, -1).over(in_order)))

    def run(over: WindowSpec, least: Column) -> Column:
        size = F.max("end").over(over) - F.min("begin").over(over)
        return F.when(size >= least, F.struct(
            F.min("above").over(over).alias("above"), F.min("line").over(over).alias("first"),
            F.max("line").over(over).alias("last"), F.min("hash").over(over).alias("mark"),
            F.xxhash64(F.collect_list("hash").over(over)).alias("run")))

    document = Window.partitionBy("row_key")
    onward = run(document.orderBy("begin").rangeBetween(Window.currentRow, min_chars - 1), F.lit(min_chars))
    # A run back that is too short without its last line is also the run onward from its first line.
    back = run(document.orderBy("end").rangeBetween(1 - min_chars, Window.currentRow), min_chars + F.col("size"))
    return (placed.select("row_key", "doc_id", F.array(onward, back).alias("runs"))
            .select("row_key", "doc_id", F.explode(F.array_compact("runs")).alias("r"))
            .select("row_key", "doc_id", "r.*"))


def repeated_passages(runs: DataFrame) -> DataFrame:
    """(row_key, passages): line ranges of each document whose text stood earlier in the corpus."""
    shared = runs.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    met = runs.join(shared, "mark", "left_semi")
    place = F.struct("doc_id", "row_key", "first")
    earliest = met.groupBy("run").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = met.join(earliest, "run").where(~place.eqNullSafe(F.col("origin")))
    before = Window.partitionBy("row_key").orderBy("first")
    apart = F.col("above") > F.coalesce(
        F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-2))
    return (later.withColumn("passage", F.sum(apart.cast("int")).over(before))
            .groupBy("row_key", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("passages")))


def _without(text: Column, passages: Column) -> Column:
    """``text`` without the lines of sorted, separate ``passages``."""
    lines = F.split(text, "\n")
    kept = F.transform(F.sequence(F.lit(0), F.size(passages)), lambda i: F.slice(
        lines,
        F.when(i == 0, 1).otherwise(F.get(passages, i - 1)["last"] + 2),
        F.when(i == F.size(passages), F.size(lines)).otherwise(F.get(passages, i)["first"])
        - F.when(i == 0, 0).otherwise(F.get(passages, i - 1)["last"] + 1)))
    return F.array_join(F.flatten(kept), "\n")


def remove_repeated_lines(docs: DataFrame, min_chars: int = 200, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with every later copy of a repeated line run cut out of ``text``.

    Documents count as ordered by ``doc_id``, lines by their place; within one document later
    copies go too. Lines are compared without surrounding spaces; blank lines between cut lines go
    with them. Repeats of less than ``min_chars`` stay, so common short lines are left alone.

    All columns are kept. Null and empty texts stay as they are. A text of which only blank lines are
    left becomes empty, as do copies of ``min_chars`` or more; without ``keep_emptied`` their rows go. Rows that repeat both
    id and text are one document and get the same text. Null ids come first.
    """
    rows = docs.select(F.struct("*").alias("row"))
    keyed = rows.withColumn("row_key", F.xxhash64("row.doc_id", "row.text"))
    runs = stored(line_runs(keyed.select("row_key", "row.doc_id", "row.text"), min_chars), "line-runs")
    found = repeated_passages(runs)
    left = _without(F.col("row.text"), F.col("passages"))
    text = (F.when(F.col("passages").isNull(), F.col("row.text"))
            .when(F.btrim(left, F.lit(" \n")) == "", "").otherwise(left))
    cut = keyed.join(found.hint("shuffle_hash"), "row_key", "left").select(
        F.col("row").withField("text", text).alias("row"), F.col("passages").isNotNull().alias("cut"))
    return (cut if keep_emptied else cut.where("not cut or row.text != ''")).select("row.*")
