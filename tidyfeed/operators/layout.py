"""File layout: measure each delivered file, read what it states about itself, and judge it.

A file is measured the way the validator always has:

* ``header_pos``: first record whose non-empty cell count equals the contract's column count;
* ``footer_pos``: the number of records;
* ``n_columns``: the width of record 5, wherever the header is;
* ``n_records``: records as wide as record 5 from header_pos + 2 through the footer (this
  skips the first body record and counts the footer; the two cancel for a clean file).

Every step is keyed by ``file_id``: records arrive hash-partitioned by file, so windows,
aggregates and joins on it reuse that partitioning. A verdict depends only on its own file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.functions.text import parse_int_text
from tidyfeed.operators.contracts import CONTRACT_KEYS, PREAMBLE_KEYS
from tidyfeed.sources.tables import sized_broadcast

# Failure reasons in order of precedence.
REASONS = ["no_contract", "too_short", "bad_preamble", "structure_mismatch", "preamble_mismatch"]
# The first records of a file, where it states things about itself.
PREAMBLE_RECORDS = 4
_MEASURED = ["header_pos", "footer_pos", "n_columns", "n_records", "header_names", "head"]
# What ``feed_verdicts`` tells of a file besides its verdict.
MEASURES = ["header_pos", "footer_pos", "n_columns", "header_names", "head"]


def _measured_records(records: DataFrame, header_cells: Column, strict: bool = False) -> DataFrame:
    """Every record with the measures of its file, whose header is the first record with exactly
    ``header_cells`` non-empty cells. ``n_columns``, the width of record 5, may be used in it.

    ``head``, the non-empty cells of each of the first records, is on a file's first record only. Windows copy
    what they find to every record, so empty cells, which state nothing, are left out before.
    """
    w = Window.partitionBy("file_id")
    marked = records.withColumns({
        "n_columns": F.max(F.when(F.col("pos") == 5, F.col("width"))).over(w), "footer_pos": F.max("pos").over(w),
    }).withColumn("_hpos", F.min(F.when(F.col("nonempty") == header_cells, F.col("pos"))).over(w)).withColumn(
        "header_pos", F.coalesce("_hpos", F.lit(0)))
    if strict:
        in_count = (F.col("pos") > F.col("header_pos")) & (F.col("pos") < F.col("footer_pos"))
    else:
        in_count = F.col("pos") >= F.col("header_pos") + 2
    first, stated = [f"_head_{i}" for i in range(1, PREAMBLE_RECORDS + 1)], F.filter("cells", lambda c: c != "")
    measured = marked.withColumns({
        "n_records": F.count_if(in_count & (F.col("width") == F.col("n_columns"))).over(w),
        "header_names": F.max(F.when(F.col("pos") == F.col("_hpos"), F.col("cells"))).over(w),
        **{name: F.max(F.when(F.col("pos") == i, stated)).over(w) for i, name in enumerate(first, 1)}})
    return measured.withColumn("head", F.when(F.col("pos") == 1, F.array_compact(F.array(*first)))).drop("_hpos", *first)


def _measured(records: DataFrame, header_cells: Column, strict: bool = False) -> DataFrame:
    """The measures of every file that has records, see ``_measured_records``."""
    return _measured_records(records, header_cells, strict).where("pos = 1").select("file_id", *_MEASURED)


def file_profiles(records: DataFrame, files_with_contract: DataFrame, strict: bool = False) -> DataFrame:
    """One row per file: contract_id, header_pos, footer_pos, n_columns, n_records, header_names, and
    ``head``, its first records, from which ``feed_verdicts`` reads the preamble.

    ``files_with_contract`` is ``contracts.contract_as_of`` output. Files without records get
    header_pos 0, footer_pos 0, n_columns null, n_records 0, header_names null. With
    ``strict`` the record count covers the true body (header_pos < pos < footer_pos).
    """
    n_expected = files_with_contract.select(
        "file_id", parse_int_text("no_of_columns").alias("_n"))
    return _profiles(files_with_contract, _measured(records.join(n_expected, "file_id"), F.col("_n"), strict))


def _profiles(files_with_contract: DataFrame, measured: DataFrame, *more: str) -> DataFrame:
    return files_with_contract.select("file_id", "contract_id").join(measured, "file_id", "left").select(
        "file_id", "contract_id",
        F.coalesce(F.col("header_pos"), F.lit(0)).cast("bigint").alias("header_pos"),
        F.coalesce(F.col("footer_pos"), F.lit(0)).cast("bigint").alias("footer_pos"),
        F.col("n_columns").cast("bigint").alias("n_columns"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        "header_names", "head", *more,
    )


def preamble_cells(records: DataFrame, n: int = PREAMBLE_RECORDS) -> DataFrame:
    """Non-empty cells of the first ``n`` records split at every ``=``; ``odd`` marks a cell
    whose parts cannot pair up (which makes its file bad)."""
    cells = records.where(F.col("pos") <= n).select(
        "file_id", "pos", F.posexplode("cells").alias("_i", "cell"))
    return cells.where(F.col("cell") != "").select(
        "file_id", "pos", (F.col("_i") + 1).cast("bigint").alias("cell_no"),
        F.split("cell", "=", -1).alias("parts"),
    ).withColumn("odd", F.size("parts") % 2 == 1)


def file_preambles(records: DataFrame, n: int = PREAMBLE_RECORDS) -> DataFrame:
    """One row per file and stated key: the value latest by record, cell and pair order, and
    ``bad`` for every row of a file with an unpaired cell. Nothing is trimmed."""
    cells = preamble_cells(records, n)
    w = Window.partitionBy("file_id")
    pairs = cells.withColumn("bad", F.max("odd").over(w)).select(
        "file_id", "pos", "cell_no", "bad",
        F.explode(F.when(~F.col("odd"), F.transform(
            F.sequence(F.lit(0), (F.size("parts") / 2).cast("int") - 1),
            lambda k: F.struct(k.alias("pair_no"),
                               F.element_at("parts", k * 2 + 1).alias("key"),
                               F.element_at("parts", k * 2 + 2).alias("value")),
        ))).alias("p"),
    )
    order = F.struct("pos", "cell_no", F.col("p.pair_no"))
    return pairs.groupBy("file_id", F.col("p.key").alias("key")).agg(
        F.max_by(F.col("p.value"), order).alias("value"), F.max("bad").alias("bad"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def preamble_parts() -> Column:
    """Non-empty cells of a profile's ``head``, in order, split at every ``=``."""
    cells = F.filter(F.flatten("head"), lambda c: c != "")
    return F.transform(cells, lambda c: F.split(c, "=", -1))


def preamble_bad() -> Column:
    """Whether a profile's preamble has a cell whose parts cannot pair up."""
    return F.exists(preamble_parts(), lambda p: F.size(p) % 2 == 1)


def preamble_pairs() -> Column:
    """The (key, value) pairs that a profile's preamble states, in order; cells that cannot pair up state none."""
    even = F.filter(preamble_parts(), lambda p: F.size(p) % 2 == 0)
    return F.flatten(F.transform(even, lambda p: F.transform(
        F.sequence(F.lit(1), (F.size(p) / 2).cast("int")),
        lambda k: F.struct(F.element_at(p, k * 2 - 1).alias("key"), F.element_at(p, k * 2).alias("value")))))


def preamble_map() -> Column:
    """What a profile's preamble states, as a map: the last value of every key."""
    return _once(preamble_pairs(), lambda pairs: F.map_from_arrays(
        F.array_distinct(pairs["key"]),
        F.transform(F.array_distinct(pairs["key"]),
                    lambda k: F.element_at(F.filter(pairs, lambda p: p["key"] == k), -1)["value"])))


def structure_ok() -> Column:
    """The four measures equal the contract values read as integers (``05`` is 5); a missing or
    non-integer contract value fails."""
    measures = zip(["header_pos", "footer_pos", "n_columns", "n_records"], CONTRACT_KEYS)
    checks = [F.coalesce(F.col(m) == parse_int_text(k), F.lit(False)) for m, k in measures]
    return checks[0] & checks[1] & checks[2] & checks[3]


def preamble_ok() -> Column:
    """The stated keys are exactly the contract keys present (in preamble spelling) and each stated
    value, the last one of its key, equals the contract text; compared as text, in any order."""
    n_expected = sum(F.col(k).isNotNull().cast("int") for k in CONTRACT_KEYS)

    def stated(pairs: Column, key: str) -> Column:
        return F.try_element_at(F.filter(pairs, lambda p: p["key"] == key), F.lit(-1))["value"]

    def fits(pairs: Column) -> Column:
        keys = F.size(F.array_distinct(pairs["key"]))
        matches = sum(F.coalesce(stated(pairs, PREAMBLE_KEYS[k]) == F.col(k), F.lit(False)).cast("int") for k in CONTRACT_KEYS)
        return (F.greatest(keys, F.lit(0)) == n_expected) & (matches == n_expected)

    return _once(preamble_pairs(), fits)


def blocked_by() -> Column:
    """Why a file cannot be checked at all, or null."""
    return (F.when(F.col("contract_id").isNull(), "no_contract")
            .when(F.coalesce(F.col("footer_pos"), F.lit(0)) < 5, "too_short")
            .when(F.coalesce(preamble_bad(), F.lit(False)), "bad_preamble"))


def feed_verdicts(files_with_contract: DataFrame, profiles: DataFrame) -> DataFrame:
    """Structure and preamble checks of every file against its contract, and a reason, followed by the
    file's measured header and footer and its first records, and ``errors`` where the profiles have them.

    The reason is the first that applies of no_contract, too_short (under 5 records),
    bad_preamble (an unpaired preamble cell), structure_mismatch and preamble_mismatch; for
    the first three both checks are reported false. Everything comes from the file's profile, so its
    records are read once.
    """
    v = files_with_contract.select("file_id", "feed_name", "contract_id", *CONTRACT_KEYS).join(
        profiles.drop("contract_id"), "file_id", "left")
    free = F.col("_blocked").isNull()
    judged = v.withColumn("_blocked", blocked_by()).withColumns({
        "structure_ok": free & structure_ok(), "preamble_ok": free & F.coalesce(preamble_ok(), F.lit(False))})
    reason = F.coalesce(F.col("_blocked"), F.when(~F.col("structure_ok"), "structure_mismatch")
                        .when(~F.col("preamble_ok"), "preamble_mismatch"))
    return judged.select(
        "file_id", "feed_name", "contract_id", "structure_ok", "preamble_ok",
        (F.col("structure_ok") & F.col("preamble_ok")).alias("passed"), reason.alias("reason"), *MEASURES,
        *[c for c in profiles.columns if c == "errors"])


def judged_records(records: DataFrame, files_with_contract: DataFrame, strict: bool = False) -> DataFrame:
    """Every record with its file's measures and, as ``passed``, whether the file passes.

    A file is measured and judged where its records are, so they are read once and never joined to the verdicts.
    """
    contract = files_with_contract.select("file_id", "contract_id", *CONTRACT_KEYS)
    measured = _measured_records(records.join(contract, "file_id"), parse_int_text("no_of_columns"), strict)
    # The first record holds the preamble, so the verdict is reached there and told to the others.
    fits = F.when(F.col("pos") == 1, blocked_by().isNull() & structure_ok() & F.coalesce(preamble_ok(), F.lit(False)))
    told = measured.select("file_id", "pos", "cells", "width", *_MEASURED, fits.alias("_fits"))
    return told.withColumn("passed", F.max("_fits").over(Window.partitionBy("file_id"))).drop("_fits")


def passed_records(judged: DataFrame) -> DataFrame:
    """The records of the files that pass, of ``judged_records``."""
    return judged.where("passed").select("file_id", "pos", "cells", "width", "header_pos", "footer_pos", "header_names")


def checked_profiles(judged: DataFrame, files_with_contract: DataFrame, record_errors: Column) -> DataFrame:
    """``file_profiles`` with ``errors``, the sum of ``record_errors`` over the body records of a file that passes.

    ``judged`` is ``judged_records`` output, so layout and cells are checked in one pass over the records.
    """
    body = F.col("passed") & (F.col("pos") > F.col("header_pos")) & (F.col("pos") < F.col("footer_pos"))
    found = judged.select("file_id", "pos", *_MEASURED, F.when(body, record_errors).alias("_found"))
    summed = found.withColumn("errors", F.sum("_found").over(Window.partitionBy("file_id"))).where("pos = 1")
    return _profiles(files_with_contract, summed, F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"))


def wrong_version_files(records: DataFrame, files: DataFrame, verdicts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rejected files that would pass under another version of their feed's contract.

    One row per file and version that fits; ``timing`` is ``early`` if that version came into force after the
    delivery, else ``late``. Only versions that state a file's own width can fit, and under all of these it
    has the same header and number of records. So each file is measured once, however many versions are tried.
    """
    rejected = (verdicts.where(~F.col("passed") & ~F.col("reason").isin("too_short", "bad_preamble"))
                .select("file_id", "feed_name", "contract_id", "n_columns", "footer_pos")
                .join(files.select("file_id", "delivered_at"), "file_id"))
    versions = parsed.select("feed_name", F.col("contract_id").alias("fits_contract_id"), F.col("version").alias("fits_version"),
                             "valid_from", *CONTRACT_KEYS)
    tried = rejected.join(sized_broadcast(versions), "feed_name").where(
        ~F.col("contract_id").eqNullSafe(F.col("fits_contract_id"))
        & (parse_int_text("no_of_columns") == F.col("n_columns"))
        & (parse_int_text("footer_record_position") == F.col("footer_pos"))).drop("n_columns", "footer_pos")
    judged = tried.join(_measured(records, F.col("n_columns")), "file_id").where(
        structure_ok() & ~F.coalesce(preamble_bad(), F.lit(False)) & preamble_ok())
    timing = F.when(F.col("valid_from") > F.col("delivered_at"), "early").otherwise("late")
    return judged.select(
        "file_id", "feed_name", "delivered_at", "contract_id", "fits_contract_id", "fits_version", timing.alias("timing"))


def contract_drafts(records: DataFrame, files_with_contract: DataFrame) -> DataFrame:
    """The layout that most files of a feed and contract version really have, as a contract text.

    A file is measured without its contract: its header is the first record with as many non-empty
    cells as record 5 is wide. Files with fewer than five records don't count. Of layouts with equally
    many files the one with the smallest header position wins, then footer, columns, records.
    ``agrees`` tells whether the contract in force, read as integers, states the drafted layout.

    Files are counted by layout first, so a feed that sends a third of them is a few rows by then.
    """
    measures = dict(zip(CONTRACT_KEYS, ["header_pos", "footer_pos", "n_columns", "n_records"]))
    layouts = (_measured(records, F.col("n_columns")).where("footer_pos >= 5")
               .join(files_with_contract.select("file_id", "feed_name", "contract_id", *CONTRACT_KEYS), "file_id")
               .groupBy("feed_name", "contract_id", *measures.values())
               .agg(F.count(F.lit(1)).alias("n"), *[F.max(parse_int_text(k)).alias(k) for k in CONTRACT_KEYS]))
    most = F.min(F.struct((-F.col("n")).alias("n"), *measures.values())).alias("draft")
    groups = layouts.groupBy("feed_name", "contract_id").agg(
        F.sum("n").alias("files"), most, *[F.max(k).alias(k) for k in CONTRACT_KEYS])
    text = F.to_json(F.struct(*[F.col(f"draft.{m}").cast("string").alias(k) for k, m in measures.items()]))
    same = F.lit(True)
    for key, measure in measures.items():
        same = same & F.col(key).eqNullSafe(F.col(f"draft.{measure}"))
    return groups.select("feed_name", "contract_id", "files", (-F.col("draft.n")).alias("matching"),
                         text.alias("config_text"), same.alias("agrees"))
