"""Feed contracts: the expected layout of each feed, versioned in time.

A contract's text is a brace-enclosed list of ``"key":"value"`` string pairs. It is parsed as
data with regular expressions, never evaluated. Values stay text (``05`` stays ``05``): the
preamble check compares text, the structure check compares integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.sources.tables import sized_broadcast

# The four contract keys, in contract order.
CONTRACT_KEYS = ["header_record_position", "footer_record_position", "no_of_columns",
                 "no_of_records"]
# How a delivered file's preamble spells each contract key.
PREAMBLE_KEYS = {
    "header_record_position": "Header Record Position",
    "footer_record_position": "Foot Record Position",
    "no_of_columns": "No OfColumns",
    "no_of_records": "No Of Records",
}

_PAIR = r'"[^"]*"\s*:\s*"[^"]*"'
# The whole text: braces around comma-separated pairs, optional trailing comma, any spacing.
CONFIG_PATTERN = rf"^\s*\{{\s*(?:{_PAIR}(?:\s*,\s*{_PAIR})*\s*,?\s*)?\}}\s*$"


def _value_of(text: Column, key: str) -> Column:
    pattern = rf'"{key}"\s*:\s*"([^"]*)"'
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def parse_contracts(contracts: DataFrame) -> DataFrame:
    """One row per contract with its validity interval and its four values as written.

    ``valid_to`` is the next version's ``valid_from`` (null for the latest); ``parse_ok`` is
    false when the text is not a pair list, and then the values are null.
    """
    text = F.col("config_text")
    ok = F.coalesce(text.rlike(CONFIG_PATTERN), F.lit(False))
    w = Window.partitionBy("feed_name").orderBy("valid_from", "version", "contract_id")
    return contracts.select(
        "contract_id", "feed_name", "version", "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        *[F.when(ok, _value_of(text, k)).alias(k) for k in CONTRACT_KEYS],
        ok.alias("parse_ok"),
    )


def contract_as_of(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each file with the contract version of its feed in force at delivery.

    The version in force has the latest ``valid_from`` at or before ``delivered_at``. The
    contract table is small and fixed (a few versions per feed), so it is broadcast (behind a
    row-count check) and the interval join runs map-side; files never shuffle by feed, whose
    sizes are very uneven.
    """
    c = parsed.alias("c")
    f = files.alias("f")
    cond = ((F.col("f.feed_name") == F.col("c.feed_name"))
            & (F.col("c.valid_from") <= F.col("f.delivered_at"))
            & (F.col("c.valid_to").isNull() | (F.col("f.delivered_at") < F.col("c.valid_to"))))
    joined = f.join(sized_broadcast(c), cond, "left")
    return joined.select("f.*", F.col("c.contract_id").alias("contract_id"),
                         F.col("c.version").alias("version"),
                         *[F.col(f"c.{k}").alias(k) for k in CONTRACT_KEYS])
