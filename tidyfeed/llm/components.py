"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.storage import stored


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them and itself.

    With ``larger_only`` the node's larger neighbours are tied, else its smaller ones and itself.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = both if larger_only else both.where("v < u")
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    tied = near.where("v > u" if larger_only else "true").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger_only:
        tied = tied.unionByName(least.select("u", F.col("m").alias("v")))
    return tied.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(u, v): every linked node but the smallest of its component, with that smallest node.

    ``links`` has two bigint columns u and v. Alternately tying larger and smaller neighbours to
    the smallest one turns every component into a star in a few passes; a node with very many
    links costs one partial minimum per task. The links end in a table of their own.
    """
    links = stored(links.where("u != v").distinct(), "links")
    while True:
        links = stored(_stars(_stars(links, True), False), "links")
        centres = links.select(F.col("v").alias("u")).distinct().withColumn("n", F.lit(1))
        tied = links.groupBy("u").agg(F.count("*").alias("n"))
        if centres.unionByName(tied).groupBy("u").agg(F.sum("n").alias("n")).where("n > 1").isEmpty():
            return links  # every node is either a centre or tied to a single one
