"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.workspace import cut_lineage, shared_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Large: from both ends of each link, only larger neighbours move to the smallest one. Small: only from the larger end."""
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    if large:
        ends = ends.unionByName(ends.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = ends.groupBy("node").agg(F.min("near").alias("_low")).select("node", F.least("_low", "node").alias("low"))
    moved = ends.join(least, "node")
    if large:
        moved = moved.where(F.col("near") > F.col("node")).select(F.col("low").alias("a"), F.col("near").alias("b"))
    else:
        moved = moved.select(F.col("low").alias("a"), F.explode(F.array("near", "node")).alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (a, b); ``root`` is the smallest node it reaches.

    Each pass links larger neighbours to the smallest one, then smaller ones likewise, until
    the links no longer change; a chain halves with every pass, so long ones need few.  All of it is joins and aggregates.  A pass writes
    its links to the shared checkpoint folder, which the session must name, so a lost executor repeats at most that pass.
    """
    shared_dir(links.sparkSession)  # fails with a message where there is none
    links, before = cut_lineage(links.select("a", "b").where(F.col("a") != F.col("b"))), None
    while True:
        links = cut_lineage(_star(_star(links, large=True), large=False))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        before = state
