"""Contiguous shards of near equal size, cut from a global prefix sum of bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.plans.workspace import cut_lineage


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` contiguous runs of document ids.

    Returns ``doc_id, size, text_crc32, shard, slot``.  ``size`` is the text's
    UTF-8 bytes plus one for the separator.  A document goes to the shard in
    which the middle of its bytes falls, so a shard misses its equal share by
    less than the documents at its two ends; a document larger than a share can leave a shard empty.  ``slot`` counts from 0 inside
    the shard, in order of the ids.

    Only ids, sizes and checksums are sorted.  The totals of the sorted
    partitions, one row each, give every partition its offset; no running sum
    crosses a partition.  A null text has size 1 and checksum 0; null ids come
    first; repeated rows take slots of their own; no rows give no rows.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("_tie"),
    )
    order = ["doc_id", "size", "text_crc32", "_tie"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partitions are written down with the rows, so a recomputed task cannot shift them.
    ranged = cut_lineage(sized.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))

    totals = ranged.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        ranged.withColumn("_end", F.sum("size").over(inside))
        .withColumn("_row", F.count(F.lit(1)).over(inside))
        .join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumn("_middle", 2 * (F.col("_bytes_before") + F.col("_end")) - F.col("size"))
        .withColumn("shard", F.expr(f"least({shards - 1}, _middle * {shards} div (2 * _total))").cast("int"))
        .withColumn("_row", F.col("_rows_before") + F.col("_row"))
        .select("doc_id", "size", "text_crc32", "shard", "_row")
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )
