"""Positions (1..n) in a total order without moving all rows to one task.

``global_position`` range-partitions the rows by the sort keys, sorts each
partition locally and checkpoints the result to the session's (shared,
reliable) checkpoint folder, so the partitions are fixed.  On the fixed
partitions ``monotonically_increasing_id`` encodes (partition, index within
partition), which follows the global order.  Each partition's row count is a
tiny aggregate (one row per partition) whose running sum gives the
partition's offset; it is broadcast back, bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHIFT = 2**33  # monotonically_increasing_id: partition id in the upper 31 bits


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (end with a unique key) for positions to
    be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    ranged = (
        fixed.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded, single-task running sum.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    with_off = ranged.join(F.broadcast(offsets), "_part")
    pos = F.col("_offset") + (F.col("_mid") - F.col("_part") * _SHIFT) + 1
    return with_off.withColumn(name, pos.cast("long")).drop("_mid", "_part", "_offset")
