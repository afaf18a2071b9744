"""Exact and approximate medians that stay distributed under hot keys.

``exact_median`` never gathers a group's rows in one task:

1. Rows collapse to (group, value, count) with a partial (map-side) aggregate,
   so a hot group ships one row per distinct value, not one per row.
2. Distinct values fall into order-preserving logarithmic buckets (1024 per
   doubling of magnitude).  Each group's non-empty buckets and their counts
   form one sorted list (at most a few tens of thousands of entries, however
   many rows the group has), and one pass over it finds the buckets holding
   the middle ranks.
3. Only the values of those (at most two) middle buckets are gathered and
   sorted.  A bucket spans under 0.07% of relative width, so its distinct
   values are few even when one group holds a third of the data.

The result is exact: the middle value, or the mean of the two middle values
for an even count.  ``approx_median`` is the bounded-memory opt-in built on
``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets per doubling of magnitude; 1024 gives about 0.068% relative width.
BUCKETS_PER_OCTAVE = 1024
# Offset that keeps every positive bucket above zero's and every negative one
# below it (the smallest double is about 2^-1074, far above -10^8 / 1024).
_BUCKET_OFFSET = 100_000_000

# Rank accuracy of percentile_approx: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def log_bucket(v: Column) -> Column:
    """Order-preserving bucket number of a numeric value."""
    level = F.floor(F.log2(F.abs(v).cast("double")) * BUCKETS_PER_OCTAVE).cast("long")
    return (
        F.when(v > 0, level + _BUCKET_OFFSET)
        .when(v < 0, -(level + _BUCKET_OFFSET))
        .otherwise(F.lit(0).cast("long"))
    )


def _first_reaching(items: Column, start: Column, count_field: str, value_field: str, ranks: dict, value_type) -> Column:
    """Walk a sorted array of structs, summing ``count_field`` from ``start``;
    for each named rank, the ``value_field`` of the first item whose running
    total reaches it, and the total before that item."""
    no_value = F.lit(None).cast(value_type)
    no_count = F.lit(None).cast("long")
    init = F.struct(
        start.cast("long").alias("cum"),
        *[x for name in ranks for x in (no_value.alias(f"{name}_at"), no_count.alias(f"{name}_before"))],
    )

    def step(acc, x):
        total = acc["cum"] + x[count_field]
        parts = [total.alias("cum")]
        for name, rank in ranks.items():
            reached = total >= rank
            parts.append(F.coalesce(acc[f"{name}_at"], F.when(reached, x[value_field])).alias(f"{name}_at"))
            parts.append(F.coalesce(acc[f"{name}_before"], F.when(reached, acc["cum"])).alias(f"{name}_before"))
        return F.struct(*parts)

    return F.aggregate(items, init, step)


def exact_median(
    df: DataFrame,
    value: str,
    keys=(),
    out: str = "median",
    weight: str | None = None,
    distinct_values: bool = False,
) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (non-null keys only).

    ``weight`` names an optional column of row counts, for input that is
    already tallied as (keys, value, count); ``distinct_values`` says that
    such input has one row per (keys, value), which skips the re-tally.
    Returns ``keys + [out, present_count]`` for groups with at least one
    non-null value; ``out`` is an exact decimal (one more decimal place than
    the input, so the mean of two middle values loses nothing).
    """
    keys = list(keys)
    v = F.col(value)
    present = df.where(v.isNotNull())
    if weight and distinct_values:
        counts = present.select(*keys, value, F.col(weight).cast("long").alias("_c"))
    else:
        tally = F.sum(weight) if weight else F.count(F.lit(1))
        counts = present.groupBy(*keys, value).agg(tally.cast("long").alias("_c"))
    counts = counts.withColumn("_b", log_bucket(v))

    per_bucket = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    summary = per_bucket.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_b", "_bc"))).alias("_bs"), F.sum("_bc").alias("_n")
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    walk = _first_reaching(F.col("_bs"), F.lit(0), "_bc", "_b", {"lo": lo, "hi": hi}, "long")
    middle = summary.select(*keys, "_n", lo.alias("_lo"), hi.alias("_hi"), walk.alias("_w"))
    middle = middle.select(
        *keys,
        "_n",
        "_lo",
        "_hi",
        F.col("_w.lo_before").alias("_before"),
        F.explode(F.array_distinct(F.array("_w.lo_at", "_w.hi_at"))).alias("_b"),
    )

    candidates = counts.join(middle, keys + ["_b"])
    picked = candidates.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_c").alias("c")))).alias("_vs"),
        F.first("_before").alias("_before"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
        F.first("_n").alias("present_count"),
    )
    dtype = df.schema[value].dataType
    ranks = {"lo": F.col("_lo"), "hi": F.col("_hi")}
    found = _first_reaching(F.col("_vs"), F.col("_before"), "c", "v", ranks, dtype)
    picked = picked.select(*keys, found["lo_at"].alias("_lo_v"), found["hi_at"].alias("_hi_v"), "present_count")

    scale = getattr(dtype, "scale", None)
    mid = (F.col("_lo_v") + F.col("_hi_v")) / 2
    if scale is not None:
        mid = mid.cast(f"decimal({min(dtype.precision + 2, 38)},{scale + 1})")
    else:
        mid = mid.cast("double")
    return picked.select(*keys, mid.alias(out), F.col("present_count").cast("long"))


def approx_median(df: DataFrame, value: str, keys=(), out: str = "median", accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Median from a mergeable quantile sketch: one of the group's values whose
    rank is within n / accuracy of the middle.  Memory per group is bounded by
    the sketch, whatever the group size.
    """
    keys = list(keys)
    v = F.col(value)
    return (
        df.where(v.isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(v, 0.5, accuracy).alias(out), F.count(v).alias("present_count"))
    )
