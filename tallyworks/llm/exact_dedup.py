"""Exact duplicates by sorting content.

Texts are range-partitioned by their bytes: Spark samples splitters, each range is
sorted on disk where it does not fit in memory, and equal texts come to stand next
to each other.  A task then walks its range once and compares each text in full
with the one before.

Splitters hold the first bytes of a text, a hash of it and the row's id, never a whole
text, so what the sampling sends to the driver stays small.  As the id takes part, a group of
copies of any size spreads over as many ranges as it fills; what a range knows of
its first and last texts is then put together from at most a few rows a range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tallyworks.llm.text import SPACES
from tallyworks.plans.workspace import cut_lineage

_LEAD_BYTES = 32
_BATCH_ROWS = 10_000


@dataclass
class _Run:
    """Neighbouring rows with one text."""

    body: bytes
    ids: list[Any] = field(default_factory=list)


def _runs(rows: Iterator[tuple[Any, int, bytes]]) -> Iterator[tuple[_Run, bool]]:
    """Runs of equal texts, in order, and whether the ranges next door can hold the same text."""
    first = current = None
    held: list[_Run] = []  # usually one; more only where different texts share a hash
    for doc_id, key, body in rows:
        if key != current:
            for run in held:
                yield run, current == first
            first, current, held = (key if first is None else first), key, []
        if not held or held[-1].body != body:
            held.append(_Run(body))
        held[-1].ids.append(doc_id)
    for run in held:
        yield run, True


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after each run of ASCII white space is
    replaced by one space.  Of equal texts the row with the smallest ``doc_id`` is
    kept, and ``keep_id`` names it in every row of the group; ``group_size`` counts the rows.

    A null text counts as empty.  Null ids rank last, so a group without any id has a null ``keep_id``.
    Of rows that repeat text and id exactly one is kept.  No rows give no rows.
    """
    body = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ").cast("binary")
    rows = docs.select("doc_id", body.alias("body")).withColumn("key", F.xxhash64("body"))
    spread = [F.substring("body", 1, _LEAD_BYTES), F.col("key")]
    ids = F.col("doc_id").asc_nulls_last()
    ordered = rows.repartitionByRange(*spread, ids).sortWithinPartitions(*spread, "body", ids)

    id_type = docs.schema["doc_id"].dataType
    schema = StructType([
        StructField("doc_id", id_type), StructField("text_sha256", StringType()), StructField("local_keep", id_type), StructField("local_size", LongType()),
        StructField("leads", BooleanType()), StructField("part", IntegerType()), StructField("edge", BooleanType()), StructField("edge_body", BinaryType()),
    ])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        found: list[tuple] = []
        arrow_ids = None

        def rows_of() -> Iterator[tuple[Any, int, bytes]]:
            nonlocal arrow_ids
            for batch in batches:
                arrow_ids = batch.column("doc_id").type
                yield from zip(*(batch.column(name).to_pylist() for name in ("doc_id", "key", "body")), strict=True)

        def batch_of() -> pa.RecordBatch:
            types = [arrow_ids, pa.string(), arrow_ids, pa.int64(), pa.bool_(), pa.int32(), pa.bool_(), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for run, edge in _runs(rows_of()):
            digest = hashlib.sha256(run.body).hexdigest()
            for at, doc_id in enumerate(run.ids):
                found.append((doc_id, digest, run.ids[0], len(run.ids), at == 0, part, edge, run.body if edge and at == 0 else None))
                if len(found) >= _BATCH_ROWS:
                    yield batch_of()
                    found.clear()
        if found:
            yield batch_of()

    # Written down: the rows are read twice, and sorting all texts again would cost more than reading them.
    compared = cut_lineage(ordered.mapInArrow(compare, schema))
    # Texts at the ends of ranges, compared in full once more by grouping on them: a few rows a range.
    whole = (
        compared.where("edge and leads")
        .groupBy("edge_body", "text_sha256")
        .agg(F.min_by("local_keep", "part").alias("_keep"), F.sum("local_size").alias("_size"), F.min("part").alias("_part"))
        .select(F.col("text_sha256").alias("_sha"), "_keep", "_size", "_part")
    )
    joined = compared.join(F.broadcast(whole), F.col("edge") & (F.col("text_sha256") == F.col("_sha")), "left")
    return joined.select(
        "doc_id",
        F.when(F.col("_size").isNull(), F.col("local_keep")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", "local_size").alias("group_size"),
        (F.col("leads") & F.coalesce(F.col("part") == F.col("_part"), F.lit(True))).alias("kept"),
        "text_sha256",
    )
