"""Removal of lines that repeat across documents, with a levelled store of
line hashes.

The store is a list of sorted runs, each a Parquet folder of
``(key_a, key_b, n_docs, last_doc)`` rows: a 128-bit line hash, in how many
documents the run saw it, and the largest document id among them.  A batch of
documents is aggregated to such rows, merge-anti-joined with the runs and
written as a run of its own.  The anti-join leaves out lines the runs have
settled: those already known to repeat, with a holder at least as large, which
the batch cannot change.  Frequent lines therefore stop costing anything once a
run has them.  When a level holds ``fanout`` runs they are merged into one run
of the next level, so ``n`` batches leave a logarithmic number of runs.

All of it is DataFrame work: lines are hashed where the text is read, only hashes
and ids are shuffled for counting, and counts combine before the shuffle, so a
line that is in every document is no hot key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.text import ascii_lower, join_rows, row_key, with_computed
from tallyworks.plans.workspace import cut_lineage, remove_folder, run_dir

#: What a line's key loses at both ends: space, tab, line feed, vertical tab, form feed, return.
_EDGE = "\x20\x09\x0a\x0b\x0c\x0d"
_KEY = ("key_a", "key_b")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column, min_chars: int) -> Column:
    """Hash pair of the line's key; null where the key is too short to count."""
    key = ascii_lower(F.btrim(line, F.lit(_EDGE)))
    return F.when(F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b")))


@dataclass
class LineRuns:
    """The levelled store.  ``levels[i]`` lists the folders of the runs of level ``i``."""

    spark: SparkSession
    folder: str
    min_docs: int = 5
    fanout: int = 3
    levels: list[list[str]] = field(default_factory=list)
    _made: int = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self._made:05d}"
        self._made += 1
        rows.sortWithinPartitions(*_KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _runs(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths)

    def paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def add(self, keys: DataFrame) -> None:
        """Add a batch of ``(key_a, key_b, doc_id)`` rows, one per line key and document."""
        own = keys.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if known := self.paths():
            settled = self._runs(known).where(F.col("n_docs") >= self.min_docs).alias("settled")
            own = own.alias("own").join(
                settled,
                (F.col("own.key_a") == F.col("settled.key_a"))
                & (F.col("own.key_b") == F.col("settled.key_b"))
                & (F.col("own.last_doc").isNull() | (F.col("own.last_doc") <= F.col("settled.last_doc"))),
                "left_anti",
            )
        self._write(own, 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            self._compact(level)
            level += 1

    def merged(self, paths: list[str] | None = None) -> DataFrame:
        """One row per key over the given runs, or all of them."""
        return (
            self._runs(paths or self.paths())
            .groupBy(*_KEY)
            .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        )

    def _compact(self, level: int) -> None:
        old = self.levels[level]
        self._write(self.merged(old), level + 1)
        self.levels[level] = []
        for path in old:  # written by this object, and replaced by the run just written
            remove_folder(self.spark, path)


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line of ``docs`` whose key is long enough: ``doc_id, text_key``, its
    number ``at`` from 0, the key's hash, and whether it is the text's ``first`` line with that key."""
    hashes = F.transform(_lines(F.col("text")), lambda line, i: F.struct(_line_hash(line, min_chars).alias("key"), i.alias("at")))
    ordered = F.sort_array(F.filter(hashes, lambda line: line["key"].isNotNull()))
    rows = with_computed(docs.select("doc_id", row_key(F.col("text")).alias("text_key"), "text"), _sorted=ordered).drop("text")
    before = F.concat(F.array(F.lit(None)), F.slice(F.transform("_sorted", lambda line: line["key"]), F.lit(1), F.greatest(F.size("_sorted") - 1, F.lit(0))))
    marked = F.zip_with("_sorted", before, lambda line, last: F.struct(line["key"].alias("key"), line["at"].alias("at"), (~line["key"].eqNullSafe(last)).alias("first")))
    return (
        rows.select("doc_id", "text_key", F.explode_outer(marked).alias("_line"))
        .select("doc_id", "text_key", "_line.*").where(F.col("key").isNotNull())
        .select("doc_id", "text_key", "at", "first", "key.*")
    )


def repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """``doc_id, text_key, at`` of each line to drop: its key is in ``min_docs``
    documents or more, and one of them has a larger id.

    The line keys of all documents are written once, each task's sorted by batch.
    The batches enter the store one after the other, each reading its own pages,
    and the keys are read again to find the lines of the repeated ones.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "line-runs")
    keys = line_keys(docs, min_chars).withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches)))
    keys.sortWithinPartitions("batch").write.parquet(f"{folder}/keys")
    staged = spark.read.parquet(f"{folder}/keys")
    runs = LineRuns(spark, folder, min_docs)
    for batch in range(batches):
        runs.add(staged.where((F.col("batch") == batch) & F.col("first")).select(*_KEY, "doc_id"))
    # Written down, so that the join below reads plain exchanges and can split a line that is everywhere.
    repeated = cut_lineage(runs.merged().where(F.col("n_docs") >= min_docs).select(*_KEY, "last_doc"))
    return staged.join(repeated, list(_KEY)).where(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).select("doc_id", "text_key", "at")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without outer white space and with A-Z
    lower-cased.  A key of ``min_chars`` characters or more that
    ``min_docs`` documents hold loses all its lines but those of the largest
    document id; the other lines stay in order.  ``docs`` needs ``doc_id`` and
    ``text``; its other columns pass through.

    A null or empty text has one empty line and comes back empty.  Each row
    counts as a document, so rows that repeat an id each keep or lose their
    lines by that id; a null id ranks below all others.  No rows give no rows.
    """
    drops = (
        repeated_lines(docs, min_docs, min_chars, batches)
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set("at")).alias("_gone"))
    )
    # What else a row holds travels as one column, so that no name in it can clash.
    whole = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc"))
    rows = with_computed(join_rows(whole, drops, "left"), _lines=_lines(F.col("text")))
    rows = rows.withColumn("_gone", F.coalesce("_gone", F.array().cast("array<int>"))).withColumn("n_lines", F.size("_lines").cast("long"))
    # The kept lines are the stretches between neighbours of [-1, *gone, n_lines].
    before = F.concat(F.array(F.lit(-1)), F.col("_gone"))
    after = F.concat(F.col("_gone"), F.array(F.col("n_lines").cast("int")))
    kept = F.flatten(F.zip_with(before, after, lambda a, b: F.slice(F.col("_lines"), a + 2, b - a - 1)))
    counts = ["n_lines", "n_dropped"]
    return (
        rows.withColumn("n_dropped", F.size("_gone").cast("long"))
        .withColumn("text", F.when(F.col("n_dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")))
        .select(*["text" if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns if c not in counts], *counts)
    )
