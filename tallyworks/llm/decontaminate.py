"""Benchmark decontamination as a prefix-filtered set join.

Every run of ``window_words`` consecutive words of a benchmark item is a window,
and a document that holds one is contaminated there.  A window is seen as the set
of its shingles (runs of a few words).  Containment of a whole window needs all
its shingles, so its prefix can be a single one: the rarest in the documents.
Documents are joined on those prefix shingles alone, common shingles are never
candidates, and a candidate must fit its window by position and length before its
words are compared exactly.

The windows are the stated query side and the documents are read where they lie:
windows are broadcast in blocks of a fixed number of rows, so a larger benchmark
makes more blocks, not a larger broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.text import ascii_lower, join_rows, row_key, split_words, with_computed
from tallyworks.plans.workspace import cut_lineage

#: Runs of ASCII characters that are neither digits nor lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return split_words(ascii_lower(text), _BETWEEN)


def _shingles(words: str, width: int) -> Column:
    """Hashes of the runs of ``width`` words; position i holds the run that starts at word i."""
    hashes = F.transform(
        F.col(words), lambda word, i: F.when(i <= F.size(words) - width, F.xxhash64(word, *[F.get(words, i + k) for k in range(1, width)]))
    )
    return F.filter(hashes, lambda h: h.isNotNull())


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``(words, items)``: each distinct window with the ids of the items that hold it."""
    items = with_computed(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"), _all=_words(F.col("text"))).where(F.size("_all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_all") - window_words + 1, F.lit(1)))
    return (
        items.select("item_id", "_all", F.explode(starts).alias("_start"))
        .select("item_id", F.slice("_all", F.col("_start"), F.lit(window_words)).alias("words"))
        .groupBy("words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )


def _spread(docs: DataFrame, width: int, *kept: str) -> DataFrame:
    """One row per shingle of a document: ``_at`` (from 0) and ``_shingle``, beside ``kept`` columns."""
    return docs.withColumn("_hashes", _shingles("_words", width)).select(*kept, F.posexplode_outer("_hashes").alias("_at", "_shingle"))


def _prefixes(docs: DataFrame, windows: DataFrame, width: int, block_rows: int) -> DataFrame:
    """``windows`` with the hash (``_shingle``) and place (``_offset``) of their rarest shingle in ``docs``."""
    parts = cut_lineage(
        windows.withColumn("_hashes", _shingles("words", width)).select("words", "items", F.posexplode_outer("_hashes").alias("_offset", "_shingle"))
    )
    wanted = parts.select("_shingle").distinct()
    counts = None
    for block in _blocks(wanted, "_shingle", block_rows):
        found = _spread(docs, width).join(F.broadcast(block), "_shingle").groupBy("_shingle").agg(F.count(F.lit(1)).alias("_seen"))
        counts = found if counts is None else counts.unionByName(found)
    if counts is None:
        return parts
    ranked = parts.join(counts, "_shingle", "left").withColumn("_seen", F.coalesce("_seen", F.lit(0)))
    first = F.min_by(F.struct("_shingle", "_offset"), F.struct("_seen", "_offset"))
    # A window with a shingle that no document holds is in no document.
    return (
        ranked.groupBy("words").agg(first.alias("_first"), F.min("_seen").alias("_least"), F.first("items").alias("items"))
        .where(F.col("_least") > 0).select("words", "items", "_first.*")
    )


def _blocks(rows: DataFrame, key: str, block_rows: int) -> list[DataFrame]:
    """``rows`` cut by a hash of ``key`` into parts of about ``block_rows`` rows; none for no rows."""
    n = -(-rows.count() // block_rows)
    return [rows.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(n)) == i) if n > 1 else rows for i in range(n)]


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, shingle_words: int = 4, block_rows: int = 200_000) -> DataFrame:
    """``doc_id, text_key, start, length, items``: every place where a document holds a window.

    ``start`` counts words from 0.  Windows with fewer words than a shingle are compared as one shingle of their own width.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window_words))
    split = with_computed(docs.select("doc_id", row_key(F.col("text")).alias("text_key"), "text"), _words=_words(F.col("text")))
    widths = [row[0] for row in windows.select(F.least(F.size("words"), F.lit(shingle_words)).alias("w")).distinct().orderBy("w").collect()]
    found = None
    for width in widths:
        same = windows.where(F.least(F.size("words"), F.lit(shingle_words)) == width)
        prefixes = cut_lineage(_prefixes(split, same, width, block_rows))
        for block in _blocks(prefixes, "_shingle", block_rows):
            start = F.col("_at") - F.col("_offset")
            places = (
                _spread(split, width, "doc_id", "text_key", "_words")
                .join(F.broadcast(block), "_shingle")
                .where((start >= 0) & (start + F.size("words") <= F.size("_words")))
                .where(F.slice("_words", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
                .select("doc_id", "text_key", start.alias("start"), F.size("words").alias("length"), "items")
            )
            found = places if found is None else found.unionByName(places)
    if found is None:
        return split.select("doc_id", "text_key", F.lit(0).alias("start"), F.lit(0).alias("length"), F.array(F.lit("")).alias("items")).limit(0)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how much of it the benchmark (item_id, text) covers.

    Returns ``doc_id, text_key, n_words, n_hit, items``: ``n_hit`` words lie inside an
    occurrence of a window of ``window_words`` words, overlaps counted once, and ``items`` lists, in text order, the ids of the
    items whose windows occur.  An item with fewer words is one window; an item without words has none.

    Words are runs of digits, letters a-z in either case and all non-ASCII characters.  A null
    text has no words.  Items with a null id count as hits but are not listed;
    repeated rows come back repeated; no rows give no rows.
    """
    spans = contaminated_spans(docs, benchmark, window_words)
    hits = spans.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("_items"),
    )
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach"))
    covered = F.aggregate(
        F.col("_spans"),
        zero,
        lambda done, span: F.struct(
            (done["covered"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["reach"]))).alias("covered"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        ),
    )["covered"]
    hits = hits.select("doc_id", "text_key", covered.cast("long").alias("_hit"), "_items")
    sizes = docs.select("doc_id", row_key(F.col("text")).alias("text_key"), F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    found = hits.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("_hit", F.lit(0)).alias("n_hit"), F.coalesce("_items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated(least_share: int = 20) -> Column:
    """Whether the hit words are at least one in ``least_share`` of a ``contamination`` row."""
    return (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, columns unchanged."""
    bad = contamination(docs, benchmark, window_words).where(is_contaminated()).select("doc_id", "text_key").distinct()
    return join_rows(docs, bad, "left_anti")
