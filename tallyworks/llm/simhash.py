"""Near-duplicate groups by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most two bits have a common neighbour that is
at most one bit away from either.  So every distinct fingerprint emits itself and
its 64 one-bit variants, rows meet on equal variants, and fingerprints that meet
are verified by their bit distance.  No bucket can grow with the data: at most 65
distinct fingerprints lie within one bit of a variant.  Copies of a text share a
fingerprint and enter the search once.

Links between fingerprints are then closed to groups by joins and aggregates; nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyworks.llm.text import join_rows, row_key, text_slices
from tallyworks.operators.graph import connected
from tallyworks.plans.workspace import cut_lineage

_SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """64-bit SimHash of each whole text, as a long.

    A-Z are lower-cased and the text is cut into runs of anything but ASCII white
    space.  Each window of ``shingle_words`` words, joined by spaces, votes with
    the bits of its XXH64 (seed 42); a bit is set when over half the windows set
    it.  A shorter text is one window, a text without words (or null) gives 0.
    """

    @pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for texts in text_slices(batch):
                for text in texts:
                    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII rules for both
                    windows = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
                    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, windows), repeat(_SEED)), dtype=np.uint64)
                    votes = np.zeros(64, dtype=np.int64)
                    for start in range(0, len(hashes), 65_536):
                        part = hashes[start : start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
                        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
                    out.append(np.packbits(2 * votes > len(hashes)).view(">i8")[0])
            yield pd.Series(out, dtype="int64")

    return fingerprint(text)


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)``, a < b, that join all ``fingerprint`` values at most two bits apart.

    Among fingerprints that meet on a variant, each is linked to the next larger
    one, which connects the same values as linking every pair.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(np.int64(np.uint64(1) << np.uint64(bit)).item()) for bit in range(64)])
    variants = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("_flip"))
    met = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("_flip")).alias("_variant"))
    before = F.lag("fingerprint").over(Window.partitionBy("_variant").orderBy("fingerprint"))
    return (
        met.select(before.alias("a"), F.col("fingerprint").alias("b"))
        .where(F.col("a").isNotNull() & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, *kept: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Texts whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest document id in reach, the row's own included.
    Texts without words all have fingerprint 0 and so form a group.  Null ids are
    passed over when the smallest is sought; repeated rows come back repeated; no rows give no rows.
    Columns of ``docs`` named in ``kept`` come along.
    """
    return _rooted_groups(docs, shingle_words, *kept).drop("_root")


def _rooted_groups(docs: DataFrame, shingle_words: int, *kept: str) -> DataFrame:
    """``near_duplicate_groups`` with ``_root``, a fingerprint that names the group whether or not it has ids."""
    prints = cut_lineage(docs.select("doc_id", *kept, simhash("text", shingle_words).alias("fingerprint")))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_least"))
    roots = connected(near_links(classes))
    grouped = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_least", F.coalesce("root", "fingerprint").alias("_root")
    )
    smallest = grouped.groupBy("_root").agg(F.min("_least").alias("component_id"))
    of_print = grouped.join(smallest, "_root").select("fingerprint", "component_id", "_root")
    return prints.join(of_print, "fingerprint").select("doc_id", *kept, "fingerprint", "component_id", "_root")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, columns unchanged.

    It is the row with the smallest id; rows without an id come last.  Of rows that
    share the id, one whose text hashes lowest stays, and any one of its exact copies.
    """
    keyed = docs.select("doc_id", row_key(F.col("text")).alias("text_key"), "text")
    rows = _rooted_groups(keyed, shingle_words, "text_key").groupBy("_root", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("_copies"))
    smallest = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = cut_lineage(rows.groupBy("_root").agg(F.min_by(F.struct("doc_id", "text_key", "_copies"), smallest).alias("_first")).select("_first.*"))
    single, repeated = (first.where(which).select("doc_id", "text_key") for which in ("_copies = 1", "_copies > 1"))
    kept = join_rows(docs, single, "left_semi")
    if repeated.isEmpty():
        return kept
    copies = join_rows(docs, repeated, "left_semi")
    one = copies.groupBy(F.col("doc_id").alias("_id"), row_key(F.col("text")).alias("_key")).agg(F.first(F.struct(*docs.columns)).alias("_doc"))
    return kept.unionByName(one.select("_doc.*"))
