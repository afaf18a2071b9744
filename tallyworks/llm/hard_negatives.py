"""Hard negatives for contrastive training, searched with an inverted multi-index.

An anchor's positives are the rows of its own label that score highest against it; the
hard negatives of a positive are the best rows of other labels whose score lies in
a window below the positive's.  Both are exact.

Each half of a vector is quantised by a codebook of its own, and a pair of codes is a
cell.  A half cannot score more against an anchor than its code's centre plus
the code's radius, so the two halves bound a whole cell.  A heap walks the cells in
falling order of that bound and stops once no further cell can change the result.

Spark deals the rows to groups of even size, whatever their values, and anchors to
blocks.  Each group meets each block in one task, which returns a few candidates for each
anchor; an aggregate picks the best of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.workspace import run_dir

Window = tuple[float, float]
Codebooks = tuple[np.ndarray, np.ndarray]


def fit_codebook(points: np.ndarray, codes: int, passes: int = 8) -> np.ndarray:
    """Centres of ``points`` by Lloyd's method; it starts from the first distinct points."""
    _, first = np.unique(points, axis=0, return_index=True)
    centres = points[np.sort(first)[:codes]].astype(np.float64)
    for _ in range(passes):
        nearest = _nearest(points, centres)
        for code in range(len(centres)):
            if (mine := nearest == code).any():
                centres[code] = points[mine].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


@dataclass
class _Half:
    """One half of all vectors of a group: the codes in use and how far their members reach."""

    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, codes: np.ndarray, centres: np.ndarray) -> _Half:
        radii = np.full(len(centres), -1.0)
        np.maximum.at(radii, codes, np.sqrt(((points - centres[codes]) ** 2).sum(axis=1)))
        return cls(centres, radii)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes by falling bound on the score of their members, and the bounds."""
        bounds = np.where(self.radii >= 0, self.centres @ query + np.sqrt(query @ query) * self.radii, -np.inf)
        order = np.argsort(-bounds)
        order = order[np.isfinite(bounds[order])]
        return order, bounds[order]


class MultiIndex:
    """Cells of vectors by the codes of their halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: Codebooks) -> None:
        self._cut = codebooks[0].shape[1]
        parts = (vectors[:, : self._cut], vectors[:, self._cut :])
        codes = [_nearest(part, centres) for part, centres in zip(parts, codebooks, strict=True)]
        self._halves = [_Half.of(*half) for half in zip(parts, codes, codebooks, strict=True)]
        self._width = len(codebooks[1])
        cells = codes[0] * self._width + codes[1]
        order = np.lexsort((ids, cells))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self._ends = np.searchsorted(cells[order], np.arange(len(codebooks[0]) * self._width + 1))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that hold rows, by falling bound on their rows' scores."""
        (left, left_bounds), (right, right_bounds) = (half.bounds(part) for half, part in zip(self._halves, (query[: self._cut], query[self._cut :]), strict=True))
        slack = 1e-9 * (1 + query @ query)  # rounding must not lower a bound
        heap = [(-left_bounds[0] - right_bounds[0], 0, 0)] if len(left) else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left_bounds[i + 1] - right_bounds[0], i + 1, 0))
            if j + 1 < len(right):
                heapq.heappush(heap, (-left_bounds[i] - right_bounds[j + 1], i, j + 1))
            cell = left[i] * self._width + right[j]
            if self._ends[cell] < self._ends[cell + 1]:
                yield -bound + slack, slice(self._ends[cell], self._ends[cell + 1])

    def search(self, query: np.ndarray, label: int, same: bool, own_id: int, windows: list[Window], most: int) -> list[list[tuple[float, int]]]:
        """For each window of scores its first ``most`` rows as (-score, id), of the label or of the others."""
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        least = [low if low <= high else np.inf for low, high in windows]  # what a row must score to count
        for bound, cell in self.cells(query):
            if bound < min(least):
                break
            wanted = ((self.labels[cell] == label) == same) & (self.ids[cell] != own_id)
            scores = self.vectors[cell][wanted] @ query
            order = np.argsort(-scores, kind="stable")  # ids rise within a cell
            falling, ids = -scores[order], self.ids[cell][wanted][order]
            for at, (low, high) in enumerate(windows):
                start = np.searchsorted(falling, -high)
                end = min(np.searchsorted(falling, -least[at], side="right"), start + most)
                if start < end:
                    found[at] = sorted([*found[at], *zip(falling[start:end].tolist(), ids[start:end].tolist(), strict=True)])[:most]
                    if len(found[at]) == most:
                        least[at] = max(low, -found[at][-1][0])
        return found


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


_FOUND = "anchor_id long, positive_id long, positive_score long, found array<struct<falling:long,id:long>>"


def _search(rows: DataFrame, anchors: DataFrame, codebooks: Codebooks, same: bool, most: int, share: tuple[int, int], groups: int, blocks: int) -> DataFrame:
    """The best ``most`` rows for every anchor (``same``: of its label), or for each of its ``positives`` the best in their window."""

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            index = MultiIndex(left["vec_id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"], left.num_rows), codebooks)
            queries = _matrix(right["query"], right.num_rows)
            for query, anchor, label, positives in zip(queries, *(right[c].to_pylist() for c in ("anchor_id", "anchor_label", "positives")), strict=True):
                given = [(p["id"], -p["falling"]) for p in positives] if positives else [(None, None)]
                windows = [(-np.inf, np.inf) if same else (-(-share[0] * score // 100), share[1] * score // 100) for _, score in given]
                results = index.search(query, label, same, anchor, windows, most)
                out += [(anchor, *one, [{"falling": int(f), "id": i} for f, i in best]) for one, best in zip(given, results, strict=True) if best]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("falling", pa.int64()), ("id", pa.int64())]))]
        names = ["anchor_id", "positive_id", "positive_score", "found"]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True) if out else [[]] * 4, kinds, strict=True)], names)

    def of_blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one_of(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    dealt = rows.select("*", one_of("vec_id", groups).alias("_group"), of_blocks(blocks).alias("_block"))
    asked = anchors.select("*", of_blocks(groups).alias("_of_group"), one_of("anchor_id", blocks).alias("_in_block"))
    parts = dealt.groupBy("_group", "_block").cogroup(asked.groupBy("_of_group", "_in_block")).applyInArrow(meet, _FOUND)
    best = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, most)
    return parts.groupBy("anchor_id", "positive_id", "positive_score").agg(best.alias("found"))


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256,
    codes: int = 8, sample_rows: int = 20_000, group_rows: int = 200_000, block_anchors: int = 50_000,
) -> DataFrame:
    """Hard negatives of every row of ``rows`` (vec_id, label, vector) that ``is_anchor`` selects, by positive.

    Components count as ``floor(scale * x)`` and a score is the inner product of these whole numbers.
    An anchor's positives are the ``positives`` best other rows of its label.  For each, the ``negatives`` best
    rows of other labels come back whose score is ``share`` percent of the positive's: ``anchor_id, positive_id,
    rank`` (from 1), ``negative_id, positive_score, negative_score``.  Equal scores go by smaller id.

    Rows without an id, label or vector, or with a null, NaN or infinite component, take no part.
    Of rows that repeat an id the one with the smallest label, then vector, counts; shorter vectors
    are filled up with zeros.  Scores are exact below 2^53.  No rows give no rows.

    The codebooks are fitted on ``sample_rows`` rows; every row is in the index, and they bear on speed alone.
    A task holds ``group_rows`` rows and ``block_anchors`` anchors.
    """
    spark = rows.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    usable = (
        rows.withColumn("_anchor", is_anchor).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), "_anchor")).alias("_row")).select("vec_id", "_row.*")
    )
    path = f"{run_dir(spark, 'hard-negatives')}/rows"
    usable.write.parquet(path)
    kept = spark.read.parquet(path)
    n_rows, n_anchors, width = kept.agg(F.count(F.lit(1)), F.count_if("_anchor"), F.max(F.size("vector"))).first()
    width = max(width or 0, 2)
    kept = kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))

    sample = kept.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    points = _matrix(sample["vector"], sample.num_rows) if sample.num_rows else np.zeros((1, width))
    codebooks = tuple(fit_codebook(half, codes) for half in (points[:, : width // 2], points[:, width // 2 :]))

    groups = max(spark.sparkContext.defaultParallelism, -(-n_rows // group_rows))
    blocks = max(1, -(-n_anchors // block_anchors))
    none = F.lit(None).cast("array<struct<falling:long,id:long>>")
    anchors = kept.where("_anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("query"))
    kept = kept.select("vec_id", "label", "vector")
    best = _search(kept, anchors.withColumn("positives", none), codebooks, True, positives, share, groups, blocks)
    with_positives = anchors.join(best.select("anchor_id", F.col("found").alias("positives")), "anchor_id")
    mined = _search(kept, with_positives, codebooks, False, negatives, share, groups, blocks)
    return mined.select("anchor_id", "positive_id", "positive_score", F.posexplode("found").alias("_at", "_row")).select(
        "anchor_id", "positive_id", (F.col("_at") + 1).alias("rank"), F.col("_row.id").alias("negative_id"),
        "positive_score", (-F.col("_row.falling")).alias("negative_score"),
    )
