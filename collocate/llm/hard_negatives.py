"""Hard negatives: vectors of another label that lie almost as near as the true matches.

Vectors stand in columns, one a dimension, and each anchor reads them from its largest
component to its smallest.  After some dimensions, what the others can still add lies
between known bounds (the least and greatest value of each column), so every vector's
score has a lower and an upper bound.  Vectors whose bounds rule them out leave the scan;
for those that stay to the end the score is exact.  The method is BOND (de Vries et al.,
"Efficient k-NN search on vertically decomposed data", SIGMOD 2002).

Vectors are dealt into slabs and anchors into blocks, both of bounded size.  Every slab
meets every block in a task of its own, and only the best of each anchor leave it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.documents import saved
from collocate.operators.ranking import top_k

SCALE = 256
# Slabs are small while there are few, to give every core some, and grow to the largest size.
SMALL_SLAB, LARGE_SLAB, FEW_SLABS = 2048, 100_000, 100
BLOCK = 50_000
STEP = 8


class Slab:
    """Vectors by dimension, with the range of each."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.columns = np.ascontiguousarray(matrix(table["vector"]).T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``candidates`` (a bitmap) that ``possible`` never ruled out, with their scores.

        ``possible`` tells from each row's least and greatest score whether it may count.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        rest = np.zeros((2, len(order) + 1), np.int64)  # what all dimensions from each on can add
        rest[:, :-1] = ends[:, ::-1].cumsum(1)[:, ::-1]
        rows = np.flatnonzero(candidates)
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), STEP):
            for d in order[start : start + STEP]:
                scores += anchor[d] * self.columns[d][rows]
            low, high = rest[:, min(start + STEP, len(order))]
            stay = possible(scores + low, scores + high)
            if not stay.all():
                rows, scores = rows[stay], scores[stay]
            if not len(rows):
                break
        return rows, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The first ``k`` ids and scores: higher scores first, then smaller ids."""
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return list(zip(self.ids[rows[order]].tolist(), scores[order].tolist(), strict=True))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Integer lists of one length as rows of a matrix."""
    vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def kth(values: np.ndarray, k: int) -> int | None:
    """The ``k``-th greatest value; none if there are fewer."""
    return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else None


def nearest_of_label(slab: Slab, anchor: dict, vector: np.ndarray, k: int) -> list[tuple]:
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        floor = kth(low, k)
        return np.ones(len(low), bool) if floor is None else high >= floor

    same = (slab.labels == anchor["label"]) & (slab.ids != anchor["vec_id"])
    return [(anchor["vec_id"], *found) for found in slab.best(*slab.scan(vector, same, possible), k)]


def nearest_in_windows(slab: Slab, anchor: dict, vector: np.ndarray, k: int, least: int, most: int) -> list[tuple]:
    """Per positive, the first ``k`` rows of other labels with scores in its window."""
    windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in anchor["positives"]]

    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for first, last in windows:
            floor = kth(low[(low >= first) & (high <= last)], k)  # of those surely inside
            stay |= (low <= last) & (high >= (first if floor is None else floor))
        return stay

    rows, scores = slab.scan(vector, slab.labels != anchor["label"], possible)
    found = []
    for positive, (first, last) in zip(anchor["positives"], windows, strict=True):
        inside = (scores >= first) & (scores <= last)
        found += [(anchor["vec_id"], positive["id"], positive["score"], *n) for n in slab.best(rows[inside], scores[inside], k)]
    return found


def _every_slab(vectors: DataFrame, anchors: DataFrame, slabs: int, blocks: int, find: Callable[..., list[tuple]], names: list[str]) -> DataFrame:
    """What ``find(slab, anchor, vector)`` gives for every slab and every anchor, as integer columns."""
    schema = pa.schema([(name, pa.int64()) for name in names])

    def scan(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(anchors):
            slab = Slab(vectors)
            rows = anchors.drop_columns(["vector"]).to_pylist()
            for anchor, vector in zip(rows, matrix(anchors["vector"]), strict=True):
                found += find(slab, anchor, vector)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * len(names), schema=schema)

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        return table.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)).groupBy("slab", "block")

    pairs = dealt(vectors, "slab", slabs, "block", blocks).cogroup(dealt(anchors, "block", blocks, "slab", slabs))
    return pairs.applyInArrow(scan, ", ".join(f"{n} bigint" for n in names))


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(256 x)``.

    Rows with a null id, label or vector, or any null or non-finite component are left
    out.  Of several rows with one id, the one with the smallest label and vector counts.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = embeddings.select("vec_id", "label", x.alias("x")).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & finite)
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform("x", lambda v: F.floor(v * SCALE).cast("long")).alias("vector"))
    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """The nearest wrong matches of every anchor, just below each of its true matches.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` tells which rows
    are anchors.  A score is the inner product of integer vectors.  An anchor's positives
    are its nearest other rows of the same label.  For each, the first ``negatives`` rows
    of other labels follow whose score is ``least`` to ``most`` percent of the positive's.
    Equal scores are ordered by ``vec_id``.  Shorter vectors count as filled with zeros.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    vectors = saved(integer_vectors(embeddings), "integer-vectors")
    n, anchors, width, narrowest = vectors.agg(F.count("*"), F.count_if(anchor), F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if width != narrowest:
        filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
        vectors = vectors.withColumn("vector", filled)
    slabs = max(-(-n // LARGE_SLAB), min(-(-n // SMALL_SLAB), FEW_SLABS), 1)
    blocks = max(-(-anchors // BLOCK), 1)
    asked = vectors.filter(anchor)

    matches = _every_slab(vectors, asked, slabs, blocks, lambda s, a, v: nearest_of_label(s, a, v, positives), ["anchor_id", "id", "score"])
    nearest = top_k(matches, ["anchor_id"], [F.desc("score"), F.col("id")], positives)
    nearest = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = saved(asked.join(nearest, "vec_id"), "anchors")

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _every_slab(vectors, asked, slabs, blocks, lambda s, a, v: nearest_in_windows(s, a, v, negatives, least, most), names)
    ranked = top_k(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
