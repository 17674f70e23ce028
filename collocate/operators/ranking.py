"""Top-k per slice with a deterministic order.

Scores are compared rounded to 6 decimals, so pairs whose scores differ only
by floating-point noise tie, and ties are broken by ``w1`` then ``w2`` in
code-point order (Spark compares strings as UTF-8 bytes, which orders code
points).  ``row_number`` under a ``rank <= k`` filter lets Spark insert a
per-task group limit before the shuffle, so each task sends at most ``k``
rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``; add ``rank``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def llr_order() -> list[Column]:
    return [F.round("llr", SCORE_DECIMALS).desc(), F.col("w1").asc(), F.col("w2").asc()]


def top_pairs_by_llr(scored: DataFrame, group: Sequence[str], k: int = 100) -> DataFrame:
    """The ``k`` best-scoring pairs of each slice, ranked 1…k."""
    return top_k(scored, group, llr_order(), k)
