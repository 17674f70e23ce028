"""Sums per slice (corpus and decade, run and decade, …).

``group`` names the columns that identify one slice of a corpus, such as
``["corpus", "decade"]``.  Every sum is a built-in aggregate, so Spark adds
the partial (map-side) step and shuffles one row per key and task rather
than one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_counts(unigrams: DataFrame, group: Sequence[str]) -> DataFrame:
    """``*group, word, count``: summed count of each word in each slice."""
    return unigrams.groupBy(*group, "word").agg(F.sum("count").alias("count"))


def slice_totals(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """``*group, n``: token total of each slice, from per-word counts."""
    return counts.groupBy(*group).agg(F.sum("count").alias("n"))


def pair_counts(bigrams: DataFrame, group: Sequence[str]) -> DataFrame:
    """``*group, w1, w2, c12``: summed count of each ordered pair."""
    return bigrams.groupBy(*group, "w1", "w2").agg(F.sum("count").alias("c12"))


def counts_with_totals(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Word rows and one total row per slice in one table.

    ``*group, word, count, is_total``; the total row has ``word`` NULL and
    ``is_total`` true.  The totals are summed from the word rows, so the
    records are read and shuffled once.
    """
    words = counts.select(*group, "word", "count", F.lit(False).alias("is_total"))
    totals = slice_totals(counts, group).select(
        *group, F.lit(None).cast("string").alias("word"), F.col("n").alias("count"),
        F.lit(True).alias("is_total"),
    )
    return words.unionByName(totals)


def split_total_rows(rows: DataFrame, group: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Separate a table of word and total rows into word counts and totals.

    Returns ``(*group, word, count)`` and ``(*group, n)``.
    """
    words = rows.filter(~F.col("is_total")).select(*group, "word", "count")
    totals = rows.filter(F.col("is_total")).select(*group, F.col("count").alias("n"))
    return words, totals
