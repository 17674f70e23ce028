"""Attach word counts and slice totals to pairs, check the tables, score them.

A pair's statistics come from three equi-joins: the first word's count on
``(*group, w1)``, the second word's on ``(*group, w2)`` and the slice total
on ``group``.  A hot word (a comma heading a tenth of all pairs) would put
all its pairs into one partition of a shuffled join, so the pairs of words
that carry a large share of all tokens join a broadcast of those few word
rows instead and never move; only the remaining pairs are shuffled, and
adaptive execution splits any partition that is still skewed.  The totals
side has one row per slice and becomes a broadcast at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.score import cells, cells_non_negative, with_llr

# Why a pair cannot be scored, in the order the checks apply.
NO_W1 = "no_w1"
NEG_W1 = "neg_w1"
NO_W2 = "no_w2"
NO_TOTAL = "no_total"
NEGATIVE_CELL = "negative_cell"
SCORED = "scored"


def _word_side(counts: DataFrame, group: Sequence[str], word: str, count: str, value: str = "count") -> DataFrame:
    return counts.select(*group, F.col("word").alias(word), F.col(value).alias(count))


# A word is hot when its count is at least 1/HOT_SHARE of the positive
# counts of all slices together.  Those counts add up to that total, so at
# most HOT_SHARE (slice, word) rows qualify: the broadcast side is bounded
# however many corpora, decades and words there are.  A word heading a third
# of all pairs carries far more than this share of the tokens.
HOT_SHARE = 1000


def hot_words(counts: DataFrame, k: int = HOT_SHARE) -> DataFrame:
    """Word rows of ``counts`` with at least 1/``k`` of all positive counts (at most ``k`` rows).

    The total is a scalar subquery over ``counts``; no row is gathered on
    the driver or in a single task besides the one-row partial sums.
    """
    total = counts.select(F.sum(F.greatest(F.col("count"), F.lit(0)))).scalar()
    return counts.filter((F.col("count") > 0) & (F.col("count") >= total / F.lit(k)))


# Hot pairs enter the shuffled join under one of this many salt values,
# taken from a hash of the partner word, so a hot word's pairs spread evenly
# over the shuffle partitions instead of filling one.
SALT_BUCKETS = 1024


def _attach(pairs: DataFrame, counts: DataFrame, group: Sequence[str], word: str,
            count: str, side_filter=None, keep_unmatched: bool = False, value: str = "count") -> DataFrame:
    """Join ``pairs`` with word counts on ``(*group, word)``, skew-safe.

    Pairs without a word count go, or keep a NULL count with ``keep_unmatched``.

    Each pair first meets a broadcast of the hot words (see
    :func:`hot_words`, at most ``HOT_SHARE`` rows) in a map-side join, which
    gives hot pairs their count where they are.  The shuffled join with the
    other word counts then keys hot pairs by a deterministic salt (a hash of
    the partner word, never 0) that no word row carries, so they spread over
    the partitions and find no partner; ordinary pairs join under salt 0.
    ``pairs`` is read once: there is one join chain, not two branches.
    """
    keys = [*group, word]
    partner = "w2" if word == "w1" else "w1"
    side = _word_side(counts, group, word, count, value)
    hot = _word_side(hot_words(counts), group, word, count, value)
    if side_filter is not None:
        side, hot = side.filter(side_filter), hot.filter(side_filter)
    flagged = pairs.join(F.broadcast(hot.withColumnRenamed(count, "_hot")), keys, "left")
    salt = F.when(F.col("_hot").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(partner), F.lit(SALT_BUCKETS)).cast("int") + 1
    )
    joined = flagged.withColumn("_salt", salt).join(
        side.withColumn("_salt", F.lit(0)), [*keys, "_salt"], "left"
    )
    rest = [c for c in pairs.columns if c not in keys]
    counted = joined.select(*keys, *rest, F.coalesce("_hot", count).alias(count))
    return counted if keep_unmatched else counted.filter(F.col(count).isNotNull())


def look_up_count(pairs: DataFrame, counts: DataFrame, group: Sequence[str], word: str,
                  count: str, value: str = "count") -> DataFrame:
    """Every pair with the ``count`` of its ``word`` (``w1`` or ``w2``), NULL when missing.

    ``value`` names another column of ``counts`` to take instead of its count.
    """
    return _attach(pairs, counts, group, word, count, keep_unmatched=True, value=value)


def attach_first_count(pairs: DataFrame, counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Inner join on ``(*group, w1)`` adding ``c1``; drops negative counts."""
    return _attach(pairs, counts, group, "w1", "c1", F.col("c1") >= 0)


def attach_second_count(pairs: DataFrame, counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Inner join on ``(*group, w2)`` adding ``c2`` (no sign check)."""
    return _attach(pairs, counts, group, "w2", "c2")


def attach_total(pairs: DataFrame, totals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Inner join on ``group`` adding ``n``; slices with ``n <= 0`` drop out."""
    return pairs.join(totals.filter(F.col("n") > 0), list(group), "inner")


def pair_stats(
    pairs: DataFrame, counts: DataFrame, totals: DataFrame, group: Sequence[str]
) -> DataFrame:
    """``*group, w1, w2, c12, c1, c2, n`` for the pairs all three joins keep."""
    joined = attach_total(
        attach_second_count(attach_first_count(pairs, counts, group), counts, group),
        totals,
        group,
    )
    return joined.select(*group, "w1", "w2", "c12", "c1", "c2", "n")


def classify_pairs(
    pairs: DataFrame, counts: DataFrame, totals: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Every pair with ``c1``, ``c2``, ``n`` (NULL when missing) and ``outcome``.

    ``outcome`` is the first of ``no_w1``, ``neg_w1``, ``no_w2``,
    ``no_total`` and ``negative_cell`` that applies, else ``scored``.  Every
    pair is kept, so the outcomes partition the pair table.  Further columns of
    ``pairs`` are kept too.
    """
    further = [c for c in pairs.columns if c not in (*group, "w1", "w2", "c12")]
    joined = look_up_count(look_up_count(pairs, counts, group, "w1", "c1"), counts, group, "w2", "c2")
    joined = joined.join(totals, list(group), "left")
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    outcome = (
        F.when(c1.isNull(), NO_W1)
        .when(c1 < 0, NEG_W1)
        .when(c2.isNull(), NO_W2)
        .when(n.isNull() | (n <= 0), NO_TOTAL)
        .when(~cells_non_negative(c12, c1, c2, n), NEGATIVE_CELL)
        .otherwise(SCORED)
    )
    return joined.select(*group, "w1", "w2", "c12", "c1", "c2", "n", *further, outcome.alias("outcome"))


def with_cells(stats: DataFrame) -> DataFrame:
    """Add the observed cells ``o11, o12, o21, o22`` as 64-bit integers."""
    o = cells(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    return stats.withColumns(o)


def score(stats: DataFrame) -> DataFrame:
    """Drop impossible tables (a negative cell), then add ``llr``."""
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    return with_llr(stats.filter(cells_non_negative(c12, c1, c2, n)))
