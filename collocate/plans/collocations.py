"""Collocation rankings from raw yearly n-gram records.

The flagship job: parse the raw unigram and bigram records, sum them per
corpus and decade, drop pairs containing a stop word, attach both word counts
and the decade's token total, drop impossible contingency tables, score the
rest with the log-likelihood ratio and keep the 100 best pairs per corpus
and decade.  The whole flow is one lazy plan; Spark shuffles the pair table
on its keys for the sums and the two word joins, and only the top ``k`` rows
per slice and task reach the final ranking shuffle.

Word counts and totals come from the unigram records (stop words included),
never from the bigram margins: the score compares a pair with how often its
words occur at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions.score import other_measures
from collocate.operators import association, counts, ranking
from collocate.operators.stopwords import drop_stopword_pairs
from collocate.sources import records
from collocate.session import ensure_checkpoint_dir
from collocate.sources.files import raw_records_from_files
from collocate.sources.stoplists import load_stop_lists, stop_words_from_files

BY_DECADE = ("corpus", "decade")
ALL_YEARS = ("corpus",)
TOP_K = 100

STATS_COLUMNS = ["c12", "c1", "c2", "n"]


@dataclass(frozen=True)
class NgramInputs:
    """Parsed records of one data folder, bucketed by decade.

    ``unigrams``: corpus, decade, word, count; ``bigrams``: corpus, decade,
    w1, w2, count; ``stop``: word.
    """

    unigrams: DataFrame
    bigrams: DataFrame
    stop: DataFrame


def ngram_inputs(spark: SparkSession, data_dir: str, latest_only: bool = False) -> NgramInputs:
    """Parse both record tables; with ``latest_only`` each record counts once,
    in its latest delivered version."""
    raw_u = records.raw_unigrams(spark, data_dir)
    raw_b = records.raw_bigrams(spark, data_dir)
    if latest_only:
        raw_u = records.latest_versions(raw_u)
        raw_b = records.latest_versions(raw_b)
    return NgramInputs(
        unigrams=records.unigram_decades(records.parse_unigrams(raw_u)),
        bigrams=records.bigram_decades(records.parse_bigrams(raw_b)),
        stop=load_stop_lists(spark, data_dir),
    )


@dataclass(frozen=True)
class SliceCounts:
    """Summed counts of one grouping: word counts and kept pairs."""

    words: DataFrame  # *group, word, count
    pairs: DataFrame  # *group, w1, w2, c12 (stop-word pairs removed)
    group: tuple[str, ...]


def slice_counts(inputs: NgramInputs, group: Sequence[str] = BY_DECADE) -> SliceCounts:
    """Sum the inputs per ``group`` (e.g. corpus and decade, or corpus only)."""
    group = tuple(group)
    words = counts.word_counts(inputs.unigrams, group)
    kept = drop_stopword_pairs(inputs.bigrams, inputs.stop)
    pairs = counts.pair_counts(kept, group)
    return SliceCounts(words=words, pairs=pairs, group=group)


def scored_pairs(sc: SliceCounts) -> DataFrame:
    """Every kept pair that passes the drop rules, with its counts and llr.

    The word counts feed both word joins and the hot-word selection, and
    each consumer would otherwise scan and parse the raw unigram records
    again (their inferred filters differ, so the shuffles are not shared).
    They are checkpointed once to the shared checkpoint folder instead: a
    table of distinct words per slice, far smaller than the records.
    """
    ensure_checkpoint_dir(sc.words.sparkSession)
    return score_saved(SliceCounts(words=sc.words.checkpoint(), pairs=sc.pairs, group=sc.group))


def score_saved(sc: SliceCounts) -> DataFrame:
    """:func:`scored_pairs` for word counts that are read from storage already."""
    stats = association.pair_stats(sc.pairs, sc.words, counts.slice_totals(sc.words, sc.group), sc.group)
    return association.score(stats).select(*sc.group, "w1", "w2", "llr", *STATS_COLUMNS)


def best_pairs(scored: DataFrame, group: Sequence[str], k: int = TOP_K) -> DataFrame:
    """The ``k`` best scored pairs per slice with ``rank`` 1…k."""
    top = ranking.top_pairs_by_llr(scored, group, k)
    return top.select(*group, "w1", "w2", "llr", *STATS_COLUMNS, F.col("rank").cast("int"))


def ranked(sc: SliceCounts, k: int = TOP_K) -> DataFrame:
    """The ``k`` best pairs per slice of unsaved counts with ``rank`` 1…k."""
    return best_pairs(scored_pairs(sc), sc.group, k)


# --- jobs on a data folder -------------------------------------------------


def collocations_by_decade(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` pairs per corpus and decade by llr.

    Columns: corpus, decade, w1, w2, llr, c12, c1, c2, n, rank.
    """
    return ranked(slice_counts(ngram_inputs(spark, data_dir), BY_DECADE), k)


def score_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every surviving pair per corpus and decade with its llr, before any cut.

    Columns: corpus, decade, w1, w2, llr, c12, c1, c2, n.
    """
    return scored_pairs(slice_counts(ngram_inputs(spark, data_dir), BY_DECADE))


def collocations_all_years(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` pairs per corpus with all years pooled into one slice.

    Columns: corpus, w1, w2, llr, c12, c1, c2, n, rank.
    """
    return ranked(slice_counts(ngram_inputs(spark, data_dir), ALL_YEARS), k)


def collocations_latest_delivery(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """The flagship ranking with every raw record counted once, latest version.

    Exact repeats collapse and corrected re-deliveries replace the version
    they correct; late records count like any other.
    """
    inputs = ngram_inputs(spark, data_dir, latest_only=True)
    return ranked(slice_counts(inputs, BY_DECADE), k)


def collocations_from_record_files(
    spark: SparkSession, unigrams: Mapping[str, str], bigrams: Mapping[str, str],
    stop_lists: list[str], k: int = TOP_K,
) -> DataFrame:
    """The flagship ranking from files alone.

    ``unigrams`` and ``bigrams`` give the path of each corpus's SequenceFiles,
    ``stop_lists`` the text files of stop words.  Every record counts.
    """
    inputs = NgramInputs(
        unigrams=records.unigram_decades(records.parse_unigrams(raw_records_from_files(spark, unigrams, delivered=False))),
        bigrams=records.bigram_decades(records.parse_bigrams(raw_records_from_files(spark, bigrams, delivered=False))),
        stop=stop_words_from_files(spark, stop_lists),
    )
    return ranked(slice_counts(inputs, BY_DECADE), k)


def pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept pair with c1, c2, n (NULL if missing) and its outcome."""
    sc = slice_counts(ngram_inputs(spark, data_dir), BY_DECADE)
    ensure_checkpoint_dir(spark)
    words = sc.words.checkpoint()
    return association.classify_pairs(sc.pairs, words, counts.slice_totals(words, sc.group), sc.group)


def inconsistent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose counts form an impossible table, with all four cells.

    Columns: corpus, decade, w1, w2, c12, c1, c2, n, o11, o12, o21, o22.
    """
    bad = pair_outcomes(spark, data_dir).filter(F.col("outcome") == association.NEGATIVE_CELL)
    return association.with_cells(bad.drop("outcome"))


def unmatched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the joins drop, with the reason: no_w1, neg_w1, no_w2 or no_total.

    Columns: corpus, decade, w1, w2, c12, reason.
    """
    reasons = [association.NO_W1, association.NEG_W1, association.NO_W2, association.NO_TOTAL]
    return (
        pair_outcomes(spark, data_dir)
        .filter(F.col("outcome").isin(reasons))
        .select("corpus", "decade", "w1", "w2", "c12", F.col("outcome").alias("reason"))
    )


def ranked_report_lines(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The flagship result as report lines.

    ``line`` is decade, w1, w2, llr (6 decimals), c12, c1, c2, n joined by
    tabs; ``seq`` numbers all lines by corpus, decade and rank.  ``seq`` is
    the rank plus the number of rows in earlier slices; the running sum runs
    over one row per slice, so no global sort of the rows is needed.
    """
    top = collocations_by_decade(spark, data_dir, k)
    return report_lines(top)


def report_lines(top: DataFrame) -> DataFrame:
    """Report lines of a ranked table (corpus, decade, …, rank)."""
    sizes = top.groupBy("corpus", "decade").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("corpus", "decade").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "corpus", "decade", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    line = F.concat_ws(
        "\t",
        F.col("decade").cast("string"),
        "w1",
        "w2",
        F.format_string("%.6f", F.col("llr")),
        *[F.col(c).cast("string") for c in STATS_COLUMNS],
    )
    return top.join(offsets, ["corpus", "decade"]).select(
        "corpus",
        "decade",
        "rank",
        (F.col("_offset") + F.col("rank")).cast("bigint").alias("seq"),
        line.alias("line"),
    )


# --- writers -----------------------------------------------------------------


def write_ranked_tsv(ranked_rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write ranked rows as headerless, unquoted tab-separated text.

    Rows are range-partitioned and sorted on ``order``, so part files read in
    name order give the rows in order.  Fields are never quoted, so a bare
    ``"`` stays a word.
    """
    # Fixed decimals, as large scores would otherwise print like 1.58E7.
    cols = [F.format_string("%.6f", c) if kind == "double" else F.col(c).cast("string") for c, kind in ranked_rows.dtypes]
    (
        ranked_rows.orderBy(*order)
        .select(F.concat_ws("\t", *cols).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_report_files(lines: DataFrame, path: str) -> None:
    """One headerless text file per corpus (``corpus=<name>/``), lines in seq order."""
    (
        lines.repartition("corpus")
        .sortWithinPartitions("corpus", "seq")
        .select("corpus", F.col("line").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("corpus")
        .text(path)
    )


def association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored pair with llr, PMI, t-score, Dice and chi-square side by side.

    The same pairs, counts and drop rules as :func:`score_all_pairs`; the
    other measures show how the llr ranking compares with rankings that
    favour rare pairs (PMI) or frequent ones (t-score).  Columns: corpus,
    decade, w1, w2, c12, c1, c2, n, llr, pmi, t_score, dice, chi_square.
    """
    scored = score_all_pairs(spark, data_dir)
    c12, c1, c2, n = (F.col(c) for c in STATS_COLUMNS)
    return scored.withColumns(other_measures(c12, c1, c2, n)).select(
        "corpus", "decade", "w1", "w2", *STATS_COLUMNS, "llr", "pmi", "t_score", "dice",
        "chi_square",
    )


def collocation_decade_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each pair's llr changes from one decade to the next.

    One row per corpus, decade d and pair scored in both d and d + 10 (a gap
    decade is not bridged): llr_before, llr_after and change = after -
    before, so rising and fading collocations can be ranked.  A pair's decades
    are laid side by side in order, so all pairs are scored only once.
    Columns: corpus, decade, w1, w2, llr_before, llr_after, change.
    """
    decades = Window.partitionBy("corpus", "w1", "w2").orderBy("decade")
    steps = score_all_pairs(spark, data_dir).select(
        "corpus", "decade", "w1", "w2", F.col("llr").alias("llr_before"),
        F.lead("llr").over(decades).alias("llr_after"), F.lead("decade").over(decades).alias("_next"))
    return steps.filter(F.col("_next") == F.try_add("decade", F.lit(10))).drop("_next").withColumn(
        "change", F.col("llr_after") - F.col("llr_before"))
