"""What pair statistics say about single words.

Entries of a collocation dictionary, words whose neighbours change from one decade to
the next, words typical of a decade, and words that behave like stop words.  Words
compare exactly.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions.score import above_chance, cells_non_negative, excess_over_chance, with_llr
from collocate.operators import counts
from collocate.operators.ranking import SCORE_DECIMALS, top_k
from collocate.plans.collocations import ALL_YEARS, BY_DECADE, ngram_inputs, score_all_pairs, scored_pairs, slice_counts
from collocate.session import ensure_checkpoint_dir
from collocate.sources import records
from collocate.sources.stoplists import load_stop_lists

AFTER, BEFORE = "after", "before"
ENTRIES = 10
KEYWORDS = 100


def both_words(pairs: DataFrame, word: str, *keep: str | Column) -> DataFrame:
    """Two rows a pair: each of its words with ``side`` and ``partner``, the word on that side."""

    def entry(own: str, side: str, other: str) -> Column:
        return F.struct(F.col(own).alias(word), F.lit(side).alias("side"), F.col(other).alias("partner"))

    return pairs.select(*keep, F.inline(F.array(entry("w1", AFTER, "w2"), entry("w2", BEFORE, "w1"))))


def dictionary_entries(scored: DataFrame, k: int = ENTRIES) -> DataFrame:
    """The ``k`` partners most strongly tied to each word, after it and before it."""
    attracted = scored.filter(above_chance("c12", "c1", "c2", "n"))
    entries = both_words(attracted, "headword", "corpus", "llr", "c12")
    best = top_k(entries, ["corpus", "headword", "side"], [F.round("llr", SCORE_DECIMALS).desc(), F.col("partner")], k)
    return best.select("corpus", "headword", "side", "partner", F.col("rank").cast("int"), "llr", "c12")


def collocation_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the ten words most strongly tied to it on either side, over all years.

    Only pairs more frequent than chance count.  Columns: corpus, headword, side
    (``after`` or ``before`` the headword), partner, rank, llr, c12.
    """
    return dictionary_entries(scored_pairs(slice_counts(ngram_inputs(spark, data_dir), ALL_YEARS)))


def usage_change(scored: DataFrame) -> DataFrame:
    """Likeness of each word's neighbours in decade d and in d + 10.

    Every neighbour counts once for its own decade and once as the later half of the
    decade before, so two grouped sums compare the profiles.  A frequent word's
    neighbours are spread by the first sum and added up by task in the second.
    """
    attracted = scored.filter((F.col("c12") > 0) & above_chance("c12", "c1", "c2", "n"))
    weight = F.log1p(excess_over_chance("c12", "c1", "c2", "n")).alias("weight")
    entries = both_words(attracted, "word", "corpus", "decade", weight)
    none = F.lit(None).cast("double")
    halves = F.array(
        F.struct(F.col("decade").alias("d"), F.col("weight").alias("old"), none.alias("new")),
        F.struct(F.try_subtract("decade", F.lit(10)).alias("d"), none.alias("old"), F.col("weight").alias("new")),
    )
    matched = (
        entries.select("corpus", "word", "side", "partner", F.inline(halves))
        .groupBy("corpus", "word", "d", "side", "partner")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    both = F.col("old") * F.col("new")
    profiles = matched.groupBy("corpus", "word", "d").agg(
        F.coalesce(F.sum(both), F.lit(0.0)).alias("product"),
        F.sqrt(F.sum(F.col("old") * F.col("old"))).alias("old_length"),
        F.sqrt(F.sum(F.col("new") * F.col("new"))).alias("new_length"),
        F.count("old").alias("entries_before"), F.count("new").alias("entries_after"), F.count(both).alias("shared"),
    )
    return profiles.filter((F.col("entries_before") > 0) & (F.col("entries_after") > 0)).select(
        "corpus", "word", F.col("d").alias("decade"),
        (F.col("product") / (F.col("old_length") * F.col("new_length"))).alias("similarity"),
        "entries_before", "entries_after", "shared",
    )


def word_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How similar each word's neighbours are in consecutive decades of a corpus.

    A profile weighs each neighbour, on its side, by how far the pair exceeds chance;
    ``similarity`` is the cosine of two profiles.  Columns: corpus, word, decade (the
    earlier one), similarity, entries_before, entries_after, shared.
    """
    return usage_change(score_all_pairs(spark, data_dir))


def keywords(words: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words of each slice that it uses far more than its corpus does.

    ``words``: corpus, decade, word, count; it is read twice.
    """
    totals = counts.slice_totals(words, BY_DECADE).withColumnRenamed("n", "decade_total")
    totals = totals.withColumn("corpus_total", F.sum("decade_total").over(Window.partitionBy("corpus")))
    # One row per decade of a word, so these groups stay small.
    use = words.withColumn("corpus_count", F.sum("count").over(Window.partitionBy("corpus", "word")))
    table = ("count", "decade_total", "corpus_count", "corpus_total")
    sound = (F.col("corpus_total") > 0) & cells_non_negative(*(F.col(c) for c in table))
    scored = with_llr(use.join(totals, list(BY_DECADE)).filter(sound & above_chance(*table)), *table)
    best = top_k(scored, BY_DECADE, [F.round("llr", SCORE_DECIMALS).desc(), F.col("word")], k)
    return best.select(*BY_DECADE, "word", F.col("rank").cast("int"), "llr", *table)


def decade_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 words most typical of each decade against its whole corpus.

    Columns: corpus, decade, word, rank, llr, count, decade_total, corpus_count,
    corpus_total.
    """
    ensure_checkpoint_dir(spark)
    unigrams = records.unigram_decades(records.parse_unigrams(records.raw_unigrams(spark, data_dir)))
    return keywords(counts.word_counts(unigrams, BY_DECADE).checkpoint())


def loose_words(scored: DataFrame, stop: DataFrame) -> DataFrame:
    """Words as frequent and as loosely tied to their neighbours as the median stop word.

    ``scored`` holds all pairs of each corpus, those with stop words included.
    """
    own = F.struct(F.col("w1").alias("word"), F.col("c1").alias("count"))
    other = F.struct(F.col("w2").alias("word"), F.col("c2").alias("count"))
    words = (
        scored.select("corpus", "llr", "c12", F.inline(F.array_distinct(F.array(own, other))))
        .groupBy("corpus", "word")
        .agg(F.max("count").alias("count"), F.count("*").alias("pairs"), F.sum("llr").alias("llr"), F.sum("c12").alias("c12"))
        .filter("c12 != 0")
        .select("corpus", "word", "count", "pairs", (F.col("llr") / F.col("c12")).alias("association"))
        .checkpoint()
    )
    marks = words.join(stop, "word", "left_semi").groupBy("corpus").agg(
        F.median("count").alias("_count"), F.median("association").alias("_association"))
    frequent = F.col("count") >= F.col("_count")
    loose = F.round("association", SCORE_DECIMALS) <= F.round("_association", SCORE_DECIMALS)
    return words.join(stop, "word", "left_anti").join(marks, "corpus").filter(frequent & loose).select(
        "corpus", "word", "count", "pairs", "association")


def stop_list_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words on no stop list that behave like the words on it, per corpus over all years.

    ``association`` is the summed llr of a word's pairs over their summed count.
    Columns: corpus, word, count, pairs, association.
    """
    inputs = ngram_inputs(spark, data_dir)
    everything = replace(slice_counts(inputs, ALL_YEARS), pairs=counts.pair_counts(inputs.bigrams, ALL_YEARS))
    return loose_words(scored_pairs(everything), load_stop_lists(spark, data_dir))
