"""Rare words that are probably misread forms of frequent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.text import fold_spelling
from collocate.operators import counts
from collocate.operators.neighbours import one_edit_apart
from collocate.session import ensure_checkpoint_dir
from collocate.sources import records

TIMES = 100
SHORTEST = 4


def suspect_words(words: DataFrame, times: int = TIMES, shortest: int = SHORTEST) -> DataFrame:
    """Words one character away from a word of the same corpus that is ``times`` as frequent.

    ``words``: corpus, word, count.  Words of fewer than ``shortest`` characters say too
    little, as most of them have such neighbours by chance.  See :func:`misread_words`.
    """
    sound = words.filter((F.col("count") > 0) & (F.length("word") >= shortest))
    frequent = sound.filter(F.col("count") >= times).select("corpus", F.col("word").alias("likely"), F.col("count").alias("likely_count"))
    # Whole numbers: count * times <= likely_count, without overflow.
    pairs = one_edit_apart(sound, frequent, ["corpus"], "word", "likely").filter(F.expr(f"likely_count div {times}") >= F.col("count"))
    best = F.min(F.struct((-F.col("likely_count")).alias("order"), "likely", "likely_count")).alias("best")
    return pairs.groupBy("corpus", "word", "count").agg(best).select("corpus", "word", "count", "best.likely", "best.likely_count")


def misread_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare words as scanning errors leave them, with the word that was probably meant.

    Spellings that differ only by case or Unicode composition are one word, counted over
    all years.  A word is suspect when another word of its corpus has at least 100 times
    its count and inserting, deleting or replacing one character leads there; swapped
    characters are two changes.  ``likely`` is the most frequent such word, by code point
    among equals.  Columns: corpus, word, count, likely, likely_count.
    """
    ensure_checkpoint_dir(spark)
    parsed = records.parse_unigrams(records.raw_unigrams(spark, data_dir))
    spellings = counts.word_counts(parsed, ["corpus"])
    folded = spellings.select("corpus", fold_spelling("word").alias("word"), "count")
    return suspect_words(counts.word_counts(folded, ["corpus"]).checkpoint())
