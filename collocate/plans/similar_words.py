"""Words used in the most similar surroundings: a thesaurus learnt from the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions.score import above_chance, excess_over_chance
from collocate.operators.likeness import compare_blocks
from collocate.operators.ranking import top_k
from collocate.plans.collocations import ALL_YEARS, ngram_inputs, scored_pairs, slice_counts
from collocate.plans.lexicon import both_words
from collocate.session import ensure_checkpoint_dir

NEIGHBOURS = 10
FEWEST_ENTRIES = 20

# A neighbour shared by more words than this (a comma) tells little about any of them.  It
# counts in full for the similarity, but does not propose pairs of words to compare.
WIDELY_SHARED = 1000
PROPOSED = 50

# A task compares two blocks of words with about this many entries each (16 bytes an entry).
BLOCK_ENTRIES = 3_000_000
FEWEST_BLOCKS = 4


def profiles(scored: DataFrame) -> DataFrame:
    """``corpus, word, side, partner, weight``: what stands next to each word more than by chance.

    Words with few entries are left out, and every profile has length 1.
    """
    attracted = scored.filter((F.col("c12") > 0) & above_chance("c12", "c1", "c2", "n"))
    entries = both_words(attracted, "word", "corpus", F.log1p(excess_over_chance("c12", "c1", "c2", "n")).alias("weight"))
    own = Window.partitionBy("corpus", "word")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(own))
    sized = entries.select("*", F.count("*").over(own).alias("entries"), length.alias("length")).filter(F.col("entries") >= FEWEST_ENTRIES)
    return sized.select("corpus", "word", "side", "partner", (F.col("weight") / F.col("length")).alias("weight"))


def nearest_words(entries: DataFrame, k: int = NEIGHBOURS, widely: int = WIDELY_SHARED, block: int = BLOCK_ENTRIES) -> DataFrame:
    """The ``k`` most similar words of each word in ``entries`` (see :func:`profiles`).

    Words that share a neighbour which few others have are compared by these neighbours
    alone; the best of them are then compared in full.  Without widely shared neighbours
    the result is exact.  Words are dealt into blocks of about ``block`` entries and
    compared within each two blocks, so that pairs of words never need to be stored.
    """
    # Neighbours are known by a hash: two of a million agree once in tens of millions of runs.
    entry = F.struct(F.xxhash64("side", "partner").alias("key"), "weight")
    words = entries.groupBy("corpus", "word").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    words = words.select("corpus", "word", F.col("entries.key").alias("keys"), F.col("entries.weight").alias("weights")).checkpoint()
    largest = words.groupBy("corpus").agg(F.sum(F.size("keys")).alias("entries")).agg(F.max("entries")).first()[0] or 0
    blocks = max(FEWEST_BLOCKS, -(-largest // block))
    own = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")
    dealt = words.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("corpus", "word", "block", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"), "keys", "weights")
    pairs = dealt.groupBy("corpus", "first_block", "second_block").applyInArrow(
        lambda rows: compare_blocks(rows, max(PROPOSED, k), widely), "corpus string, word string, neighbour string, similarity double")
    best = top_k(pairs, ["corpus", "word"], [F.round("similarity", 12).desc(), F.col("neighbour")], k)
    return best.select("corpus", "word", "neighbour", F.col("rank").cast("int"), "similarity")


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word with at least 20 telling neighbours, the ten words used most like it.

    A word's profile weighs each neighbour, on its side, by how far the pair exceeds chance
    over all years; ``similarity`` is the cosine of two profiles, always exact.  Words that
    resemble each other only in widely shared neighbours may be missed.  Columns: corpus,
    word, neighbour, rank, similarity.
    """
    ensure_checkpoint_dir(spark)
    return nearest_words(profiles(scored_pairs(slice_counts(ngram_inputs(spark, data_dir), ALL_YEARS))))
