"""Word sequences that recur in text lines with other words in between.

``make … decision`` escapes counts of adjacent pairs.  The search grows phrases word by
word: a phrase can only be frequent if it is frequent without its last word and without its
first, so each round keeps the frequent phrases and tries the words that follow them
closely in the same line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions.text import body_lines, line_tokens
from collocate.operators.joins import bounded_broadcast
from collocate.plans.text_files import text_files
from collocate.session import ensure_checkpoint_dir
from collocate.sources.stoplists import load_stop_lists

LONGEST = 5
GAP = 3
MIN_LINES = 10
MIN_SHARE = 1000  # one line in so many


def _place(spot: Column | str) -> Column:
    return F.shiftright(spot, 32).cast("int")


def _word(spot: Column | str) -> Column:
    return (F.col(spot) if isinstance(spot, str) else spot).bitwiseAND(F.lit(2**32 - 1)).cast("int")


def _supported(places: DataFrame, least: int) -> DataFrame:
    """``phrase, lines, adjacent_lines`` of the phrases found in at least ``least`` lines."""
    once = places.groupBy("phrase", "line").agg(F.max("adjacent").alias("adjacent"))
    lines = once.groupBy("phrase").agg(F.count("*").alias("lines"), F.count_if("adjacent").alias("adjacent_lines"))
    return lines.filter(F.col("lines") >= least)


def recurring_phrases(lines: DataFrame, stop: DataFrame, longest: int = LONGEST, gap: int = GAP, min_lines: int = MIN_LINES, min_share: int = MIN_SHARE) -> DataFrame:
    """Phrases of two to ``longest`` tokens in enough ``lines`` (column ``tokens``).

    At most ``gap`` other tokens stand between one token and the next.  A phrase needs
    ``min_lines`` lines and one line in ``min_share``.  ``stop``: word.  See
    :func:`gapped_phrases`.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    lines = lines.filter(F.size("tokens") > 0).select(F.monotonically_increasing_id().alias("line"), "tokens").checkpoint()
    least = max(min_lines, -(-lines.count() // min_share))
    words = lines.select(F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").count()
    words = words.filter(F.col("count") >= least).join(bounded_broadcast(stop), "word", "left_anti").select("word")
    # A line of t tokens adds to t words at most, so frequent words are few; they are numbered.
    words = words.select("word", F.row_number().over(Window.orderBy("word")).alias("number")).checkpoint()

    # Only frequent words stay: one number for the place in the line and, in its lower half, the word.
    spots = lines.select("line", F.posexplode("tokens").alias("at", "word")).join(bounded_broadcast(words), "word")
    spot = F.shiftleft(F.col("at").cast("bigint"), 32).bitwiseOR(F.col("number").cast("bigint"))
    spots = spots.groupBy("line").agg(F.sort_array(F.collect_list(spot)).alias("spots"))
    # A phrase reaches so far at most; the words ahead of its last one travel with it.
    ahead = F.slice("spots", F.col("i") + 2, (longest - 1) * (gap + 1))
    places = spots.select("line", "spots", F.posexplode("spots").alias("i", "spot"))
    places = places.select("line", F.array(_word("spot")).alias("phrase"), _place("spot").alias("end"), F.lit(True).alias("adjacent"), ahead.alias("ahead"))

    found = []
    for size in range(2, longest + 1):
        near = F.filter("ahead", lambda s: _place(s) <= F.col("end") + gap + 1)
        places = places.select("*", F.posexplode(near).alias("i", "spot")).select(
            "line", F.concat("phrase", F.array(_word("spot"))).alias("phrase"), _place("spot").alias("end"),
            (F.col("adjacent") & (_place("spot") == F.col("end") + 1)).alias("adjacent"),
            (F.expr("slice(ahead, i + 2, size(ahead))") if size < longest else F.array().cast("array<bigint>")).alias("ahead"),
        )
        if found:
            shorter = found[-1].select(F.col("phrase").alias("rest"))
            places = places.join(bounded_broadcast(shorter), F.slice("phrase", 2, size - 1) == F.col("rest"), "left_semi")
        # Several ways to the same words and end lead on to the same phrases.
        places = places.groupBy("line", "phrase", "end").agg(F.max("adjacent").alias("adjacent"), F.first("ahead").alias("ahead")).checkpoint()
        found.append(_supported(places, least).checkpoint())
        places = places.join(bounded_broadcast(found[-1].select("phrase")), "phrase", "left_semi")
    named = reduce(DataFrame.unionByName, found).select("*", F.posexplode("phrase").alias("i", "number")).join(bounded_broadcast(words), "number")
    named = named.groupBy("phrase", "lines", "adjacent_lines").agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("named"))
    return named.select(F.array_join("named.word", " ").alias("phrase"), F.size("phrase").alias("words"), "lines", "adjacent_lines")


def gapped_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of two to five words, with up to three others between two of them, that recur.

    Stop words are no part of a phrase but may stand in its gaps.  A phrase is reported when
    at least 10 lines and 0.1 % of all lines with a token have it; a line counts once, lines
    of equal text each count.  ``adjacent_lines`` have it without any gap too.
    Columns: phrase, words, lines, adjacent_lines.
    """
    lines = text_files(spark, data_dir).select(F.explode(body_lines("body")).alias("text"))
    tokens = F.filter(line_tokens("text"), lambda t: t != "")
    return recurring_phrases(lines.select(tokens.alias("tokens")), load_stop_lists(spark, data_dir))
