"""How surprising each line of text is to each corpus.

A line is scored word by word with the smoothed chances of
:mod:`collocate.plans.next_words`.  Garbled lines and lines in another language consist of
words that the corpus hardly ever saw in that order, or at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators.association import look_up_count
from collocate.operators.joins import bounded_broadcast
from collocate.plans.next_words import discounts, known_pairs
from collocate.plans.text_files import text_files, token_lines

LINE = ["corpus", "path", "line_no"]


def surprise_of_lines(tokens: DataFrame, known: DataFrame) -> DataFrame:
    """``corpus, path, line_no, tokens, unknown, surprise`` for every line and corpus.

    ``tokens``: path, line_no and the array ``words`` of a line.  ``known``: saved counts of
    pairs, as from :func:`~collocate.plans.next_words.known_pairs`.
    """
    corpora = discounts(known).checkpoint()
    names = F.array(*(F.lit(r.corpus) for r in corpora.select("corpus").collect())).cast("array<string>")

    def by_word(word: str, value) -> DataFrame:
        return known.groupBy("corpus", F.col(word).alias("word")).agg(value.alias("count")).checkpoint()

    # The first word of a line follows none.  No word has a space in it, so these stand-ins
    # find no count, and as there are many of them the join spreads them.
    none = F.concat(F.lit(" "), F.pmod(F.xxhash64("path", "line_no"), F.lit(1000)))
    before = F.concat(F.array(none), F.col("words"))
    rows = tokens.filter(F.size("words") > 0).select("path", "line_no", F.inline(F.arrays_zip(F.slice(before, F.lit(1), F.size("words")).alias("w1"), F.col("words").alias("w2"))))
    rows = rows.withColumn("corpus", F.explode(names))
    found = look_up_count(rows, by_word("w1", F.sum("c12")), ["corpus"], "w1", "c1")
    found = look_up_count(found, by_word("w1", F.count("*")), ["corpus"], "w1", "followers")
    found = look_up_count(found, by_word("w2", F.count("*")), ["corpus"], "w2", "leaders")
    found = found.join(known, ["corpus", "w1", "w2"], "left").join(bounded_broadcast(corpora), "corpus")
    alone = F.coalesce("leaders", F.lit(1)) / F.col("pairs")
    spared = F.greatest(F.coalesce("c12", F.lit(0)) - F.col("discount"), F.lit(0.0))
    p = F.when(F.col("c1").isNull(), alone).otherwise((spared + F.col("discount") * F.col("followers") * alone) / F.col("c1"))
    return found.withColumn("p", p).groupBy(*LINE).agg(
        F.count("*").alias("tokens"), F.count_if(F.col("leaders").isNull()).alias("unknown"),
        F.when(F.min("p") > 0, F.avg(-F.log2("p"))).alias("surprise"))


def text_line_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """How surprising each line of the text files is to each corpus, in bits per word.

    A word that ends no pair of the corpus is ``unknown`` and counts as if it had ended one.
    Without any smoothing an unseen pair is impossible and ``surprise`` null.  Columns:
    corpus, path, line_no, tokens, unknown, surprise.
    """
    words = F.filter("tokens", lambda t: t != "").alias("words")
    return surprise_of_lines(token_lines(text_files(spark, data_dir)).select("path", "line_no", words), known_pairs(spark, data_dir))
