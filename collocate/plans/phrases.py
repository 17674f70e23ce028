"""Top collocations put to use: whole phrases, and their places in text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions.text import body_lines, line_tokens
from collocate.operators.joins import bounded_broadcast
from collocate.plans.collocations import BY_DECADE, collocations_by_decade
from collocate.plans.text_files import text_files
from collocate.session import ensure_checkpoint_dir


def join_phrases(top: DataFrame) -> DataFrame:
    """Chains of two or more pairs that are each the best pair of both their words.

    ``top`` is a ranking per corpus and decade.  Its length bounds what is gathered for
    one slice.  Closed rings have no first word and give no row.
    """
    best = [F.min("rank").over(Window.partitionBy(*BY_DECADE, word)) for word in ("w1", "w2")]
    links = top.filter("w1 != w2").select("*", best[0].alias("_first"), best[1].alias("_second"))
    links = links.filter("rank = _first and rank = _second")
    step = F.struct(F.col("w2").alias("word"), F.col("rank"), F.col("llr"))
    slices = links.groupBy(*BY_DECADE).agg(
        F.map_from_entries(F.collect_list(F.struct("w1", step))).alias("next"),
        F.array_except(F.collect_list("w1"), F.collect_list("w2")).alias("starts"),
    )

    def extended(chain: Column, _: Column) -> Column:
        following = F.try_element_at("next", F.element_at(chain, -1)["word"])
        return F.when(following.isNull(), chain).otherwise(F.concat(chain, F.array(following)))

    start = F.struct(F.col("start").alias("word"), F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("llr"))
    chains = slices.select(*BY_DECADE, "next", F.explode("starts").alias("start"))
    chains = chains.select(*BY_DECADE, F.aggregate(F.map_keys("next"), F.array(start), extended).alias("chain"))
    return chains.filter(F.size("chain") > 2).select(
        *BY_DECADE, F.array_join("chain.word", " ").alias("phrase"), F.size("chain").alias("words"),
        F.array_min("chain.rank").alias("best_rank"), F.array_min("chain.llr").alias("weakest_llr"),
    )


def longer_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top collocations that are parts of one longer fixed phrase, joined into it.

    Columns: corpus, decade, phrase, words, best_rank, weakest_llr.
    """
    return join_phrases(collocations_by_decade(spark, data_dir))


def mark_pairs(files: DataFrame, known: DataFrame) -> DataFrame:
    """Each place in ``files`` (path, body) where two adjacent tokens are a ``known`` pair.

    ``known``: w1, w2 and any further columns, one row per pair.
    """
    lines = files.select("path", F.posexplode(body_lines("body")).alias("_line", "_text"))
    lines = lines.select("path", (F.col("_line") + 1).cast("bigint").alias("line_no"), line_tokens("_text").alias("_tokens"))
    tokens = F.col("_tokens")
    following = F.slice(tokens, F.lit(2), F.size(tokens))  # one shorter, so the last token meets null
    pairs = F.zip_with(tokens, following, lambda a, b: F.struct(a.alias("w1"), b.alias("w2")))
    places = lines.select("path", "line_no", F.posexplode(pairs).alias("_at", "_pair"))
    places = places.select("path", "line_no", (F.col("_at") + 1).alias("pos"), "_pair.w1", "_pair.w2")
    found = places.join(bounded_broadcast(known), ["w1", "w2"])
    return found.select("path", "line_no", "pos", "w1", "w2", *(c for c in known.columns if c not in ("w1", "w2")))


def find_collocations_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in the text files where a top collocation of any decade occurs.

    Columns: path, line_no, pos (of the first token), w1, w2, best_llr.
    """
    ensure_checkpoint_dir(spark)
    top = collocations_by_decade(spark, data_dir)
    known = top.groupBy("w1", "w2").agg(F.max("llr").alias("best_llr")).checkpoint()
    return mark_pairs(text_files(spark, data_dir), known)
