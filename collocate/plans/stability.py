"""How much each top collocation depends on a part of the deliveries.

A pair that reaches the ranking only because of one bad or odd shard falls out of it as soon
as that shard is left out.  Shards are grouped by the last character of their names; each
group is left out in turn and the rest ranked again.  The records are read and summed once:
what a ranking without a group needs is each sum less the group's own share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions import decade
from collocate.operators.association import attach_total, look_up_count, score
from collocate.operators.joins import bounded_broadcast
from collocate.operators.stopwords import drop_stopword_pairs
from collocate.plans.collocations import BY_DECADE, TOP_K, best_pairs
from collocate.session import ensure_checkpoint_dir
from collocate.sources import records
from collocate.sources.stoplists import load_stop_lists

# The ranking with no group left out; names of groups have one character at most.
NONE_LEFT_OUT = "none"


def sums_by_group(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``corpus, decade, *keys, count, sums``: sums of all rows and, in ``sums``, of each group too.

    ``rows``: corpus, decade, shard_group, keys and count.
    """
    own = rows.groupBy(*BY_DECADE, *keys, "shard_group").agg(F.sum("count").alias("count"))
    whole = own.groupBy(*BY_DECADE, *keys).agg(F.sum("count").alias("count"), F.map_from_entries(F.collect_list(F.struct("shard_group", "count"))).alias("own"))
    return whole.select(*BY_DECADE, *keys, "count", F.struct(F.col("count").alias("whole"), "own").alias("sums"))


def _without(sums: str, group: Column) -> Column:
    """The sum over the rows outside ``group``; null if only that group adds to it."""
    share = F.try_element_at(F.col(sums)["own"], group)
    return F.when(share.isNull() | (F.size(F.col(sums)["own"]) > 1), F.col(sums)["whole"] - F.coalesce(share, F.lit(0)))


def _each_left_out(rows: DataFrame, groups: DataFrame, keep: list[str], sums: dict[str, str]) -> DataFrame:
    """A row for each group left out; ``sums`` names the columns to make of columns of sums.

    They are made inside the generator, so that later filters don't compute them again.
    """
    def without(group: Column) -> Column:
        return F.struct(group.alias("left_out"), *(_without(own, group).alias(name) for name, own in sums.items()))

    return rows.join(groups, "corpus").select(*keep, F.inline(F.transform("left_out", without)))


def ranked_without_groups(raw_unigrams: DataFrame, raw_bigrams: DataFrame, stop: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best pairs per corpus, decade and ``left_out`` group of shards.

    Takes raw records.  ``left_out`` is ``NONE_LEFT_OUT`` for the ranking of all rows.
    """
    ensure_checkpoint_dir(raw_unigrams.sparkSession)
    group = F.right("shard", F.lit(1)).alias("shard_group")
    groups = raw_unigrams.select("corpus", group).distinct().union(raw_bigrams.select("corpus", group).distinct())
    groups = groups.groupBy("corpus").agg(F.concat(F.collect_set("shard_group"), F.array(F.lit(NONE_LEFT_OUT))).alias("left_out"))
    groups = bounded_broadcast(groups.checkpoint())
    year = decade("year").alias("decade")
    unigrams = records.parse_unigrams(raw_unigrams).select("corpus", year, group, "word", "count")
    bigrams = drop_stopword_pairs(records.parse_bigrams(raw_bigrams).select("corpus", year, group, "w1", "w2", "count"), stop)
    words = sums_by_group(unigrams, ["word"]).checkpoint()
    by_group = words.select(*BY_DECADE, F.explode("sums.own").alias("shard_group", "count"))
    totals = _each_left_out(sums_by_group(by_group, []), groups, [*BY_DECADE], {"n": "sums"})

    # Pairs meet their words before groups are left out, which gives many rows for each pair.
    pairs = sums_by_group(bigrams, ["w1", "w2"]).drop("count")
    for word, sums in (("w1", "sums1"), ("w2", "sums2")):
        pairs = look_up_count(pairs, words, BY_DECADE, word, sums, value="sums").filter(F.col(sums).isNotNull())
    stats = _each_left_out(pairs, groups, [*BY_DECADE, "w1", "w2"], {"c12": "sums", "c1": "sums1", "c2": "sums2"})
    group = (*BY_DECADE, "left_out")
    return best_pairs(score(attach_total(stats, totals, group)), group, k)


def collocation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How firmly each top collocation holds its place when shards are left out.

    ``groups`` counts the corpus's groups of shards, ``kept`` those without which the pair is
    still among the 100 best, ``worst_rank`` its last place there (null if there is none).
    Columns: corpus, decade, w1, w2, rank, llr, groups, kept, worst_rank.
    """
    raw_unigrams, raw_bigrams = records.raw_unigrams(spark, data_dir), records.raw_bigrams(spark, data_dir)
    best = ranked_without_groups(raw_unigrams, raw_bigrams, load_stop_lists(spark, data_dir))
    whole = F.col("left_out") == NONE_LEFT_OUT
    pairs = best.groupBy(*BY_DECADE, "w1", "w2").agg(
        F.max(F.when(whole, F.col("rank"))).alias("rank"), F.max(F.when(whole, F.col("llr"))).alias("llr"),
        F.count_if(~whole).cast("int").alias("kept"), F.max(F.when(~whole, F.col("rank"))).alias("worst_rank"))
    shards = raw_unigrams.select("corpus", "shard").union(raw_bigrams.select("corpus", "shard"))
    groups = shards.groupBy("corpus").agg(F.count_distinct(F.right("shard", F.lit(1))).cast("int").alias("groups"))
    return pairs.filter("rank is not null").join(groups, "corpus").select(*BY_DECADE, "w1", "w2", "rank", "llr", "groups", "kept", "worst_rank")
