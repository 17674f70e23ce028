"""How rankings move across decades, and how their words connect.

All three jobs start from the flagship ranking (at most ``k`` rows per
corpus and decade), so their inputs are bounded by ``k`` times the number of
slices however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.operators.communities import modular_communities
from collocate.operators.components import connected_components
from collocate.plans.collocations import collocations_by_decade
from collocate.session import ensure_checkpoint_dir

ENTERED = "entered"
LEFT = "left"


def rank_changes(top: DataFrame) -> DataFrame:
    """Pairs in exactly one of the top lists of decades d and d + 10.

    Only decade pairs where both lists exist are compared; a gap decade is
    not bridged.  Columns: corpus, decade (= d), w1, w2, change,
    rank_before, rank_after.
    """
    key = ["corpus", "decade", "w1", "w2"]
    before = top.select(*key, F.col("rank").alias("rank_before"))
    after = top.select("corpus", F.try_subtract("decade", F.lit(10)).alias("decade"), "w1", "w2",
                       F.col("rank").alias("rank_after"))
    decades = top.select("corpus", "decade").distinct()
    both_present = decades.join(
        decades.select("corpus", F.try_subtract("decade", F.lit(10)).alias("decade")), ["corpus", "decade"]
    )
    changed = before.join(after, key, "full").filter(
        F.col("rank_before").isNull() | F.col("rank_after").isNull()
    )
    return changed.join(both_present, ["corpus", "decade"], "left_semi").select(
        *key,
        F.when(F.col("rank_before").isNull(), F.lit(ENTERED)).otherwise(F.lit(LEFT)).alias("change"),
        F.col("rank_before").cast("int"),
        F.col("rank_after").cast("int"),
    )


def collocation_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs entering or leaving the top 100 between consecutive decades.

    The ranking is saved once, as each part of the comparison would compute it again.
    """
    ensure_checkpoint_dir(spark)
    return rank_changes(collocations_by_decade(spark, data_dir).checkpoint())


def persistent(top: DataFrame, min_decades: int = 3) -> DataFrame:
    """Pairs in the top list of at least ``min_decades`` decades of a corpus."""
    return (
        top.groupBy("corpus", "w1", "w2")
        .agg(
            F.count("*").alias("decades"),
            F.min("decade").alias("first_decade"),
            F.max("decade").alias("last_decade"),
            F.min("rank").cast("int").alias("best_rank"),
            F.max("llr").alias("max_llr"),
        )
        .filter(F.col("decades") >= min_decades)
    )


def persistent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs reaching the top 100 in three or more decades of a corpus."""
    return persistent(collocations_by_decade(spark, data_dir))


def word_components(top: DataFrame) -> DataFrame:
    """Per corpus, the connected clusters of words linked by top pairs.

    Columns: corpus, word, component (smallest word of the cluster), size.
    The ranking is checkpointed once, so the propagation rounds do not
    recompute it.
    """
    ensure_checkpoint_dir(top.sparkSession)
    top = top.select("corpus", "w1", "w2").checkpoint()
    nodes = (
        top.select("corpus", F.col("w1").alias("node"))
        .unionByName(top.select("corpus", F.col("w2").alias("node")))
        .distinct()
    )
    edges = top.select("corpus", F.col("w1").alias("src"), F.col("w2").alias("dst"))
    labels = connected_components(nodes, edges, ["corpus"])
    sizes = labels.groupBy("corpus", "component").agg(F.count("*").alias("size"))
    return labels.join(sizes, ["corpus", "component"]).select(
        "corpus", F.col("node").alias("word"), "component", "size"
    )


def collocation_word_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of words connected through the top collocations of any decade."""
    return word_components(collocations_by_decade(spark, data_dir))


def communities(top: DataFrame) -> DataFrame:
    """Communities of the words in ``top``, a ranking per corpus and decade.

    See :func:`word_communities`.  The ranking's length bounds what one task holds.
    """
    ensure_checkpoint_dir(top.sparkSession)
    top = top.select("corpus", "w1", "w2").checkpoint()
    nodes = top.select("corpus", F.explode(F.array("w1", "w2")).alias("node")).distinct()
    edges = top.select("corpus", F.col("w1").alias("src"), F.col("w2").alias("dst"), F.lit(1).alias("weight"))
    found = modular_communities(nodes, edges, "corpus").checkpoint()
    sizes = found.groupBy("corpus", "community").agg(F.count("*").alias("size"))
    return found.join(sizes, ["corpus", "community"]).select("corpus", F.col("node").alias("word"), "community", "size")


def word_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes among the words of top collocations, where plain clusters run together.

    Two words are linked as strongly as the number of decades and orders in which they are
    a top pair.  Words of one community have more links among them than chance would give;
    moving a word or merging two communities would make the division worse.
    Columns: corpus, word, community (its smallest word), size.
    """
    return communities(collocations_by_decade(spark, data_dir))
