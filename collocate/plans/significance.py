"""Pairs whose association is statistically significant, at a fixed false discovery rate."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions.score import above_chance
from collocate.plans.collocations import BY_DECADE, score_all_pairs
from collocate.session import ensure_checkpoint_dir

FALSE_DISCOVERIES = 0.05
# Scores from here on have a p-value of zero in double precision.
CERTAIN = 1500.0
BANDS_PER_POINT = 16


def _chance(llr: pd.Series) -> pd.Series:
    return llr.map(lambda x: math.erfc(math.sqrt(max(x, 0.0) / 2)))


def score_cutoffs(scored: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``corpus, decade, cutoff``: the lowest significant llr (Benjamini-Hochberg rule).

    A score's rank is the number of pairs in higher bands of scores plus its rank in its
    own band, so no task sorts a whole decade.  Scores with a p-value above ``rate``
    can't qualify and are only counted; p-values are taken once per distinct score.
    """
    p_value = F.pandas_udf(_chance, "double")
    tested = scored.groupBy(*BY_DECADE).agg(F.count("*").alias("tested"))
    levels = scored.groupBy(*BY_DECADE, F.least("llr", F.lit(CERTAIN)).alias("level")).agg(F.count("*").alias("pairs"))
    levels = levels.withColumn("p", p_value("level")).filter(F.col("p") <= rate)
    levels = levels.withColumn("band", F.floor(F.col("level") * BANDS_PER_POINT))
    higher = Window.partitionBy(*BY_DECADE).orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = levels.groupBy(*BY_DECADE, "band").agg(F.sum("pairs").alias("pairs"))
    bands = bands.select(*BY_DECADE, "band", F.coalesce(F.sum("pairs").over(higher), F.lit(0)).alias("above"))
    within = Window.partitionBy(*BY_DECADE, "band").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    ranks = levels.withColumn("rank", F.sum("pairs").over(within)).join(bands, [*BY_DECADE, "band"]).join(tested, list(BY_DECADE))
    passed = ranks.filter(F.col("p") <= rate * (F.col("rank") + F.col("above")) / F.col("tested"))
    return passed.groupBy(*BY_DECADE).agg(F.min("level").alias("cutoff"))


def significant_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every significant pair per corpus and decade, with false discoveries held to 5 %.

    ``expected`` is the count that chance would give; ``attracts`` tells whether the pair
    is more frequent than that.  Columns: corpus, decade, w1, w2, llr, c12, expected,
    attracts.
    """
    ensure_checkpoint_dir(spark)
    scored = score_all_pairs(spark, data_dir).checkpoint()
    found = scored.join(score_cutoffs(scored), list(BY_DECADE)).filter(F.col("llr") >= F.col("cutoff"))
    expected = F.col("c1").cast("double") * F.col("c2") / F.col("n")
    return found.select(*BY_DECADE, "w1", "w2", "llr", "c12", expected.alias("expected"),
                        above_chance("c12", "c1", "c2", "n").alias("attracts"))
