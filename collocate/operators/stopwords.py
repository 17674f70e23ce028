"""Stop-word removal for word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def drop_stopword_pairs(pairs: DataFrame, stop: DataFrame) -> DataFrame:
    """Remove every pair whose ``w1`` or ``w2`` equals a stop word exactly.

    Two left-anti joins against the stop set, which the caller has checked
    and marked for broadcast (see ``require_words``): no shuffle of the
    pairs, and the filter runs before any aggregation.
    """
    side = stop.select("word")
    return (
        pairs.join(side.withColumnRenamed("word", "w1"), "w1", "left_anti")
        .join(side.withColumnRenamed("word", "w2"), "w2", "left_anti")
        .select(*pairs.columns)
    )


def is_stopword_pair(pairs: DataFrame, stop: DataFrame) -> DataFrame:
    """``pairs`` with a boolean ``stopped``: w1 or w2 is a stop word."""
    side = stop.select("word")
    s1 = side.select(F.col("word").alias("w1"), F.lit(True).alias("_s1"))
    s2 = side.select(F.col("word").alias("w2"), F.lit(True).alias("_s2"))
    return (
        pairs.join(s1, "w1", "left")
        .join(s2, "w2", "left")
        .withColumn("stopped", F.coalesce(F.col("_s1"), F.lit(False)) | F.coalesce(F.col("_s2"), F.lit(False)))
        .select(*pairs.columns, "stopped")
    )
