"""The counts that a judge could have seen when they judged a word pair.

Deliveries and corrections keep changing the counts, so today's counts say little about
why a verdict was given earlier.  Only the moments of judgments matter here: each delivery
falls into the stretch of time that ends with the first judgment that knows it.  A record
then adds its count where a version of it becomes known and takes it back where a later
version replaces it, and a running sum over the stretches gives the counts at each judgment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.operators.joins import bounded_broadcast
from collocate.plans.judgments import strip_ws
from collocate.sources import records
from collocate.tables import PAIR_JUDGMENTS, read_table

JUDGMENT = ["judgment_id", "corpus", "w1", "w2", "judged_at"]
SUMS = ["c12", "c1", "c2", "n"]


def _stretches(judgments: DataFrame) -> Bucketizer:
    """Gives each time, in microseconds, the number of the first judgment time not before it."""
    times = sorted(r[0] for r in judgments.select(F.unix_micros("judged_at")).distinct().collect())
    return Bucketizer(splits=[float("-inf"), *(t + 1.0 for t in times or [0]), float("inf")], inputCol="_micros", outputCol="stretch")


def _placed(rows: DataFrame, time: str, stretches: Bucketizer) -> DataFrame:
    return stretches.transform(rows.withColumn("_micros", F.unix_micros(time).cast("double"))).drop("_micros")


def _known_versions(raw: DataFrame, stretches: Bucketizer) -> DataFrame:
    """The version of each record at the end of every stretch that delivered one.

    ``replaced`` is the stretch of the record's next version, null for the last.
    """
    known = records.latest_versions(_placed(raw, "delivered_at", stretches), ["stretch"])
    return known.withColumn("replaced", F.lead("stretch").over(Window.partitionBy("shard", "rec_key").orderBy("stretch")))


def _changes(parsed: DataFrame, terms: Sequence[Column], asked: DataFrame) -> DataFrame:
    """``term, stretch, count``: how far the counts of the ``asked`` terms change in each stretch."""
    # Decimals hold every sum of 64-bit counts and the negative of each.
    count = F.col("count").cast("decimal(28,0)")
    steps = F.array(F.struct("stretch", count.alias("count")), F.struct(F.col("replaced").alias("stretch"), (-count).alias("count")))
    steps = parsed.filter(F.col("outcome") == records.OUTCOME_OK).select(F.array(*terms).alias("terms"), F.inline(steps))
    changes = steps.filter("stretch is not null").select(F.explode("terms").alias("term"), "stretch", "count")
    return changes.join(asked, "term", "left_semi").groupBy("term", "stretch").agg(F.sum("count").alias("count"))


def known_counts(judgments: DataFrame, raw_unigrams: DataFrame, raw_bigrams: DataFrame) -> DataFrame:
    """Each judgment with ``c12, c1, c2, n`` of its pair as they stood at ``judged_at``.

    ``judgments``: judgment_id, corpus, w1, w2, judged_at.  They are made by hand, so their
    times fit into memory, and so do the judgments of one corpus into a task; records are
    only ever summed.  See :func:`counts_known_at_judgment`.
    """
    stretches = _stretches(judgments)
    pair, first, second, total = F.array("corpus", "w1", "w2"), F.array("corpus", "w1"), F.array("corpus", "w2"), F.array("corpus")
    asks = _placed(judgments.select(JUDGMENT), "judged_at", stretches).select(*JUDGMENT, "stretch", F.posexplode(F.array(pair, first, second, total)).alias("which", "term"))
    asked = bounded_broadcast(asks.select("term").distinct())
    keep = ["stretch", "replaced"]
    unigrams = records.classify_unigrams(_known_versions(raw_unigrams, stretches), keep)
    bigrams = records.classify_bigrams(_known_versions(raw_bigrams, stretches), keep)
    changes = _changes(unigrams, [F.array("corpus", "word"), total], asked).unionByName(_changes(bigrams, [pair], asked))
    so_far = Window.partitionBy("term").orderBy("stretch").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = changes.unionByName(asks, allowMissingColumns=True).withColumn("known", F.coalesce(F.sum("count").over(so_far), F.lit(0)))
    sums = [F.max(F.when(F.col("which") == i, F.col("known"))).cast("bigint").alias(name) for i, name in enumerate(SUMS)]
    return known.filter("which is not null").groupBy(*JUDGMENT).agg(*sums)


def counts_known_at_judgment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hand judgment, the pair's counts over all years as they stood at that moment.

    Each record counts once, in the latest version delivered by then; a version that does
    not parse counts nothing, and later corrections do not show.  Stop words count.  What no
    record names has count 0.  Columns: judgment_id, corpus, w1, w2, judged_at, c12, c1, c2, n.
    """
    judgments = read_table(spark, data_dir, PAIR_JUDGMENTS).withColumns({w: strip_ws(w) for w in ("w1", "w2")})
    return known_counts(judgments, records.raw_unigrams(spark, data_dir), records.raw_bigrams(spark, data_dir))
