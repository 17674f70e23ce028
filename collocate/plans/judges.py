"""How far each judge of word pairs can be trusted, and verdicts weighted by it.

No pair comes with a right answer.  But judges who are often right agree with each other,
so trust and verdicts are learnt together by expectation maximisation: verdicts weighted by
trust give each pair's chance of being good, and these chances show how often each judge
calls good pairs good and bad pairs bad (Dawid and Skene, "Maximum Likelihood Estimation of
Observer Error-Rates Using the EM Algorithm", Applied Statistics 28(1), 1979).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.operators.joins import bounded_broadcast
from collocate.plans.collocations import BY_DECADE, ngram_inputs, scored_pairs, slice_counts
from collocate.plans.judgments import BAD, GOOD, strip_ws
from collocate.session import checkpoint_root, ensure_checkpoint_dir
from collocate.tables import DECADE_JUDGMENTS, PAIR_JUDGMENTS, read_table

ITEM = ["corpus", "decade", "w1", "w2"]
SETTLED = 1e-9
SURELY_GOOD, SURELY_BAD = 0.8, 0.2


def all_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgments of whole corpora, with a null decade, and of single decades."""
    whole = read_table(spark, data_dir, PAIR_JUDGMENTS).withColumn("decade", F.lit(None).cast("int"))
    columns = ["judgment_id", *ITEM, "verdict", "judge", "judged_at"]
    return whole.select(columns).unionByName(read_table(spark, data_dir, DECADE_JUDGMENTS).select(columns))


def counted_votes(judgments: DataFrame) -> DataFrame:
    """Each judge's last vote on each item: ``corpus, decade, w1, w2, judge, good``.

    Undecided judgments are no votes.  Of votes at one time the highest ``judgment_id`` counts.
    """
    votes = judgments.filter(F.col("verdict").isin(GOOD, BAD))
    last = F.max(F.struct("judged_at", "judgment_id", (F.col("verdict") == GOOD).alias("good"))).alias("last")
    return votes.groupBy("corpus", "decade", strip_ws("w1").alias("w1"), strip_ws("w2").alias("w2"), "judge").agg(last).select(*ITEM, "judge", "last.good")


def _chances(votes: pd.Series, good: pd.Series, trust: tuple[np.ndarray, np.ndarray, float] | None) -> tuple[np.ndarray, ...]:
    """Judge and vote of every vote, each item's first vote, and its chance of being good."""
    starts = np.append(0, votes.str.len().cumsum()[:-1]).astype(np.int64)
    judge, said = np.concatenate(votes.to_numpy()), np.concatenate(good.to_numpy())
    if trust is None:
        return judge, said, starts, np.add.reduceat(said.astype(float), starts) / votes.str.len().to_numpy()
    hit, reject, share = trust
    with np.errstate(divide="ignore", over="ignore"):
        if_good = np.log(np.where(said, hit[judge], 1 - hit[judge]))
        if_bad = np.log(np.where(said, 1 - reject[judge], reject[judge]))
        odds = np.log(1 - share) - np.log(share) + np.add.reduceat(if_bad - if_good, starts)
        return judge, said, starts, 1 / (1 + np.exp(odds))


def reliability(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trust in each judge, and the items with ``q``, their chance of being good.

    ``votes`` as from :func:`counted_votes`.  Every round reads the items once and brings
    back three sums per judge, so only numbers of judges, who are people, are held together.
    """
    spark = votes.sparkSession
    ensure_checkpoint_dir(spark)
    names = [r.judge for r in votes.select("judge").distinct().orderBy("judge").collect()]
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(names)), "number int, judge string"))
    items = votes.join(numbers, "judge").groupBy(*ITEM).agg(F.collect_list(F.struct("number", "good")).alias("votes"))
    items = items.select(*ITEM, F.col("votes.number").alias("judges"), F.col("votes.good").alias("good")).checkpoint()

    def sums(trust, before) -> pd.DataFrame:
        """Per judge the summed chances; at number -1 those of all items, and the largest move."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    judge, said, starts, q = _chances(batch["judges"], batch["good"], trust)
                    moved = 1.0 if trust is None else np.abs(q - _chances(batch["judges"], batch["good"], before)[3]).max()
                    each = np.repeat(q, np.diff(np.append(starts, len(judge))))
                    columns = [np.bincount(judge, x, len(names)) for x in (np.ones(len(judge)), each, each * said, (1 - each) * ~said)]
                    yield pd.DataFrame({"number": np.append(np.arange(len(names)), -1), "votes": np.append(columns[0], len(q)), "q": np.append(columns[1], q.sum()), "right_good": np.append(columns[2], 0), "right_bad": np.append(columns[3], 0), "moved": moved})

        parts = items.select("judges", "good").mapInPandas(add, "number int, votes double, q double, right_good double, right_bad double, moved double")
        return parts.groupBy("number").agg(*(F.sum(c).alias(c) for c in ("votes", "q", "right_good", "right_bad")), F.max("moved").alias("moved")).toPandas().set_index("number").sort_index()

    trust = before = None
    table = pd.DataFrame()
    while names:
        found = sums(trust, before)
        if trust is not None and found["moved"].max() <= SETTLED:
            break
        table, everything = found.drop(-1), found.loc[-1]
        hit = (1 + table["right_good"]) / (2 + table["q"])
        reject = (1 + table["right_bad"]) / (2 + table["votes"] - table["q"])
        trust, before = (hit.to_numpy(), reject.to_numpy(), everything["q"] / everything["votes"]), trust

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[ITEM].assign(q=_chances(batch["judges"], batch["good"], trust)[3] if len(batch) else [])

    rows = [(name, int(table["votes"][i]), float(trust[0][i]), float(trust[1][i])) for i, name in enumerate(names)]
    judges = spark.createDataFrame(rows, "judge string, votes bigint, hit double, reject double")
    return judges, items.mapInPandas(judged, "corpus string, decade int, w1 string, w2 string, q double")


def judge_reliability(spark: SparkSession, data_dir: str, verdicts: str | None = None) -> DataFrame:
    """Per judge, how often good pairs are called good (``hit``) and bad ones bad (``reject``).

    Judgments of whole corpora and of single decades count alike.  The weighted verdicts,
    every item with its chance ``q`` of being good, are written to the folder ``verdicts``,
    by default a new one under ``spark.checkpoint.dir``.  Columns: judge, votes, hit, reject.
    """
    judges, items = reliability(counted_votes(all_judgments(spark, data_dir)))
    items.write.parquet(verdicts or f"{checkpoint_root(spark)}/weighted-verdicts-{uuid.uuid4().hex}")
    return judges


def verdict_shifts(items: DataFrame) -> DataFrame:
    """Neighbouring judged decades of a pair in which its verdict changes.

    ``items`` as from :func:`reliability`.  A pair is good in a decade from a chance of
    ``SURELY_GOOD`` on, bad up to ``SURELY_BAD``; decades in between, and judgments of no
    single decade, are left out.  Columns: corpus, w1, w2, decade_before, decade_after,
    shift, q_before, q_after.
    """
    clear = items.filter(F.col("decade").isNotNull() & ((F.col("q") >= SURELY_GOOD) | (F.col("q") <= SURELY_BAD)))
    clear = clear.withColumn("good", F.col("q") >= SURELY_GOOD)
    over_time = Window.partitionBy("corpus", "w1", "w2").orderBy("decade")
    steps = clear.select("*", F.lag(F.struct("decade", "q", "good")).over(over_time).alias("before"))
    return steps.filter(F.col("good") != F.col("before.good")).select(
        "corpus", "w1", "w2", F.col("before.decade").alias("decade_before"), F.col("decade").alias("decade_after"),
        F.when(F.col("good"), "became_good").otherwise("became_bad").alias("shift"), F.col("before.q").alias("q_before"), F.col("q").alias("q_after"))


def collocation_verdict_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that are good in one decade and bad in the next judged one, or the reverse.

    Verdicts are weighted by trust in the judges.  ``llr_before`` and ``llr_after`` are the
    pair's scores in the two decades, null where it has none.  Only records of shifting pairs are summed
    and scored.  Columns: corpus, w1, w2, decade_before, decade_after, shift, q_before,
    q_after, llr_before, llr_after.
    """
    shifts = verdict_shifts(reliability(counted_votes(all_judgments(spark, data_dir)))[1]).checkpoint()
    decades = F.explode(F.array("decade_before", "decade_after")).alias("decade")
    wanted = bounded_broadcast(shifts.select("corpus", decades, "w1", "w2").distinct())
    inputs = ngram_inputs(spark, data_dir)
    counts = slice_counts(replace(inputs, bigrams=inputs.bigrams.join(wanted, ITEM, "left_semi")), BY_DECADE)
    scores = scored_pairs(counts).select(*ITEM, "llr").checkpoint()
    for side in ("before", "after"):
        own = scores.withColumnsRenamed({"decade": f"decade_{side}", "llr": f"llr_{side}"})
        shifts = shifts.join(own, ["corpus", "w1", "w2", f"decade_{side}"], "left")
    return shifts.select("corpus", "w1", "w2", "decade_before", "decade_after", "shift", "q_before", "q_after", "llr_before", "llr_after")
