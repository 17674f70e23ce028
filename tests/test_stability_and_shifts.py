"""Rankings without some shards, and verdicts that change over time.  All rows are made up."""

import os
import random

from pyspark.sql import functions as F

from collocate.operators.association import score
from collocate.plans import collocations, stability
from collocate.plans.judges import collocation_verdict_shifts, verdict_shifts
from helpers import RAW_SCHEMA, T0, as_rows


def test_each_group_is_left_out_in_turn(spark, scratch_dir):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    shards = {"eng": ["s1", "t1", "s2", "s3", ""], "one": ["only"]}
    unigrams = [(s, i, f"{w}\t{rng.choice([1990, 2001])}\t{rng.randrange(50, 90)}", c, T0) for c, names in shards.items() for s in names for i, w in enumerate(words * 2)]
    bigrams = [(s, i, f"{rng.choice(words)} {rng.choice(words)}\t{rng.choice([1990, 2001])}\t{rng.randrange(1, 9)}", c, T0) for c, names in shards.items() for s in names for i in range(25)]
    bigrams.append(("s9", 0, None, "eng", T0))  # a group without readable rows counts too
    stop = spark.createDataFrame([("w0",)], "word string")
    raw = [spark.createDataFrame(rows, RAW_SCHEMA).checkpoint() for rows in (unigrams, bigrams)]
    found = stability.ranked_without_groups(*raw, stop, k=10).checkpoint()
    for group in (stability.NONE_LEFT_OUT, "1", "2", "3", "", "9", "y"):
        folder = os.path.join(scratch_dir, group or "empty")
        for table, rows in zip(("unigram_records", "bigram_records"), raw):
            rows.filter(F.right("shard", F.lit(1)) != group).write.parquet(f"{folder}/{table}.parquet")
        spark.createDataFrame([("a", 1, "w0")], "list_name string, line_no int, line string").write.parquet(f"{folder}/stop_list_lines.parquet")
        own = found.filter(F.col("left_out") == group).drop("left_out")
        corpora = [r.corpus for r in own.select("corpus").distinct().collect()]
        plain = collocations.collocations_by_decade(spark, folder, k=10).filter(F.col("corpus").isin(corpora))
        assert as_rows(own.collect()) == as_rows(plain.collect())
        # Nothing is left of a corpus without its only group.
        assert sorted(corpora) == {stability.NONE_LEFT_OUT: ["eng", "one"], "y": []}.get(group, ["eng"])


def test_stability_of_the_small_folder(spark, small_dir):
    found = stability.collocation_stability(spark, small_dir)
    top = collocations.collocations_by_decade(spark, small_dir)
    assert as_rows(found.select("corpus", "decade", "w1", "w2", "rank", "llr").collect()) == as_rows(top.select("corpus", "decade", "w1", "w2", "rank", "llr").collect())
    assert found.filter("kept > groups or (kept = 0) != (worst_rank is null)").count() == 0


def test_verdicts_that_change(spark):
    chances = {1900: 0.9, 1910: 0.5, 1920: 0.2, 1930: 0.1, 1950: 0.8, None: 0.0}
    items = [("eng", d, "a", "b", q) for d, q in chances.items()] + [("heb", 1900, "a", "b", 0.1), ("eng", 1900, "a", "c", 0.1)]
    found = verdict_shifts(spark.createDataFrame(items, "corpus string, decade int, w1 string, w2 string, q double")).collect()
    assert sorted(tuple(r) for r in found) == [("eng", "a", "b", 1900, 1920, "became_bad", 0.9, 0.2), ("eng", "a", "b", 1930, 1950, "became_good", 0.1, 0.8)]


def test_shifts_carry_the_scores_of_both_decades(spark, scratch_dir):
    judged = "judgment_id bigint, corpus string, decade int, w1 string, w2 string, verdict string, judge string, judged_at timestamp"
    votes = [(10 * i + j, "eng", decade, "new", f"x{i}", verdict, f"judge{j}", T0) for i in range(12) for j in range(4) for decade, verdict in ((1990, "good"), (2000, "bad"))]
    tables = {
        "decade_judgments": (votes, judged),
        "pair_judgments": ([], judged.replace("decade int, ", "")),
        "unigram_records": ([("s", i, v, "eng", T0) for i, v in enumerate(["new\t1990\t30", "x1\t1990\t20", "z\t1995\t500"])], RAW_SCHEMA),
        "bigram_records": ([("s", 0, "new x1\t1990\t9", "eng", T0), ("s", 1, "new z\t1990\t9", "eng", T0)], RAW_SCHEMA),
        "stop_list_lines": ([("a", 1, "the")], "list_name string, line_no int, line string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = {r.w2: r for r in collocation_verdict_shifts(spark, scratch_dir).collect()}
    llr = score(spark.createDataFrame([(9, 30, 20, 550)], "c12 bigint, c1 bigint, c2 bigint, n bigint")).first().llr
    assert len(found) == 12 and {r.shift for r in found.values()} == {"became_bad"}
    assert [(r.llr_before, r.llr_after) for r in (found["x1"], found["x2"])] == [(llr, None), (None, None)]
