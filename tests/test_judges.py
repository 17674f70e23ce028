"""Trust in judges.  All judges, pairs and verdicts are made up."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest

from collocate.plans.judges import counted_votes, judge_reliability, reliability

SCHEMA = "judgment_id bigint, corpus string, decade int, w1 string, w2 string, verdict string, judge string, judged_at timestamp"


def plain_reliability(votes):
    """``votes``: (item, judge) -> good."""
    items, judges = defaultdict(dict), defaultdict(dict)
    for (item, judge), good in votes.items():
        items[item][judge] = judges[judge][item] = good
    q = {i: sum(v.values()) / len(v) for i, v in items.items()}
    while True:
        g = sum(q.values()) / len(q)
        hit = {j: (1 + sum(q[i] for i in v if v[i])) / (2 + sum(q[i] for i in v)) for j, v in judges.items()}
        reject = {j: (1 + sum(1 - q[i] for i in v if not v[i])) / (2 + sum(1 - q[i] for i in v)) for j, v in judges.items()}
        new = {}
        for i, v in items.items():
            good = g * math.prod(hit[j] if said else 1 - hit[j] for j, said in v.items())
            bad = (1 - g) * math.prod(1 - reject[j] if said else reject[j] for j, said in v.items())
            new[i] = good / (good + bad)
        moved = max(abs(new[i] - q[i]) for i in q)
        q = new
        if moved <= 1e-9:
            return {j: (len(judges[j]), hit[j], reject[j]) for j in judges}, q


def test_equals_plain_rounds_and_finds_the_guesser(spark):
    rng, start = random.Random(8), dt.datetime(2026, 1, 1)
    skill = {"sure": 0.95, "fair": 0.8, "also fair": 0.8, "guesser": 0.5}
    rows = []
    for i in range(400):
        truth = rng.random() < 0.6
        for judge in rng.sample(sorted(skill), 3):
            said = truth if rng.random() < skill[judge] else not truth
            item = ("eng", None if i % 3 else 1900, f"w{i}", "x")
            if i % 7 == 0:  # changed their mind, and typed with blanks
                rows.append((2 * len(rows), item[0], item[1], item[2] + "\t", " x", "bad" if said else "good", judge, start))
            rows.append((2 * len(rows) + 1, *item, "good" if said else "bad", judge, start))
        rows.append((2 * len(rows), "eng", None, f"w{i}", "x", None, "undecided", start))
    votes = counted_votes(spark.createDataFrame(rows, SCHEMA))
    judges, items = reliability(votes)
    expected, chances = plain_reliability({((r.corpus, r.decade, r.w1, r.w2), r.judge): r.good for r in votes.collect()})
    found = {r.judge: (r.votes, r.hit, r.reject) for r in judges.collect()}
    assert set(found) == set(expected) == set(skill)
    for judge, (n, hit, reject) in expected.items():
        assert found[judge] == (n, pytest.approx(hit, abs=1e-7), pytest.approx(reject, abs=1e-7))
    assert {(r.corpus, r.decade, r.w1, r.w2): pytest.approx(r.q, abs=1e-7) for r in items.collect()} == chances
    assert found["guesser"][1] < 0.7 < found["sure"][1]


def test_no_votes(spark):
    judges, items = reliability(counted_votes(spark.createDataFrame([], SCHEMA)))
    assert judges.collect() == items.collect() == []


def test_job_writes_weighted_verdicts(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "verdicts")
    judges = judge_reliability(spark, small_dir, path).collect()
    verdicts = spark.read.parquet(path)
    assert judges and all(0 < r.hit < 1 and 0 < r.reject < 1 for r in judges)
    assert verdicts.filter("q between 0 and 1").count() == verdicts.count() > 0
