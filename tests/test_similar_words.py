"""Similar words where some neighbours are too common to propose pairs.  All rows are made up."""

import random
from collections import defaultdict

import pytest

from collocate.plans.similar_words import nearest_words


def test_widely_shared_neighbours_still_count(spark):
    rng = random.Random(9)
    profiles = {}
    for word in range(60):
        theme = word % 6
        entries = {("after", ","): 0.2} | {("after", f"t{theme}-{i}"): rng.uniform(1, 3) for i in rng.sample(range(8), 5)}
        length = sum(x * x for x in entries.values()) ** 0.5
        profiles[f"w{word:02}"] = {k: x / length for k, x in entries.items()}
    rows = [("eng", w, *k, x) for w, own in profiles.items() for k, x in own.items()]
    entries = spark.createDataFrame(rows, "corpus string, word string, side string, partner string, weight double")
    found = defaultdict(list)
    for r in nearest_words(entries, k=4, widely=20).orderBy("word", "rank").collect():
        found[r.word].append((r.neighbour, r.similarity))
    for word, own in profiles.items():
        exact = sorted((-round(sum(x * other.get(k, 0) for k, x in own.items()), 12), n) for n, other in profiles.items() if n != word)[:4]
        assert [n for n, _ in found[word]] == [n for _, n in exact]
        assert [s for _, s in found[word]] == [pytest.approx(-s) for s, _ in exact]


def test_blocks_give_the_same_words_and_store_no_pairs(spark):
    rng = random.Random(4)
    rows = [("eng", f"w{word:03}", "after", f"p{i}", rng.uniform(0.1, 1)) for word in range(240) for i in rng.sample(range(60), 20)]
    entries = spark.createDataFrame(rows, "corpus string, word string, side string, partner string, weight double")
    one, many = (nearest_words(entries, k=5, block=block) for block in (10**9, 500))
    first, second = ({(r.word, r.neighbour): r.similarity for r in found.collect()} for found in (one, many))
    assert len(first) == 240 * 5 and first == second
    assert "Join" not in one._jdf.queryExecution().executedPlan().toString()
