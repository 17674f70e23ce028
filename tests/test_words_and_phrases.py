"""Phrases, significance and file input on small made-up rows."""

import math
import os
import random

from collocate.plans.phrases import join_phrases, mark_pairs
from collocate.plans.significance import score_cutoffs
from collocate.sources.records import latest_versions
from collocate.sources.stoplists import stop_words_from_files

RANKED = "corpus string, decade int, w1 string, w2 string, rank int, llr double"


def test_fragments_join_into_the_longest_phrase(spark):
    pairs = [("a", "b", 1, 90.0), ("b", "c", 3, 70.0), ("c", "d", 2, 80.0),  # a b c d
             ("b", "x", 4, 60.0),  # a worse continuation of b
             ("x", "x", 5, 50.0), ("x", "y", 6, 40.0),  # one link is no longer phrase
             ("p", "q", 7, 30.0), ("q", "p", 8, 20.0)]  # a ring
    top = spark.createDataFrame([("eng", 1990, *p) for p in pairs], RANKED)
    assert [tuple(r) for r in join_phrases(top).collect()] == [("eng", 1990, "a b c d", 4, 1, 70.0)]
    assert join_phrases(top.limit(0)).collect() == []


def test_places_of_pairs_stay_within_lines(spark):
    files = spark.createDataFrame([("f", "a b c\na\nb c,\n\n a b"), ("empty", "")], "path string, body string")
    known = spark.createDataFrame([("a", "b", 1.5), ("b", "c", 2.5)], "w1 string, w2 string, best_llr double")
    places = {(r.path, r.line_no, r.pos, r.w1, r.best_llr) for r in mark_pairs(files, known).collect()}
    assert places == {("f", 1, 1, "a", 1.5), ("f", 1, 2, "b", 2.5), ("f", 5, 2, "a", 1.5)}


def _cutoff(scores, rate):
    """The Benjamini-Hochberg rule, pair by pair."""
    ordered = sorted(scores, reverse=True)
    passed = [x for x in ordered
              if math.erfc(math.sqrt(max(x, 0) / 2)) <= rate * sum(y >= x for y in ordered) / len(ordered)]
    return min(passed, default=None)


def test_cutoffs_follow_the_rule(spark):
    draw = random.Random(5)
    slices = {
        1900: [draw.gauss(0, 1) ** 2 for _ in range(300)],  # chance alone
        1910: [round(draw.gauss(0, 2.2) ** 2, 1) for _ in range(400)],  # many ties
        1920: [draw.expovariate(0.1) for _ in range(200)] + [1e6, 2e6, 2e6],
        1930: [4.0],
    }
    rows = [("eng", decade, x) for decade, scores in slices.items() for x in scores]
    found = score_cutoffs(spark.createDataFrame(rows, "corpus string, decade int, llr double"))
    want = {d: c for d, s in slices.items() if (c := _cutoff(s, 0.05)) is not None}
    assert {r.decade: r.cutoff for r in found.collect()} == want


def test_stop_list_files_keep_a_byte_order_mark(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stop.txt")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\ufeffthe\r\n# note\nof\n\nof\n")
    assert {r.word for r in stop_words_from_files(spark, [path]).collect()} == {"\ufeffthe", "of"}
