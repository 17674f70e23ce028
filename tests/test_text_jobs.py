"""Joined collocations, surprise of lines and record files.  All texts are made up."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from collocate.plans.collocations import collocations_from_record_files
from collocate.plans.joined_text import best_places, join_collocations_in_files, with_joined_pairs
from collocate.plans.line_surprise import surprise_of_lines
from collocate.sources.records import parse_bigrams, parse_unigrams


def test_best_places_equal_trying_all_choices():
    rng = random.Random(3)
    for _ in range(400):
        positions = sorted(rng.sample(range(1, 12), rng.randrange(8)))
        scores = [rng.randrange(4) for _ in positions]
        free = [c for n in range(len(positions) + 1) for c in combinations(range(len(positions)), n) if all(positions[b] - positions[a] > 1 for a, b in zip(c, c[1:]))]
        best = max(sum(scores[i] for i in c) for c in free)
        assert best_places(positions, scores) == min([positions[i] for i in c] for c in free if sum(scores[i] for i in c) == best)


def test_pairs_are_joined_in_lines(spark):
    known = spark.createDataFrame([("a", "b", 2.0), ("b", "c", 3.0), ("c", "d", 2.0), ("x", "x", 1.0)], "w1 string, w2 string, best_llr double")
    lines = {"a b c": "a b_c", "a b c d": "a_b c_d", " x  x x\t": " x_x x", "": "", "  ": "", "a, b": "a, b", "y a b z b c": "y a_b z b_c"}
    found = with_joined_pairs(spark.createDataFrame([("t", "\r\n".join(lines)), ("empty", "")], "path string, body string"), known)
    found = sorted(tuple(r) for r in found.collect())
    assert found == [("t", i + 1, line, line.count("_")) for i, line in enumerate(lines.values())]


def test_joined_files_keep_their_paths(spark, small_dir, scratch_dir):
    lines = join_collocations_in_files(spark, small_dir, scratch_dir).orderBy("path", "line_no").collect()
    expected = {r.path: "" for r in spark.read.parquet(os.path.join(small_dir, "text_files.parquet")).collect()}
    for r in lines:
        expected[r.path] += r.line + "\n"
    written = [os.path.relpath(os.path.join(at, f), scratch_dir) for at, _, files in os.walk(scratch_dir) for f in files if not f.endswith(".crc")]
    assert sorted(written) == sorted(expected)
    for path, text in expected.items():
        with open(os.path.join(scratch_dir, path), encoding="utf-8", newline="") as file:
            assert file.read() == text


def test_surprise_equals_plain_sums(spark):
    rng = random.Random(5)
    counts = {("eng", f"w{min(rng.randrange(9), rng.randrange(9))}", f"w{rng.randrange(9)}"): rng.choice([1, 1, 2, 3, 9]) for _ in range(50)}
    counts |= {("heb", "w1", "w2"): 5, ("heb", "w1", "w3"): 5}  # nothing was counted once, so nothing is spared for unseen pairs
    lines = [[f"w{rng.randrange(11)}" for _ in range(rng.randrange(7))] for _ in range(60)] + [["w3", "w1", "w2"]]
    rows = spark.createDataFrame([("t", i, words) for i, words in enumerate(lines)], "path string, line_no bigint, words array<string>")
    known = spark.createDataFrame([(*k, c) for k, c in counts.items()], "corpus string, w1 string, w2 string, c12 bigint")
    found = {(r.corpus, r.line_no): (r.tokens, r.unknown, r.surprise) for r in surprise_of_lines(rows, known).collect()}
    expected = {}
    for corpus in ("eng", "heb"):
        own = {k[1:]: c for k, c in counts.items() if k[0] == corpus}
        after, before = defaultdict(list), Counter(b for _, b in own)
        for (a, _), c in own.items():
            after[a].append(c)
        once, twice = (sum(c == n for c in own.values()) for n in (1, 2))
        spare = once / (once + 2 * twice) if once + twice else 0
        for i, words in enumerate(lines):
            chances = []
            for a, b in zip([None, *words], words):
                alone = before.get(b, 1) / len(own)
                chances.append((max(own.get((a, b), 0) - spare, 0) + spare * len(after[a]) * alone) / sum(after[a]) if a in after and after[a] else alone)
            if words:
                surprise = -sum(map(math.log2, chances)) / len(words) if min(chances) > 0 else None
                expected[corpus, i] = (len(words), sum(b not in before for b in words), surprise and pytest.approx(surprise))
    assert found == expected and any(v[2] is None for v in found.values())
