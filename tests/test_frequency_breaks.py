"""Breaks in word use against plain search.  All counts are made up."""

import math
from itertools import combinations

import numpy as np

from collocate.plans.frequency_breaks import frequency_breaks, level_starts, word_frequency_breaks


def plain_cost(k, n, starts):
    f = [a / b for a, b in zip(k, n, strict=True)]
    v = sum((y - x) ** 2 / (1 / a + 1 / b) for x, y, a, b in zip(f, f[1:], n, n[1:])) / (len(n) - 1)
    cost = 3 * v * math.log(len(n)) * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], len(n)], strict=True):
        r = sum(k[a:b]) / sum(n[a:b])
        cost += sum(m * (x - r) ** 2 for m, x in zip(n[a:b], f[a:b], strict=True))
    return cost


def test_cheapest_division_of_all():
    rng = np.random.default_rng(7)
    years, shortest = 16, 3
    n = rng.integers(50, 5000, years).astype(float)
    level = np.repeat(rng.random((60, 4)), 4, axis=1) ** 3
    k = rng.poisson(level * n * rng.choice([0.001, 0.02, 0.3], (60, 1))).astype(float)
    divisions = [(0, *c) for size in range(5) for c in combinations(range(shortest, years - shortest + 1), size) if all(b - a >= shortest for a, b in zip(c, c[1:]))]
    broken = 0
    for row, starts in zip(k, level_starts(k, n, shortest), strict=True):
        best = min(plain_cost(row, n, d) for d in divisions)
        assert tuple(starts) in divisions and math.isclose(plain_cost(row, n, starts), best, rel_tol=1e-9, abs_tol=1e-9)
        broken += len(starts) > 1
    assert 5 < broken < 60


def test_levels_of_words(spark):
    rows = [("eng", "filler", y, 10_000) for y in range(1900, 1950)] + [("eng", "filler", y, -5) for y in (1800, 2100)]
    rows += [("eng", "late", y, 100 + y % 3) for y in range(1930, 1950)] + [("eng", "steady", y, 10) for y in range(1900, 1950)]
    rows += [("eng", "late", 1940, 7), ("eng", "late", 1800, 3), ("new", "late", 1950, 9), ("new", "other", 1951, 9)]
    found = frequency_breaks(spark.createDataFrame(rows, "corpus string, word string, year int, count bigint"))
    late = [r for r in found.collect() if r.word == "late"]
    assert [(r.corpus, r.year) for r in late] == [("eng", 1930)]
    assert late[0].per_million_before == 0 and 9900 < late[0].per_million_after < 10_100
    assert {r.corpus for r in found.collect()} == {"eng"}


def test_job_on_records(spark, small_dir):
    rows = word_frequency_breaks(spark, small_dir).collect()
    assert len({(r.corpus, r.word, r.year) for r in rows}) == len(rows) > 0
