"""Recurring phrases with gaps, against a search of every combination.  All lines are made up."""

import random
from collections import Counter
from itertools import combinations

from collocate.plans.gapped_phrases import gapped_phrases, recurring_phrases


def every_phrase(lines, stop, least, longest, gap):
    lines_with, adjacent = Counter(), Counter()
    for tokens in lines:
        seen = {}
        for size in range(2, longest + 1):
            for places in combinations(range(len(tokens)), size):
                steps = [b - a for a, b in zip(places, places[1:])]
                phrase = tuple(tokens[i] for i in places)
                if max(steps) <= gap + 1 and not stop & set(phrase):
                    seen[phrase] = seen.get(phrase, False) or max(steps) == 1
        lines_with.update(seen.keys())
        adjacent.update(p for p, close in seen.items() if close)
    return {(" ".join(p), len(p), n, adjacent[p]) for p, n in lines_with.items() if n >= least}


def _found(spark, lines, stop, **rules):
    rows = recurring_phrases(spark.createDataFrame([(t,) for t in lines], "tokens array<string>"), spark.createDataFrame([(w,) for w in stop], "word string"), **rules)
    return [tuple(r) for r in rows.collect()]


def test_equals_every_combination(spark):
    rng = random.Random(4)
    lines = [rng.choices(["make", "take", "a", "the", "decision", "hard", "Hard"], k=rng.randint(0, 11)) for _ in range(60)]
    lines += [["make"] * 9, ["the", "a"], []]
    for gap, share in ((3, 1000), (1, 8)):
        expected = every_phrase(lines, {"the", "a"}, max(5, -(-sum(map(bool, lines)) // share)), 4, gap)
        found = _found(spark, lines, ["the", "a"], longest=4, gap=gap, min_lines=5, min_share=share)
        assert len(found) == len(expected) and set(found) == expected
        assert any(words == 4 for _, words, _, _ in expected) or gap == 1


def test_long_line_of_one_word_and_no_lines(spark):
    assert set(_found(spark, [["la"] * 3000] * 2, [], min_lines=2)) == {(" ".join(["la"] * n), n, 2, 2) for n in (2, 3, 4, 5)}
    assert _found(spark, [], []) == []


def test_text_files(spark, mid_dir):
    rows = gapped_phrases(spark, mid_dir).collect()
    assert rows and len({r.phrase for r in rows}) == len(rows)
    assert all(r.adjacent_lines <= r.lines >= 10 and r.words == len(r.phrase.split(" ")) for r in rows)
