"""The collocation flow on small inputs written for the test.

Unigram and bigram records, stop lists and expected scores are made up for
the test; the expected values follow from the scoring rules by hand.
"""

import pytest
from pyspark.sql import functions as F

from collocate.operators import association, counts
from collocate.plans.collocations import BY_DECADE, NgramInputs, ranked, scored_pairs, slice_counts
from collocate.sources import records
from collocate.sources.stoplists import EmptyStopListError, require_words, stop_words_from_lines
from helpers import raw_records
from test_records import UNIGRAM_ACCEPTED

BIGRAMS_BY_STEP = {
    "kept": [
        "new york\t1990\t20\t3", " new  york \t 1999 \t 10 ", "world war\t1995\t25",
        "war world\t1995\t25", "The war\t1991\t8", "The world\t1994\t1", "new world\t1993\t3",
        "תל אביב\t2001\t10",
    ],
    "parse": ["", "one\t1990\t5", "a b c\t1990\t5", "new york 1990 5", "new york\t1990\tx"],
    "stop": ["the war\t1991\t15", "תל של\t2001\t2", "war .\t1991\t4"],
    "no_w1": ["ghost war\t1990\t2", "minus plus\t1965\t1"],
    "no_w2": ["new ghost\t1990\t2"],
    "no_total": ["zero zero\t1975\t0"],
    "negative_cell": ["rare war\t1990\t25", "solo solo\t1985\t2"],
}
STOP_LINES = {
    "first.txt": ["# comment", "the", "", "  of\t", "the"],
    "second.txt": ["של", ".", "\"", "of", "  # indented comment"],
}
EXPECTED = [
    (1990, "new", "york", 157.615225, 30, 50, 40, 1000, 1),
    (1990, "war", "world", 84.84796, 25, 50, 60, 1000, 2),
    (1990, "world", "war", 84.84796, 25, 60, 50, 1000, 3),
    (1990, "The", "world", 4.924146, 1, 80, 60, 1000, 4),
    (1990, "The", "war", 3.681324, 8, 80, 50, 1000, 5),
    (1990, "new", "world", 0.0, 3, 50, 60, 1000, 6),
    (2000, "תל", "אביב", 65.016595, 10, 10, 10, 100, 1),
]


def _stop(spark):
    rows = [(name, i, line) for name, lines in STOP_LINES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "list_name string, line_no int, line string")
    return require_words(stop_words_from_lines(lines))


def _inputs(spark):
    bigram_values = [v for vals in BIGRAMS_BY_STEP.values() for v in vals]
    uni = records.unigram_decades(records.parse_unigrams(raw_records(spark, UNIGRAM_ACCEPTED)))
    bi = records.bigram_decades(records.parse_bigrams(
        raw_records(spark, bigram_values, shard="eng-2gram-000001")))
    return NgramInputs(unigrams=uni, bigrams=bi, stop=_stop(spark))


def test_stop_words(spark):
    assert sorted(r.word for r in _stop(spark).collect()) == ["\"", ".", "of", "the", "של"]


def test_empty_stop_list_fails(spark):
    lines = spark.createDataFrame([("a", 1, "# only a comment"), ("a", 2, "  ")],
                                  "list_name string, line_no int, line string")
    with pytest.raises(EmptyStopListError):
        require_words(stop_words_from_lines(lines))


def test_word_counts_and_totals(spark):
    sc = slice_counts(_inputs(spark), BY_DECADE)
    totals = {r.decade: r.n for r in counts.slice_totals(sc.words, sc.group).collect()}
    assert totals == {1960: 6, 1970: 0, 1980: 5, 1990: 1000, 2000: 100}
    assert sc.words.count() == 15
    assert sc.words.filter((F.col("decade") == 1990) & (F.col("word") == "new")).first()["count"] == 50


def test_rows_left_after_each_step(spark):
    sc = slice_counts(_inputs(spark), BY_DECADE)
    assert sc.pairs.count() == 13
    outcomes = association.classify_pairs(sc.pairs, sc.words, counts.slice_totals(sc.words, sc.group), sc.group)
    got = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert got == {"no_w1": 1, "neg_w1": 1, "no_w2": 1, "no_total": 1, "negative_cell": 2, "scored": 7}


def test_expected_ranking(spark):
    top = ranked(slice_counts(_inputs(spark), BY_DECADE))
    got = sorted(
        (r.decade, r.w1, r.w2, round(r.llr, 6), r.c12, r.c1, r.c2, r.n, r["rank"])
        for r in top.collect()
    )
    assert got == sorted(EXPECTED)
    assert {r.corpus for r in top.collect()} == {"eng"}


def test_cut_inside_a_tie_orders_by_words(spark):
    top = ranked(slice_counts(_inputs(spark), BY_DECADE), k=2)
    got = sorted((r.decade, r.w1, r.w2, r["rank"]) for r in top.collect())
    assert got == [(1990, "new", "york", 1), (1990, "war", "world", 2), (2000, "תל", "אביב", 1)]


def test_top_k_is_prefix_of_top_k_plus_one(spark):
    sc = slice_counts(_inputs(spark), BY_DECADE)
    for k in range(1, 7):
        a = {(r.decade, r.w1, r.w2, r["rank"]) for r in ranked(sc, k).collect()}
        b = {(r.decade, r.w1, r.w2, r["rank"]) for r in ranked(sc, k + 1).collect()}
        assert a <= b


def test_partitioning_does_not_change_results(spark):
    inputs = _inputs(spark)
    spread_inputs = NgramInputs(inputs.unigrams.repartition(7), inputs.bigrams.repartition(5),
                                inputs.stop)
    a = sorted(tuple(r) for r in scored_pairs(slice_counts(inputs)).collect())
    b = sorted(tuple(r) for r in scored_pairs(slice_counts(spread_inputs)).collect())
    assert a == b
