"""Record parsing: the accepted and rejected raw records of both tables.

The malformed records below are made up for the test: they exercise the
parse rules, not real deliveries.
"""

from collocate.sources import records
from helpers import raw_records

UNIGRAM_ACCEPTED = [
    "new\t1990\t30\t5", "new\t1999\t20\t4", "york\t1995\t+40", "world\t1991\t60\t9\t3",
    "war 1992 50", "the\t1990\t700", "The\t1990\t80", "rare\t1990\t20\t",
    "תל\t2000\t10", "אביב\t2009\t10", "של\t2005\t79", "\"\t2005\t1",
    "solo\t1985\t5", "zero\t1975\t0", "minus\t1965\t-3", "plus\t1965\t9",
]
UNIGRAM_DROPPED = {
    "": "fields", "short\t1990": "fields", "bad\t19x0\t5": "year", "bad\t1990\t5.0": "count",
    " lead\t1990\t5": "year", "big\t2147483648\t5": "year",
}

BIGRAM_KEPT = [
    "new york\t1990\t20\t3", " new  york \t 1999 \t 10 ", "world war\t1995\t25",
    "war world\t1995\t25", "The war\t1991\t8", "The world\t1994\t1", "new world\t1993\t3",
    "תל אביב\t2001\t10",
]
BIGRAM_DROPPED = {
    "": "fields", "one\t1990\t5": "words", "a b c\t1990\t5": "words",
    "new york 1990 5": "fields", "new york\t1990\tx": "count",
}


def test_unigram_parse(spark):
    raw = raw_records(spark, UNIGRAM_ACCEPTED + list(UNIGRAM_DROPPED))
    parsed = records.parse_unigrams(raw).collect()
    assert len(parsed) == len(UNIGRAM_ACCEPTED)
    by_key = {r.rec_key: r for r in parsed}
    assert (by_key[0].word, by_key[0].year, by_key[0]["count"]) == ("new", 1990, 30)
    assert by_key[2]["count"] == 40  # leading plus sign
    assert by_key[14]["count"] == -3  # negative counts stay


def test_unigram_quarantine_reasons(spark):
    raw = raw_records(spark, list(UNIGRAM_DROPPED) + [None])
    got = {r.value: r.outcome for r in records.classify_unigrams(raw).collect()}
    assert got.pop(None) == "null"
    assert got == UNIGRAM_DROPPED


def test_bigram_parse(spark):
    raw = raw_records(spark, BIGRAM_KEPT + list(BIGRAM_DROPPED), shard="eng-2gram-000001")
    parsed = records.parse_bigrams(raw).orderBy("rec_key").collect()
    assert len(parsed) == len(BIGRAM_KEPT)
    assert (parsed[1].w1, parsed[1].w2, parsed[1].year, parsed[1]["count"]) == ("new", "york", 1999, 10)


def test_bigram_quarantine_reasons(spark):
    raw = raw_records(spark, list(BIGRAM_DROPPED), shard="eng-2gram-000001")
    got = {r.value: r.outcome for r in records.classify_bigrams(raw).collect()}
    assert got == BIGRAM_DROPPED


def test_nbsp_is_not_white_space(spark):
    raw = raw_records(spark, ["a b\t1990\t5", "a\x0bb\t1990\t5"], shard="eng-2gram-000001")
    got = {r.rec_key: r.outcome for r in records.classify_bigrams(raw).collect()}
    assert got == {0: "words", 1: "ok"}


def test_decade_truncates_toward_zero(spark):
    raw = raw_records(spark, ["w\t-15\t1", "w\t1999\t1", "w\t-2147483648\t1"])
    got = sorted(r.decade for r in records.unigram_decades(records.parse_unigrams(raw)).collect())
    assert got == [-2147483640, -10, 1990]


def test_latest_versions_prefers_latest_then_smallest_value(spark):
    import datetime as dt

    t1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [
        ("s", 1, "b", "eng", t1), ("s", 1, "c", "eng", t2), ("s", 1, "a", "eng", t2),
        ("s", 2, None, "eng", t1), ("s", 2, "z", "eng", t1), ("s", 3, "x", "eng", t1),
        ("s", 3, "x", "eng", t1),
    ]
    raw = spark.createDataFrame(rows, "shard string, rec_key bigint, value string, corpus string, delivered_at timestamp")
    got = {r.rec_key: r.value for r in records.latest_versions(raw).collect()}
    assert got == {1: "a", 2: "z", 3: "x"}


def test_every_row_lands_once(spark, small_dir):
    raw = records.raw_bigrams(spark, small_dir)
    outcomes = records.classify_bigrams(raw).groupBy("outcome").count().collect()
    assert sum(r["count"] for r in outcomes) == raw.count()
