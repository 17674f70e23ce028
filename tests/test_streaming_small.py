"""Streaming and upsert jobs on a small folder built by the test.

The records are made up for the test, including the odd ones: a NULL value,
a malformed record, an exact repeat, a re-delivery with a corrected count
and a row delivered weeks late.
"""

import datetime as dt
import os

from collocate.plans import ingestion
from collocate.sources import records
from collocate.streaming import counts, ingest, upsert

SCHEMA = "shard string, rec_key bigint, value string, corpus string, delivered_at timestamp"
T0 = dt.datetime(2026, 2, 2, 12, 0, tzinfo=dt.timezone.utc)


def _day(n):
    return T0 + dt.timedelta(days=n)


UNIGRAMS = [
    ("eng-1gram-000001", 0, "new\t1990\t30\t5", "eng", _day(0)),
    ("eng-1gram-000001", 10, "york\t1995\t40", "eng", _day(0)),
    ("eng-1gram-000001", 20, "york\t1995\t40", "eng", _day(0)),       # exact repeat, other key
    ("eng-1gram-000001", 20, "york\t1995\t40", "eng", _day(0)),       # exact repeat, same key
    ("eng-1gram-000001", 30, None, "eng", _day(0)),                    # null value
    ("eng-1gram-000001", 40, "bad\t19x0\t5", "eng", _day(0)),         # malformed year
    ("eng-1gram-000002", 0, "war\t1991\t7", "eng", _day(1)),
    ("eng-1gram-000002", 0, "war\t1991\t9", "eng", _day(15)),         # corrected re-delivery
    ("heb-1gram-000001", 0, "של\t2005\t79", "heb", _day(2)),
    ("heb-1gram-000001", 5, "תל\t2001\t3", "heb", _day(40)),          # late row
    ("heb-1gram-000001", 9, "minus\t-15\t-3", "heb", _day(3)),        # negative year and count
]
BIGRAMS = [
    ("eng-2gram-000001", 0, "new york\t1990\t20", "eng", _day(0)),
    ("eng-2gram-000001", 1, "one\t1990\t5", "eng", _day(0)),          # one word
    ("eng-2gram-000001", 2, None, "eng", _day(1)),
]
TEXTS = [
    ("inbox/a/doc-1.txt", "to be  or\n\n to\tbe \n", _day(0)),
    ("inbox/a/doc-2.txt", "To be,", _day(5)),
    ("inbox/a/_SUCCESS", "", _day(5)),
]


def _folder(spark, scratch_dir):
    spark.createDataFrame(UNIGRAMS, SCHEMA).write.parquet(os.path.join(scratch_dir, "unigram_records.parquet"))
    spark.createDataFrame(BIGRAMS, SCHEMA).write.parquet(os.path.join(scratch_dir, "bigram_records.parquet"))
    spark.createDataFrame(TEXTS, "path string, body string, modified_at timestamp").write.parquet(
        os.path.join(scratch_dir, "text_files.parquet"))
    return scratch_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_corrected_records(spark, scratch_dir):
    d = _folder(spark, scratch_dir)
    got = {(r.corpus, r.decade, r.word, r.is_total): r["count"]
           for r in upsert.upsert_decade_counts(spark, d).collect()}
    assert got[("eng", 1990, "war", False)] == 9  # the correction replaced 7
    assert got[("eng", 1990, "york", False)] == 80  # the repeat on one key counts once
    assert got[("eng", 1990, None, True)] == 30 + 80 + 9
    assert got[("heb", 2000, "תל", False)] == 3  # the late row counts
    again = {(r.corpus, r.decade, r.word, r.is_total): r["count"]
             for r in upsert.upsert_decade_counts(spark, d).collect()}
    assert again == got


def test_upsert_applies_rows_that_arrive_for_an_applied_week(spark, scratch_dir):
    raw = records.raw_unigrams(spark, _folder(spark, scratch_dir))
    state = os.path.join(scratch_dir, "upsert-state")
    whole = _rows(upsert.upsert_counts(spark, raw, os.path.join(scratch_dir, "whole")).fillna("", ["word"]))
    part = raw.filter("rec_key % 2 = 0")
    assert _rows(upsert.upsert_counts(spark, part, state).fillna("", ["word"])) != whole
    assert _rows(upsert.upsert_counts(spark, raw, state).fillna("", ["word"])) == whole
    batches = upsert.committed_batches(spark, state)
    assert _rows(upsert.upsert_counts(spark, raw, state).fillna("", ["word"])) == whole
    assert upsert.committed_batches(spark, state) == batches


def test_upsert_merges_all_new_weeks_in_one_batch(spark, scratch_dir):
    raw = records.raw_unigrams(spark, _folder(spark, scratch_dir))
    state = os.path.join(scratch_dir, "upsert-state")
    upsert.upsert_counts(spark, raw, state)
    assert upsert.committed_batches(spark, state) == {0}
    deltas = upsert.one_attempt_per(spark, f"{state}/deltas", "batch", upsert.DELTA_SCHEMA)
    war = deltas.filter("word = 'war'").orderBy("window").collect()
    assert [(r["count"], r["records"]) for r in war] == [(7, 1), (2, 0)]  # 7, then 9 in its place


def test_stream_ingest_places_every_row_once(spark, scratch_dir):
    d = _folder(spark, scratch_dir)
    state = ingest.job_state_dir(spark, "ingest_small", d)
    for _ in range(2):  # the second run resumes and adds nothing
        out = ingest.run_ingest(spark, d, state)
        typed = ingest.typed_table(spark, out)
        quarantine = ingest.quarantine_table(spark, out)
        assert typed.count() + quarantine.count() == len(UNIGRAMS) + len(BIGRAMS)
        reasons = sorted(r.reason for r in quarantine.collect())
        assert reasons == ["null", "null", "words", "year"]
    assert _rows(quarantine) == _rows(ingestion.quarantine_bad_records(spark, d))


def test_stream_word_count_counts_each_file_once(spark, scratch_dir):
    d = _folder(spark, scratch_dir)
    for _ in range(2):
        got = {r.word: r["count"] for r in counts.stream_word_count(spark, d).collect()}
        assert got == {"": 2, "to": 2, "be": 2, "or": 1, "To": 1, "be,": 1}
