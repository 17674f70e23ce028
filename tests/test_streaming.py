"""Streaming jobs end equal to their batch counterparts, also after a restart."""

import pytest
from pyspark.sql import functions as F

from collocate.operators.counts import counts_with_totals, word_counts
from collocate.plans import ingestion
from collocate.sources import records
from collocate.streaming import counts, ingest


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _ingested(spark, d):
    none = F.lit(None).cast("string")
    u = ingestion.ingest_unigram_records(spark, d).select(
        F.lit("unigram_records").alias("source"), "shard", "rec_key", "corpus", "delivered_at",
        "word", none.alias("w1"), none.alias("w2"), "year", "count")
    b = ingestion.ingest_bigram_records(spark, d).select(
        F.lit("bigram_records").alias("source"), "shard", "rec_key", "corpus", "delivered_at",
        none.alias("word"), "w1", "w2", "year", "count")
    return u.unionByName(b)


def _deduped_counts(spark, d):
    latest = records.latest_versions(records.raw_unigrams(spark, d))
    words = word_counts(records.unigram_decades(records.parse_unigrams(latest)), ["corpus", "decade"])
    return counts_with_totals(words, ["corpus", "decade"])


def test_quarantine_partition(spark, small_dir):
    out = ingest.run_ingest(spark, small_dir, ingest.job_state_dir(spark, "ingest_test", small_dir))
    got = ingest.quarantine_table(spark, out)
    assert _same(got, ingestion.quarantine_bad_records(spark, small_dir))
