"""Continuous ingestion of raw n-gram records into a typed table and a quarantine.

Both raw tables are read as streams and every row is classified once.  One
file sink, partitioned by ``kind`` (``typed`` or ``quarantine``), receives
all rows: Spark's file sink is exactly-once with its checkpoint and commit
log, so after any stop and restart every input row is in exactly one of
the two tables, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.sources import records
from collocate.streaming.common import job_state_dir, read_table_stream, run_available
from collocate.tables import BIGRAM_RECORDS, UNIGRAM_RECORDS

TYPED_COLUMNS = ["source", "shard", "rec_key", "corpus", "delivered_at", "word", "w1", "w2",
                 "year", "count"]
QUARANTINE_COLUMNS = ["source", "shard", "rec_key", "corpus", "delivered_at", "value", "reason"]


def classified_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arriving raw row of both tables with its typed fields and outcome."""
    u = records.classify_unigrams(read_table_stream(spark, data_dir, UNIGRAM_RECORDS)).select(
        F.lit(UNIGRAM_RECORDS).alias("source"), *records.RAW_COLUMNS, "word",
        F.lit(None).cast("string").alias("w1"), F.lit(None).cast("string").alias("w2"),
        "year", "count", "outcome",
    )
    b = records.classify_bigrams(read_table_stream(spark, data_dir, BIGRAM_RECORDS)).select(
        F.lit(BIGRAM_RECORDS).alias("source"), *records.RAW_COLUMNS,
        F.lit(None).cast("string").alias("word"), "w1", "w2", "year", "count", "outcome",
    )
    both = u.unionByName(b)
    ok = F.col("outcome") == records.OUTCOME_OK
    return both.select(
        *[c for c in both.columns if c != "outcome"],
        F.when(ok, F.lit("typed")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(~ok, F.col("outcome")).alias("reason"),
    )


def run_ingest(spark: SparkSession, data_dir: str, state_dir: str) -> str:
    """Process every available raw row; returns the output folder."""
    out = f"{state_dir}/tables"
    run_available(
        classified_stream(spark, data_dir)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .partitionBy("kind")
        .outputMode("append")
        .option("path", out)
    )
    return out


def typed_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).filter(F.col("kind") == "typed").select(*TYPED_COLUMNS)


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).filter(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of both raw tables, ingested as a restartable stream.

    Columns: source, shard, rec_key, corpus, delivered_at, word (unigrams),
    w1, w2 (bigrams), year, count.  Rejected rows are in the quarantine
    partition of the same output (see :func:`quarantine_table`).
    """
    out = run_ingest(spark, data_dir, job_state_dir(spark, "stream_ingest_records", data_dir))
    return typed_table(spark, out)
