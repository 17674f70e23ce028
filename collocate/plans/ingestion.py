"""Ingestion of raw n-gram deliveries: typed tables, quarantine and audits.

Every raw row ends in exactly one place: the typed table of its source, or
the quarantine with the first check it failed.  The audits describe what a
delivery looked like (repeats, re-deliveries, late rows, odd years) before
anything is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions import decade
from collocate.operators.joins import bounded_broadcast
from collocate.sources import records
from collocate.sources.stoplists import require_words, stop_entries, stop_list_lines
from collocate.tables import BIGRAM_RECORDS, UNIGRAM_RECORDS

QUARANTINE_COLUMNS = ["source", "shard", "rec_key", "corpus", "delivered_at", "value", "reason"]


def ingest_unigram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed unigram rows: shard, rec_key, corpus, delivered_at, word, year, count."""
    return records.parse_unigrams(records.raw_unigrams(spark, data_dir))


def ingest_bigram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bigram rows: shard, rec_key, corpus, delivered_at, w1, w2, year, count."""
    return records.parse_bigrams(records.raw_bigrams(spark, data_dir))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row of both tables with ``source`` and its parse ``outcome``."""
    u = records.classify_unigrams(records.raw_unigrams(spark, data_dir))
    b = records.classify_bigrams(records.raw_bigrams(spark, data_dir))
    cols = ["shard", "rec_key", "corpus", "delivered_at", "value", "outcome"]
    return u.select(F.lit(UNIGRAM_RECORDS).alias("source"), *cols).unionByName(
        b.select(F.lit(BIGRAM_RECORDS).alias("source"), *cols)
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that fails parsing, with the first failed check as ``reason``.

    Reasons in check order: ``null``, ``fields``, ``words`` (bigrams only),
    ``year``, ``count``.
    """
    return (
        _outcomes(spark, data_dir)
        .filter(F.col("outcome") != records.OUTCOME_OK)
        .withColumnRenamed("outcome", "reason")
        .select(*QUARANTINE_COLUMNS)
    )


def write_ingested(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Parse both raw tables once and write the typed rows and the quarantine.

    One pass over each raw table writes ``<out_dir>/unigrams``,
    ``<out_dir>/bigrams`` and ``<out_dir>/quarantine`` as one Parquet
    dataset partitioned by ``part``, so the three tables sit next to each
    other and each is read back by partition pruning.
    """
    u = records.classify_unigrams(records.raw_unigrams(spark, data_dir))
    b = records.classify_bigrams(records.raw_bigrams(spark, data_dir))
    none = F.lit(None).cast("string")
    ok = F.col("outcome") == records.OUTCOME_OK
    rows = u.select(
        F.lit(UNIGRAM_RECORDS).alias("source"), *records.RAW_COLUMNS, "word",
        none.alias("w1"), none.alias("w2"), "year", "count", "outcome",
    ).unionByName(b.select(
        F.lit(BIGRAM_RECORDS).alias("source"), *records.RAW_COLUMNS, none.alias("word"),
        "w1", "w2", "year", "count", "outcome",
    ))
    part = (
        F.when(~ok, F.lit("quarantine"))
        .when(F.col("source") == UNIGRAM_RECORDS, F.lit("unigrams"))
        .otherwise(F.lit("bigrams"))
    )
    rows.withColumn("part", part).write.mode("errorifexists").partitionBy("part").parquet(out_dir)


def read_ingested(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """One of the tables written by :func:`write_ingested`, in its own columns."""
    df = spark.read.parquet(out_dir).filter(F.col("part") == part)
    if part == "unigrams":
        return df.select(*records.DELIVERY_COLUMNS, "word", "year", "count")
    if part == "bigrams":
        return df.select(*records.DELIVERY_COLUMNS, "w1", "w2", "year", "count")
    return df.select("source", "shard", "rec_key", "corpus", "delivered_at", "value",
                     F.col("outcome").alias("reason"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source, corpus, shard and outcome (``ok`` or a reason)."""
    return _outcomes(spark, data_dir).groupBy("source", "corpus", "shard", "outcome").agg(
        F.count("*").alias("rows")
    )


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of every raw record, per source table.

    Columns: source, shard, rec_key, value, corpus, delivered_at.
    """
    parts = []
    for source, raw in (
        (UNIGRAM_RECORDS, records.raw_unigrams(spark, data_dir)),
        (BIGRAM_RECORDS, records.raw_bigrams(spark, data_dir)),
    ):
        parts.append(
            records.latest_versions(raw).select(
                F.lit(source).alias("source"), "shard", "rec_key", "value", "corpus", "delivered_at"
            )
        )
    return parts[0].unionByName(parts[1])


def shard_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and shard: rows, records, repeats, changed records, late rows.

    ``changed_records`` counts rec_keys seen with more than one distinct value
    (NULL counts as a value); ``late_rows`` are rows delivered more than 24
    hours after the shard's first delivery.  Two aggregations: one per
    record, then one per shard, so no shard's rows meet in a single task
    before they are folded.
    """
    out = []
    for source, raw in (
        (UNIGRAM_RECORDS, records.raw_unigrams(spark, data_dir)),
        (BIGRAM_RECORDS, records.raw_bigrams(spark, data_dir)),
    ):
        per_record = raw.groupBy("shard", "rec_key").agg(
            F.count("*").alias("rows"),
            (
                F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))
            ).alias("values"),
            F.min("delivered_at").alias("first"),
            F.max("delivered_at").alias("last"),
        )
        per_shard = per_record.groupBy("shard").agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("records"),
            F.sum(F.when(F.col("values") > 1, 1).otherwise(0)).cast("bigint").alias("changed_records"),
            F.min("first").alias("first_delivery"),
            F.max("last").alias("last_delivery"),
        )
        late = (
            raw.join(per_shard.select("shard", "first_delivery"), "shard")
            .filter(F.col("delivered_at") > F.col("first_delivery") + F.expr("INTERVAL 24 HOURS"))
            .groupBy("shard")
            .agg(F.count("*").alias("late_rows"))
        )
        out.append(
            per_shard.join(late, "shard", "left").select(
                F.lit(source).alias("source"),
                "shard",
                F.col("rows").cast("bigint").alias("rows"),
                F.col("records").cast("bigint").alias("records"),
                (F.col("rows") - F.col("records")).cast("bigint").alias("repeated_rows"),
                "changed_records",
                "first_delivery",
                "last_delivery",
                F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
            )
        )
    return out[0].unionByName(out[1])


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows and summed counts per source, corpus and year (with decade)."""
    u = ingest_unigram_records(spark, data_dir).select(
        F.lit(UNIGRAM_RECORDS).alias("source"), "corpus", "year", "count"
    )
    b = ingest_bigram_records(spark, data_dir).select(
        F.lit(BIGRAM_RECORDS).alias("source"), "corpus", "year", "count"
    )
    return (
        u.unionByName(b)
        .groupBy("source", "corpus", "year")
        .agg(F.count("*").alias("rows"), F.sum("count").alias("count"))
        .select("source", "corpus", "year", decade("year").alias("decade"), "rows", "count")
    )


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop word: the lists giving it, its number of entries and unigram count.

    ``unigram_count`` sums the word's parsed unigram counts over all corpora
    and years (0 if it never occurs).  The unigram side is summed per word
    first and then semi-joined with the small stop set, so only stop-word
    rows travel to the final join.
    """
    entries = stop_entries(stop_list_lines(spark, data_dir))
    per_word = require_words(
        entries.groupBy("word").agg(
            F.array_sort(F.collect_set("list_name")).alias("lists"),
            F.count("*").alias("entries"),
        )
    )
    uni = ingest_unigram_records(spark, data_dir).select("word", "count")
    counts = (
        uni.join(bounded_broadcast(per_word.select("word")), "word", "left_semi")
        .groupBy("word")
        .agg(F.sum("count").alias("unigram_count"))
    )
    return per_word.join(counts, "word", "left").select(
        "word",
        "lists",
        "entries",
        F.coalesce(F.col("unigram_count"), F.lit(0)).cast("bigint").alias("unigram_count"),
    )
