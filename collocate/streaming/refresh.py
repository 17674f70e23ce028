"""Top collocations per decade, refreshed while raw records arrive.

Both record tables are read as streams.  The sums of every decade are kept: a micro-batch
is summed by itself, added to the sums of the decades it touches (late rows included), and
these decades are ranked again.  Earlier records are never read a second time.

Everything is published by Spark's committer, so a half-written table is never read.  A
micro-batch starts from what the batches before it left; if it is replayed after a stop,
it gives the same sums and ranking again and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.plans.collocations import BY_DECADE, NgramInputs, ranked, slice_counts
from collocate.sources import records
from collocate.sources.stoplists import load_stop_lists
from collocate.streaming.common import (
    committed_attempts,
    job_state_dir,
    new_attempt,
    read_table_stream,
    run_available,
)
from collocate.tables import BIGRAM_RECORDS, UNIGRAM_RECORDS

NGRAM = ["kind", "corpus", "decade", "word", "w1", "w2"]
SUMS_SCHEMA = "kind string, corpus string, decade int, word string, w1 string, w2 string, count bigint"
PLACES_SCHEMA = "decade int, path string"
RANKED_SCHEMA = ("corpus string, decade int, w1 string, w2 string, llr double, c12 bigint, "
                 "c1 bigint, c2 bigint, n bigint, rank int")


def received_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed rows of both record streams in one shape (``kind`` = unigram or bigram)."""
    none = F.lit(None).cast("string")

    def arriving(table: str) -> DataFrame:
        return read_table_stream(spark, data_dir, table, max_files_per_trigger)

    u = records.unigram_decades(records.parse_unigrams(arriving(UNIGRAM_RECORDS)))
    b = records.bigram_decades(records.parse_bigrams(arriving(BIGRAM_RECORDS)))
    u = u.select(F.lit("unigram").alias("kind"), "corpus", "decade", "word", none.alias("w1"), none.alias("w2"), "count")
    return u.unionByName(b.select(F.lit("bigram").alias("kind"), "corpus", "decade", none.alias("word"), "w1", "w2", "count"))


def newest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The table that the last batch (before batch ``before``) left under ``root``; empty if none did."""
    found = [(int(path.split("/batch_id=")[1].split("/")[0]), path) for path in committed_attempts(spark, root)]
    found = [f for f in found if before is None or f[0] < before]
    return spark.read.schema(schema).parquet(max(found)[1]) if found else spark.createDataFrame([], schema)


def _write_by_decade(sums: DataFrame, folder: str) -> None:
    """One folder ``slice=<decade>`` per decade."""
    # Rebalancing splits large decades over several files and writes small ones as one.
    sums.withColumn("slice", F.col("decade")).hint("rebalance", F.col("slice")).write.partitionBy("slice").parquet(folder)


def _add_to_sums(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """The new sums of all decades in ``batch``, saved in one folder per decade.

    The table ``places`` says where each decade's newest sums are, so a batch reads only the
    decades it touches.  The first sums of a decade stay where they were written on arrival.
    """
    arrived = new_attempt(f"{state_dir}/arrived", batch_id=batch_id)
    _write_by_decade(batch.groupBy(*NGRAM).agg(F.sum("count").alias("count")), arrived)
    fresh = spark.read.schema(SUMS_SCHEMA).parquet(arrived)
    touched = {r.decade for r in fresh.select("decade").distinct().collect()}
    places = {r.decade: r.path for r in newest(spark, f"{state_dir}/places", PLACES_SCHEMA, batch_id).collect()}
    known = sorted(touched & places.keys())
    new_places = {d: f"{arrived}/slice={d}" for d in touched}
    if known:
        both = spark.read.schema(SUMS_SCHEMA).parquet(*(p[d] for d in known for p in (places, new_places)))
        folder = new_attempt(f"{state_dir}/sums", batch_id=batch_id)
        _write_by_decade(both.groupBy(*NGRAM).agg(F.sum("count").alias("count")), folder)
        new_places |= {d: f"{folder}/slice={d}" for d in known}
    places |= new_places
    spark.createDataFrame(sorted(places.items()), PLACES_SCHEMA).coalesce(1).write.parquet(new_attempt(f"{state_dir}/places", batch_id=batch_id))
    return spark.read.schema(SUMS_SCHEMA).parquet(*new_places.values()) if known else fresh


def _refresh(spark: SparkSession, stop: DataFrame, state_dir: str):
    published = f"{state_dir}/published"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        sums = _add_to_sums(spark, batch, batch_id, state_dir)
        inputs = NgramInputs(
            unigrams=sums.filter(F.col("kind") == "unigram").select(*BY_DECADE, "word", "count"),
            bigrams=sums.filter(F.col("kind") == "bigram").select(*BY_DECADE, "w1", "w2", "count"),
            stop=stop,
        )
        touched = sums.select("decade").distinct()
        kept = newest(spark, published, RANKED_SCHEMA, batch_id).join(touched, "decade", "left_anti")
        ranked(slice_counts(inputs, BY_DECADE)).unionByName(kept).write.parquet(new_attempt(published, batch_id=batch_id))

    return refresh


def run_refresh(spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Rank whatever has arrived since the last run; returns the folder of published rankings."""
    stop = load_stop_lists(spark, data_dir).cache()
    run_available(
        received_stream(spark, data_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(_refresh(spark, stop, state_dir))
    )
    return f"{state_dir}/published"


def stream_collocations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published top-100 ranking per corpus and decade.

    Columns: corpus, decade, w1, w2, llr, c12, c1, c2, n, rank.
    """
    state = job_state_dir(spark, "stream_collocations_refresh", data_dir)
    return newest(spark, run_refresh(spark, data_dir, state), RANKED_SCHEMA)
