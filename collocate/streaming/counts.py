"""Running counts kept current while records or files arrive.

The counts are a streaming aggregation in update mode: Spark keeps the
running sum per key in its state store and, per micro-batch, emits the keys
whose sums changed.  Each batch's changed sums are written as a committed
attempt under ``batch_id=<n>``; the current table is, per key, the sum from
the latest batch that changed it.  Replaying a batch after a restart writes
the same sums again, so nothing is ever counted twice.  Every
``SNAPSHOT_EVERY`` batches the current table is saved as a snapshot, so
reading it never goes back over the whole history of a long stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.operators.counts import counts_with_totals
from collocate.plans.text_files import tokens_of
from collocate.sources import records
from collocate.streaming.common import (
    committed_attempts,
    job_state_dir,
    new_attempt,
    one_attempt_per,
    read_table_stream,
    run_available,
)
from collocate.tables import TEXT_FILES, UNIGRAM_RECORDS

# After this many micro-batches past the newest snapshot, a new one is written.
SNAPSHOT_EVERY = 20


def _sink_changed_sums(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(new_attempt(root, batch_id=batch_id))

    return write


def run_running_sums(stream: DataFrame, keys: list[str], value: str, state_dir: str) -> str:
    """Maintain ``sum(value)`` per ``keys`` from ``stream``; returns the sums folder."""
    sums = f"{state_dir}/sums"
    agg = stream.groupBy(*keys).agg(F.sum(value).alias(value))
    run_available(
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(_sink_changed_sums(sums))
    )
    return sums


def _batch_number(path: str, name: str) -> int:
    return int(path.split(f"/{name}=")[1].split("/")[0])


def current_sums(spark: SparkSession, state_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the running sum written by the latest batch that changed it.

    Reads the newest committed snapshot (the table as of some batch) and only
    the changed sums of later batches.  Once ``SNAPSHOT_EVERY`` batches have
    piled up after the snapshot, the current table is written as a new
    snapshot, so a long stream never re-reads its whole history.  Older
    folders are simply no longer read.
    """
    sums, snapshots = f"{state_dir}/sums", f"{state_dir}/snapshots"
    value_cols = [c.split(" ")[0] for c in schema.split(", ")
                  if c.split(" ")[0] not in (*keys, "batch_id", "attempt")]
    snaps = committed_attempts(spark, snapshots)
    upto = max((_batch_number(p, "upto") for p in snaps), default=-1)
    changed = one_attempt_per(spark, sums, "batch_id", schema).filter(
        F.col("batch_id") > upto
    )
    rows = changed.select(*keys, *value_cols, "batch_id")
    if upto >= 0:
        base_path = min(p for p in snaps if _batch_number(p, "upto") == upto)
        base = spark.read.parquet(base_path).select(*keys, *value_cols,
                                                    F.lit(upto).alias("batch_id"))
        rows = base.unionByName(rows)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    current = rows.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop(
        "_r", "batch_id"
    )
    batches = {_batch_number(p, "batch_id") for p in committed_attempts(spark, sums)}
    later = sorted(b for b in batches if b > upto)
    if len(later) >= SNAPSHOT_EVERY:
        target = new_attempt(snapshots, upto=later[-1])
        current.write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target)
    return current


def stream_decade_counts(spark: SparkSession, data_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts per corpus and decade with decade totals, from a record stream.

    Late records still count: the running sums have no watermark, so any
    decade can change at any time.  Totals are the sums of the word rows.
    Columns: corpus, decade, word, count, is_total.
    """
    state = job_state_dir(spark, "stream_decade_counts", data_dir)
    parsed = records.unigram_decades(
        records.parse_unigrams(
            read_table_stream(spark, data_dir, UNIGRAM_RECORDS, max_files_per_trigger)
        )
    )
    keys = ["corpus", "decade", "word"]
    run_running_sums(parsed, keys, "count", state)
    words = current_sums(
        spark, state, keys,
        "corpus string, decade int, word string, count bigint, batch_id int, attempt string",
    ).select(*keys, "count")
    return counts_with_totals(words, ["corpus", "decade"])


def stream_word_count(spark: SparkSession, data_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Token counts over text files, kept current as files arrive.

    Each file row is consumed exactly once by the stream's checkpoint.
    Columns: word, count.
    """
    state = job_state_dir(spark, "stream_word_count", data_dir)
    files = read_table_stream(spark, data_dir, TEXT_FILES, max_files_per_trigger)
    tokens = tokens_of(files, "body").select(
        F.col("token").alias("word"), F.lit(1).cast("bigint").alias("n")
    )
    run_running_sums(tokens, ["word"], "n", state)
    return current_sums(
        spark, state, ["word"], "word string, n bigint, batch_id int, attempt string"
    ).select("word", F.col("n").alias("count"))
