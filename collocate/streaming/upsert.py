"""Decade counts in which a re-delivered record replaces its earlier version.

Raw unigram rows are applied in delivery order, one time window of ``delivered_at`` after
the other.  For every record ``(shard, rec_key)`` in a window, its current version (the
latest over all earlier windows) and its new version (the latest of that and the window's
rows, by the re-delivery rule) are compared: the old version's count is retracted and the
new one's added.

All windows with new rows are merged in one batch: the versions of a record are laid out
window by window where the record is, so rows and saved versions are shuffled once, however
many windows there are.  A batch writes two append-only tables, the new record versions and
the count deltas of each window, and nothing is ever rewritten.  The counts are the sums of
all deltas.

A window is applied again whenever its rows have changed since, as when late
rows arrive for it; a fingerprint of the rows is kept for each applied window.
Rows that were applied before produce the same latest versions, whose deltas
cancel to zero, so applying a window again changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions import decade
from collocate.operators.counts import counts_with_totals
from collocate.sources import records
from collocate.streaming.common import (
    committed_attempts,
    job_state_dir,
    new_attempt,
    one_attempt_per,
)

WINDOW_DAYS = 7
SHARD_BUCKETS = 32
RECORD_SCHEMA = ("shard string, rec_key bigint, value string, corpus string, "
                 "delivered_at timestamp, window int, was struct<value:string,corpus:string>, "
                 "batch int, attempt string, bucket int")
DELTA_SCHEMA = ("corpus string, decade int, word string, count bigint, records bigint, "
                "window int, batch int, attempt string")


APPLIED_SCHEMA = "window int, rows bigint, fingerprint decimal(38,0), batch int, attempt string"


def shard_bucket(shard: str = "shard"):
    """Storage bucket of a shard's record versions."""
    return F.pmod(F.xxhash64(F.col(shard)), F.lit(SHARD_BUCKETS)).cast("int")


def window_of(delivered_at: str = "delivered_at", days: int = WINDOW_DAYS):
    """Number of a delivery time's window: whole windows of ``days`` since 1970."""
    return F.floor(F.unix_seconds(F.col(delivered_at)) / (86400 * days)).cast("int")


def _signed_counts(versions: DataFrame, sign: int) -> DataFrame:
    parsed = records.classify_unigrams(versions, ["window"]).filter(F.col("outcome") == records.OUTCOME_OK)
    return parsed.select("corpus", decade("year").alias("decade"), "word", "window", (F.col("count") * sign).alias("count"),
                         F.lit(sign).cast("bigint").alias("records"))


def versions_by_window(rows: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Each record's version after every ``window`` in which it has rows.

    ``was`` is the version before that window, NULL for a new record.  ``saved`` holds the
    versions from before all these windows.
    """
    found = records.latest_versions(rows, ["window"])
    if saved is not None:
        known = saved.join(rows.select("shard", "rec_key").distinct(), ["shard", "rec_key"], "left_semi")
        found = found.unionByName(records.latest_versions(known).withColumn("window", F.lit(None).cast("int")))
    # The bucket leads, so that the rows are in the order in which they are written.
    record = Window.partitionBy("bucket", "shard", "rec_key").orderBy(F.col("window").asc_nulls_first())
    so_far = record.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = found.withColumn("bucket", shard_bucket()).withColumn("now", F.min(records.version()).over(so_far))
    found = found.withColumn("was", F.lag(F.struct("now.value", "now.corpus")).over(record))
    return found.filter(F.col("window").isNotNull()).select(
        "shard", "rec_key", "now.value", "now.corpus", "now.delivered_at", "window", "was", "bucket")


def apply_batch(spark: SparkSession, rows: DataFrame, batch: int, done: set[int], state_dir: str) -> None:
    """Merge raw rows with their ``window`` into the record versions and count deltas.

    ``done`` are the batches committed so far; versions that a stopped batch left
    behind are not read.
    """
    rec_root = f"{state_dir}/records"
    saved = None
    if done:
        # Record versions are stored in shard buckets; a batch re-reads only the
        # buckets of its own shards (re-deliveries come shard by shard).  The
        # bucket list has at most SHARD_BUCKETS entries.
        touched = [r[0] for r in rows.select(shard_bucket().alias("b")).distinct().collect()]
        saved = one_attempt_per(spark, rec_root, "batch", RECORD_SCHEMA).filter(
            F.col("batch").isin(sorted(done)) & F.col("bucket").isin(touched)
        ).select(*records.RAW_COLUMNS)
    versions_by_window(rows, saved).write.mode("errorifexists").partitionBy("bucket").parquet(new_attempt(rec_root, batch=batch))
    written = spark.read.parquet(committed_attempts(spark, f"{rec_root}/batch={batch}")[0])
    changed = written.filter(~F.col("was").eqNullSafe(F.struct("value", "corpus")))
    retracted = changed.filter(F.col("was").isNotNull()).withColumns({"value": F.col("was.value"), "corpus": F.col("was.corpus")})
    deltas = (
        _signed_counts(changed, 1)
        .unionByName(_signed_counts(retracted, -1))
        .groupBy("corpus", "decade", "word", "window")
        .agg(F.sum("count").alias("count"), F.sum("records").alias("records"))
        .filter((F.col("count") != 0) | (F.col("records") != 0))
    )
    deltas.write.mode("errorifexists").parquet(new_attempt(f"{state_dir}/deltas", batch=batch))


def committed_batches(spark: SparkSession, state_dir: str) -> set[int]:
    """Batches whose count deltas are committed (the last write of a batch)."""
    done = committed_attempts(spark, f"{state_dir}/deltas")
    return {int(p.split("/batch=")[1].split("/")[0]) for p in done}


def upsert_counts(spark: SparkSession, raw: DataFrame, state_dir: str,
                  days: int = WINDOW_DAYS) -> DataFrame:
    """Apply the windows of ``raw`` that have new rows, in delivery order; return the counts.

    Only one row per time window comes to the driver; the windows are merged by Spark jobs.
    """
    row = F.xxhash64(*records.RAW_COLUMNS).cast("decimal(38,0)")
    windows = raw.groupBy(window_of("delivered_at", days).alias("window")).agg(
        F.count("*").alias("rows"), F.sum(row).cast("decimal(38,0)").alias("fingerprint"))
    applied = one_attempt_per(spark, f"{state_dir}/applied", "batch", APPLIED_SCHEMA)
    seen = {r.window: (r.rows, r.fingerprint) for r in applied.orderBy("batch").collect()}
    new = [w for w in windows.orderBy("window").collect() if seen.get(w.window) != (w.rows, w.fingerprint)]
    if new:
        done = committed_batches(spark, state_dir)
        started = {int(p.split("/batch=")[1].split("/")[0]) for p in committed_attempts(spark, f"{state_dir}/records")}
        batch = max(done | started, default=-1) + 1
        # A range of delivery times, which Parquet can prune.
        start, end = (F.timestamp_seconds(F.lit(window * 86400 * days)) for window in (new[0].window, new[-1].window + 1))
        rows = raw.filter((F.col("delivered_at") >= start) & (F.col("delivered_at") < end))
        rows = rows.withColumn("window", window_of("delivered_at", days)).filter(F.col("window").isin([w.window for w in new]))
        apply_batch(spark, rows, batch, done, state_dir)
        spark.createDataFrame(new, windows.schema).coalesce(1).write.parquet(new_attempt(f"{state_dir}/applied", batch=batch))
    return current_counts(spark, state_dir)


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Word rows and totals from the sum of all committed count deltas."""
    deltas = one_attempt_per(spark, f"{state_dir}/deltas", "batch", DELTA_SCHEMA)
    words = (
        deltas.groupBy("corpus", "decade", "word")
        .agg(F.sum("count").alias("count"), F.sum("records").alias("records"))
        .filter(F.col("records") > 0)
        .select("corpus", "decade", "word", "count")
    )
    return counts_with_totals(words, ["corpus", "decade"])


def upsert_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-decade unigram counts with each record counted once, latest version.

    Columns: corpus, decade, word, count, is_total.  State lives under the
    session's checkpoint folder; calling again applies only windows with new rows.
    """
    state = job_state_dir(spark, "upsert_decade_counts", data_dir)
    return upsert_counts(spark, records.raw_unigrams(spark, data_dir), state)
