"""Document lengths in flat files of token ids that have no index.

A flat file is nothing but ids, each document closed by an end id.  Its blocks are
scanned independently, as arrays; a prefix scan over one small row per block then
tells each block how many documents came before it and where the last one ended,
which joins documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.session import ensure_checkpoint_dir

BLOCK_BYTES = 8 << 20
TASK_BLOCKS = 16


def _opened(path: str) -> pa.NativeFile:
    """A file of a store, by the path that Spark gives it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, name = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return store.open_input_file(name)


def _reachable(path: str) -> bool:
    try:
        _opened(path).close()
    except (OSError, ValueError, NotImplementedError, ImportError):
        return False
    return True


def token_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, block, data`` of the flat files in a folder, whatever their size.

    ``block_bytes`` must be a multiple of the bytes of an id.  Each task reads only the
    bytes of its own blocks.  Where Arrow has no access to the store, Spark reads whole
    files instead, and fails on one of 2 GB or more.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    last = F.floor((F.col("length") - 1) / block_bytes)
    found = files.agg(F.min("path"), F.sum(last + 1)).first()
    if found[0] and not _reachable(found[0]):
        block = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda b: F.struct(b.alias("block"), F.substring("content", (b * block_bytes + 1).cast("int"), F.lit(block_bytes)).alias("data")))
        return files.select(F.col("path").alias("file"), F.inline(block))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with _opened(file) as opened:
                    data = opened.read_at(block_bytes, block * block_bytes)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([data], pa.binary())], names=["file", "block", "data"])

    # Rows that name blocks are tiny, so their number and not their size tells how to deal them out.
    blocks = found[1] or 1
    tasks = max(-(-blocks // TASK_BLOCKS), min(blocks, 2 * spark.sparkContext.defaultParallelism))
    named = files.select(F.col("path").alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return named.repartition(tasks).mapInArrow(read, "file string, block bigint, data binary")


def document_lengths(blocks: DataFrame, end: int, id_bytes: int = 2) -> DataFrame:
    """``file, document, start, n_tokens, closed`` of every document in flat files.

    ``blocks`` has ``file``, ``block`` (from 0, in order) and ``data``: whole ids of
    ``id_bytes`` bytes, little-endian.  Blocks may differ in size and be empty.
    ``document`` counts from 0 in its file, ``start`` is in ids, and ``n_tokens`` leaves
    out the end id.  Ids after a file's last end id are a document that is not closed.
    """
    ensure_checkpoint_dir(blocks.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for data in batch.column(2).to_pylist():
                ids = np.frombuffer(data or b"", f"<u{id_bytes}")
                found.append(np.flatnonzero(ids == end))
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["file", "block", "size", "ends"])

    scanned = blocks.select("file", F.col("block").cast("long"), "data").mapInArrow(scan, "file string, block bigint, size bigint, ends array<bigint>").checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    summary = summary.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    summary = summary.select("*", (F.col("offset") + F.col("last") + 1).alias("last_end"))
    summary = summary.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("document"), F.coalesce(F.max("last_end").over(before), F.lit(0)).alias("start"))

    ends = scanned.select("file", "block", "ends").filter(F.size("ends") > 0).join(summary.select("file", "block", "offset", "document", "start"), ["file", "block"])
    closed = ends.select("file", "offset", "document", "start", "ends", F.posexplode("ends").alias("i", "at")).select(
        "file", (F.col("document") + F.col("i")).alias("document"),
        F.when(F.col("i") == 0, F.col("start")).otherwise(F.col("offset") + F.get("ends", F.col("i") - 1) + 1).alias("start"), (F.col("offset") + F.col("at")).alias("end"))
    rest = summary.groupBy("file").agg(F.sum("n").alias("document"), F.coalesce(F.max("last_end"), F.lit(0)).alias("start"), F.sum("size").alias("end")).filter("end > start")
    return closed.withColumn("closed", F.lit(True)).unionByName(rest.withColumn("closed", F.lit(False))).select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
