"""Token sequences written in the order in which training reads them.

Documents become one stream of token ids in the order of their ids, cut into sequences of
equal length, so the sequences do not depend on how Spark splits the input.  A keyed
permutation gives every sequence its slot in the training order: a Feistel network over
the next larger power of four, applied again while the result lies beyond the last
sequence (cycle-walking).  It needs no table and no shuffle of its own, and any slot can
be computed alone.  Range partitions then put the sequences into shards with a fixed
stride, so training reads them from front to back and resumes at any slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.llm.documents import saved
from collocate.llm.tokens import Encoder, tokenizer_json
from collocate.llm.words import mix
from collocate.tables import DOCUMENTS, read_table

LENGTH = 1024
SHARD_SEQUENCES = 1024
END = 50256
ROUNDS = 6
# Ids in one row of the saved stream.
CHUNK = 1 << 19


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index: a permutation of ``0 .. size - 1`` that ``key`` chooses."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS + 1))
    slots = index.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= size]
    return slots.astype(np.int64)


def token_stream(docs: DataFrame, end: int = END, tokenizer: str | None = None) -> DataFrame:
    """``part, start, ids``: the ids of all texts, each closed by ``end``, in the order of ``doc_id``.

    ``start`` is the number of ids before these in their part, and parts follow each other.
    An id takes 2 bytes, or 4 with a tokenizer of more than 65,536 ids.  Texts of one id,
    or of none, come in the order of a hash.  A null or empty text is ``end`` alone.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = Encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            pieces = [np.zeros(0, encoder.id_type)]
            for text in batch.column(0).to_pylist():
                pieces += [encoder.encode(text).astype(encoder.id_type), np.array([end], encoder.id_type)]
            ids = np.concatenate(pieces)
            for at in range(0, len(ids), CHUNK):
                chunk = ids[at : at + CHUNK]
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([chunk.tobytes()], pa.binary())], names=["part", "start", "ids"])
                start += len(chunk)

    # The row number only lets copies of one row, whose order does not matter, spread over parts.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("version"), F.monotonically_increasing_id().alias("row"))
    ordered = keyed.repartitionByRange("doc_id", "version", "row").sortWithinPartitions("doc_id", "version")
    return ordered.select("text").mapInArrow(encode, "part int, start bigint, ids binary")


def training_shards(docs: DataFrame, key: int, length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES, end: int = END, tokenizer: str | None = None) -> DataFrame:
    """Shards in training order: ``shard, first_slot, n_sequences, stride, crc32, data``.

    ``docs`` has ``doc_id`` and ``text``; see :func:`token_stream`.  The last sequence is
    filled up with ``end``.  Slot ``s`` starts at byte ``(s - first_slot) * stride`` of its
    shard's ``data``.  Written as Parquet, rows lie in slot order from file to file.
    """
    id_type = np.dtype(Encoder(tokenizer_json(tokenizer)).id_type)
    stride = length * id_type.itemsize
    # Saved once: counting, placing and any lost executor then spare the tokeniser.
    stream = saved(token_stream(docs, end, tokenizer), "token-stream")
    sizes = stream.groupBy("part").agg(F.sum(F.octet_length("ids") / id_type.itemsize).cast("bigint").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that read documents; a few MB even for millions of tasks.
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    total = sizes.agg(F.sum("n")).first()[0] or 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the stream where sequences end; a sequence can come in several pieces."""
        for batch in batches:
            for first, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                until = first + len(data) // id_type.itemsize
                if until == total:
                    data += np.full(-total % length, end, id_type).tobytes()
                numbers = np.arange(first // length, (until - 1) // length + 1)
                starts = np.maximum(numbers * length, first)
                cuts = [*((starts - first) * id_type.itemsize).tolist(), len(data)]
                pieces = [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                slots = permuted(numbers, -(-total // length), key)
                yield pa.RecordBatch.from_arrays([pa.array(slots // shard_sequences), pa.array(slots), pa.array(starts), pa.array(pieces, pa.binary())], names=["shard", "slot", "start", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []

        def done() -> pa.RecordBatch:
            data = b"".join(rows)
            values = [shard, shard * shard_sequences, len(data) // stride, stride, zlib.crc32(data)]
            return pa.RecordBatch.from_arrays([*(pa.array([v], pa.int64()) for v in values), pa.array([data], pa.binary())], names=["shard", "first_slot", "n_sequences", "stride", "crc32", "data"])

        for batch in batches:
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != shard and rows:
                    yield done()
                    rows = []
                shard = own
                rows.append(ids)
        if rows:
            yield done()

    placed = stream.join(F.broadcast(offsets), "part").select(F.col("offset") + F.col("start"), "ids")
    placed = placed.mapInArrow(place, "shard bigint, slot bigint, start bigint, ids binary")
    ordered = placed.repartitionByRange("shard").sortWithinPartitions("slot", "start").select("shard", "ids")
    return ordered.mapInArrow(write, "shard bigint, first_slot bigint, n_sequences bigint, stride bigint, crc32 bigint, data binary")


def sequences_from(shards: DataFrame, slot: int, count: int) -> DataFrame:
    """``slot, ids`` of ``count`` sequences from ``slot`` on, reading only their shards."""
    near = shards.filter((F.col("first_slot") < slot + count) & (F.col("first_slot") + F.col("n_sequences") > slot))
    slots = F.explode(F.sequence(F.greatest("first_slot", F.lit(slot)), F.least(F.col("first_slot") + F.col("n_sequences"), F.lit(slot + count)) - 1)).alias("slot")
    at = ((F.col("slot") - F.col("first_slot")) * F.col("stride") + 1).cast("int")
    return near.select("*", slots).select("slot", F.substring("data", at, F.col("stride").cast("int")).alias("ids"))


def training_order(spark: SparkSession, data_dir: str, key: int = 1) -> DataFrame:
    """All documents as shards of 1024-token sequences in the order that ``key`` gives."""
    return training_shards(read_table(spark, data_dir, DOCUMENTS), key)
