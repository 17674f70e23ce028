"""Documents packed into training sequences of a fixed length, best fit first.

Texts are tokenised once; what goes on are piece lengths, a few bytes a document.
Pieces are dealt at random into groups of bounded size, and each group is packed by
best-fit decreasing: pieces from long to short, each into the fullest open sequence
that still has room.  A segment tree over remaining capacities finds that sequence in
logarithmic time.  A group of ``GROUP_PIECES`` leaves about one sequence partly empty,
so more groups cost next to nothing, and no task ever holds the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.tokens import Encoder, tokenizer_json
from collocate.session import ensure_checkpoint_dir
from collocate.tables import DOCUMENTS, read_table

LENGTH = 1024
END = 2
GROUP_PIECES = 200_000


class OpenBins:
    """Open bins by remaining capacity: a segment tree with a stack of bins at each leaf."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, capacity: int, number: int) -> None:
        self.bins[capacity].append(number)
        self._change(capacity, 1)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Takes out the bin with the least capacity of at least ``size``."""
        node = size + self.leaves
        if not self.count[node]:
            # Up to the first ancestor with an open bin to the right, then down its left edge.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.count[node]:
                    node += 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.bins[capacity].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there; every length is 1 to ``capacity``."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, opened = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room, number = free.tightest(size) or (capacity, opened)
        opened += number == opened
        bins[i], places[i] = number, capacity - room
        if room > size:
            free.put(room - size, number)
    return bins, places


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, length: int, end: int, tokenizer: str | None) -> DataFrame:
    """Each document's ids, closed by ``end``, in pieces of at most ``length``.

    Strings of special tokens in a text get the ids of these tokens.

    A longer document's first piece takes the rest, so all others are full.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value, special=True)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.encode(text), np.uint32(end)).astype("<u4")
                first = len(ids) % length or length
                starts = [0, *range(first, len(ids), length)]
                rows += [(doc, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECE, strict=True)], schema=_PIECE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def packed_documents(docs: DataFrame, length: int = LENGTH, end: int = END, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed sequences.

    ``docs`` has ``doc_id`` (an integer) and ``text``.  Returns ``doc_id, piece,
    start, length, ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``.  A null or empty text is the closing id alone.
    Every row is packed, also one without an id or equal to another.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Saved once, so that a lost executor does not cost another tokenisation.
    pieces = token_pieces(docs, length, end, tokenizer).checkpoint()
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(table: pa.Table) -> pa.Table:
        bins, places = best_fit(table["length"].to_numpy(), length)
        group = table["group"][0].as_py()
        return table.drop(["group"]).append_column("sequence_id", pa.array((group << 32) + bins)).append_column("offset", pa.array(places))

    # By row number, not by value, so that equal rows are dealt out as well.
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group")
    return pieces.select("*", group).groupBy("group").applyInArrow(pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_documents(read_table(spark, data_dir, DOCUMENTS))
