"""Documents that contain passages of a benchmark.

The windows of all benchmark questions and answers, normalised to lower-case words,
form one Aho-Corasick automaton whose symbols are words.  Each text is scanned once;
word positions lead back to offsets in the original text.

Words are runs of ASCII letters and digits and of non-ASCII characters; A-Z count as
a-z.  All other ASCII characters separate words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm import words as W
from collocate.tables import DOCUMENTS, read_table

WINDOW = 13
# An automaton takes some 3 kB for each benchmark word.  Larger benchmarks are cut into
# blocks of whole items, and every text is scanned for each block.
BLOCK_BYTES = 1 << 20

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def benchmark_words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class BenchmarkScanner:
    """Finds the windows of ``items`` (pairs of id and text) in other texts."""

    def __init__(self, items: list[tuple[int | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set] = {}
        for item, text in items:
            words = benchmark_words(text)
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                holders.setdefault(ids[i : i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, found in holders.items():
            self.automaton.add_word(ids, (len(ids), found))
        if holders:
            self.automaton.make_automaton()
        self.empty = not holders

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans of hit words (end exclusive) and the items whose windows occur."""
        if self.empty or not words:
            return [], set()
        spans, items = [], set()
        for end, (length, found) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            start = end - length + 1
            items |= found
            while spans and spans[-1][0] >= start:
                spans.pop()
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], end + 1)
            else:
                spans.append((start, end + 1))
        return spans, items


def offsets(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word spans as character offsets in the original text."""
    at = [m.span() for m in _WORD.finditer(text)]
    # Every byte that does not continue a character begins one.
    characters = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
    return [(int(characters[at[a][0]]), int(characters[at[b - 1][1]])) for a, b in spans]


_HITS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("from", pa.int32()), ("to", pa.int32())]))


def _scanned(docs: DataFrame, items: list[tuple[int | None, bytes | None]], window: int) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items`` for one block of the benchmark."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = BenchmarkScanner(shared.value, window)
        for batch in batches:
            counts, hits, found = [], [], []
            for text in W.text_bytes(batch.column(batch.schema.get_field_index("text"))):
                words = benchmark_words(text)
                spans, ids = scanner.scan(words)
                counts.append(len(words))
                hits.append([(a, b, c, d) for (a, b), (c, d) in zip(spans, offsets(text, spans), strict=True)] if spans else [])
                found.append([i for i in ids if i is not None])
            new = {"n_words": pa.array(counts, pa.int64()), "hits": pa.array([[dict(zip(("start", "end", "from", "to"), h, strict=True)) for h in hit] for hit in hits], _HITS), "items": pa.array(found, pa.list_(pa.int64()))}
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | new
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    empty = {"n_words": "bigint", "hits": "array<struct<start:int,end:int,from:int,to:int>>", "items": "array<bigint>"}
    return docs.mapInArrow(scan, docs.withColumns({k: F.lit(None).cast(v) for k, v in empty.items()}).schema)


def with_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with what each text shares with the benchmark.

    ``benchmark`` has ``item_id`` (an integer) and ``text``.  A window is ``window``
    consecutive words of an item, or all words of a shorter one.  Adds (or replaces)
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (sorted
    ids of the items whose windows occur), ``hits`` (merged spans: ``start, end`` in
    words, ``from, to`` in characters, ends exclusive) and ``contaminated``: at least
    a twentieth of the words is hit.  A null or empty text has no words and is clean.
    Items without an id hit words but are not listed; repeated items count once.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    out = None
    for block in range(blocks):
        items = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct()
        found = _scanned(docs if out is None else out.withColumns({"__hits": "hits", "__items": "items"}), [tuple(r) for r in items.toLocalIterator()], window)
        if out is not None:
            found = found.withColumns({"hits": F.concat("__hits", "hits"), "items": F.concat("__items", "items")}).drop("__hits", "__items")
        out = found
    if blocks > 1:
        # Spans of several blocks may overlap; merge them in order.
        merged = F.aggregate(F.array_sort("hits"), F.slice("hits", 1, 0), _merge)
        out = out.withColumn("hits", merged)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return out.withColumns({"n_hit": hit, "items": F.array_sort(F.array_distinct("items"))}).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _merge(done: F.Column, hit: F.Column) -> F.Column:
    last = F.element_at(done, -1)
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"), last["from"].alias("from"), F.greatest(last["to"], hit["to"]).alias("to"))
    return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= hit["start"]), F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(hit)))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark.

    ``doc_id, n_words, n_hit, n_items``, ``items_sha256`` (SHA-256 of the ids of the
    items found, sorted as strings and joined by commas) and ``contaminated``.
    """
    docs = with_contamination(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return docs.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated")
