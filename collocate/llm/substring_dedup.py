"""Removal of long passages that an earlier document already has.

Every run of ``window`` consecutive words is an edge of a de Bruijn graph: it
leads from the node of its first ``window - 1`` words to that of its last.  An
edge that documents with different ids share is repeated; all but its
occurrences in the smallest id are to go.  The work has four steps:

1. **Edges.**  Each task hashes the windows of its texts and sends them, packed,
   to the bucket of their anchor (the 3-word run with the smallest hash within
   the window).  Neighbouring windows mostly share an anchor, so a bucket gets
   short paths rather than single edges.  Repeats within one group of texts are
   settled before the exchange, which leaves few rows of a very frequent passage.
2. **Repeated edges.**  A bucket finds each edge's first source, by document id
   and word position, and joins neighbouring repeated edges whose sources are
   neighbours too.
3. **Compaction.**  Pieces of a path lie in several buckets.  A join on the nodes
   between them finds where a path starts and ends; the source coordinates verify
   that the whole path is one passage of one earlier document and not a chain of
   passages from several.
4. **Removal.**  The spans meet their texts in a join on the document id.

Edges are told apart by 56-bit hashes within a bucket.  The bucket number comes from an
independent hash and grows with the input, and so does what tells edges apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm import words as W
from collocate.llm.documents import KEY, numbered_texts, saved
from collocate.tables import DOCUMENTS, read_table

WINDOW = 13
ANCHOR = 3
# Bytes of text for each bucket and for each group of texts that a task packs
# at once; a bucket needs about 20 times as much memory in one Python worker.
BUCKET_BYTES = 4 << 20
PACK_BYTES = 8 << 20
_EDGE_BYTES = 7

_PACKED = "bucket int, hashes binary, docs binary, starts binary, lengths binary, n_runs int, settled binary"
_PIECE = np.dtype([("doc", "i8"), ("start", "i4"), ("length", "i4"), ("source", "i8"), ("source_start", "i4")])
_PIECES = "doc_id bigint, start int, length int, source_id bigint, source_start int"


def _paths(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> np.ndarray:
    """Neighbouring edges with neighbouring sources as one piece each."""
    if not len(doc):
        return np.zeros(0, _PIECE)
    broken = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1) | (source[1:] != source[:-1]) | (source_at[1:] != source_at[:-1] + 1)
    first = np.concatenate(([0], np.flatnonzero(broken) + 1))
    out = np.zeros(len(first), _PIECE)
    out["doc"], out["start"], out["source"], out["source_start"] = doc[first], at[first], source[first], source_at[first]
    out["length"] = np.diff(np.append(first, len(doc)))
    return out


def _first_of_equal(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each edge, the first equal one; ``order`` sorts by hash, then by source."""
    by_hash = hashes[order]
    new = np.concatenate(([True], by_hash[1:] != by_hash[:-1]))
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def _pack(ids: np.ndarray, texts: list[bytes | None], window: int, buckets: int) -> Iterator[tuple]:
    """One row for each bucket that these texts, in id order, have edges for."""
    hashes, counts = W.word_hashes(texts)
    edges = W.window_hashes(hashes, window)
    keep = np.flatnonzero(W.inside(counts, window))
    if not len(keep):
        return
    anchor = W.window_hashes(hashes, min(ANCHOR, window))
    span = window - min(ANCHOR, window) + 1
    smallest = anchor[: len(edges)].copy()
    for j in range(1, span):
        np.minimum(smallest, anchor[j : j + len(edges)], out=smallest)
    row = np.repeat(np.arange(len(texts)), counts)[keep]
    at = (keep - W.starts_of(counts)[row]).astype(np.int32)
    edges, smallest, doc = edges[keep], smallest[keep], ids[row]
    first = _first_of_equal(edges, np.argsort(edges, kind="stable"))
    settled = doc[first] < doc
    pieces = _paths(doc[settled], at[settled], doc[first[settled]], at[first[settled]])

    keep = np.flatnonzero(~settled)
    bucket = (smallest[keep] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, keep = bucket[order], keep[order]
    edges, doc, at = edges[keep], doc[keep], at[keep]
    new_bucket = np.concatenate(([True], bucket[1:] != bucket[:-1]))
    new_run = new_bucket | np.concatenate(([True], (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)))
    runs = np.flatnonzero(new_run)
    lengths = np.diff(np.append(runs, len(edges)))
    edge_from = np.flatnonzero(new_bucket)
    run_from = np.searchsorted(runs, edge_from)
    for i, (e, r) in enumerate(zip(edge_from, run_from, strict=True)):
        e_to = edge_from[i + 1] if i + 1 < len(edge_from) else len(edges)
        r_to = run_from[i + 1] if i + 1 < len(run_from) else len(runs)
        own = runs[r:r_to]
        yield (int(bucket[e]), edges[e:e_to].view(np.uint8).reshape(-1, 8)[:, :_EDGE_BYTES].tobytes(), W.packed(doc[own]), W.packed(at[own]), W.packed(lengths[r:r_to].astype(np.int32)), len(own), None)
    if len(pieces):
        yield (int(ids[0] % buckets), b"", b"", b"", b"", 0, W.packed(pieces.view(np.uint8)) + len(pieces).to_bytes(4, "little"))


_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary()), ("lengths", pa.binary()), ("n_runs", pa.int32()), ("settled", pa.binary())])


def _packed_edges(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            texts = W.text_bytes(batch.column(1))
            texts, ids = [texts[i] for i in order], ids[order]
            for part in W.groups([len(t or b"") for t in texts], PACK_BYTES):
                if rows := list(_pack(ids[part], texts[part], window, buckets)):
                    yield W.rows(rows, _PACKED_ARROW).to_batches()[0]

    return docs.mapInArrow(pack, _PACKED)


def _repeated(table: pa.Table) -> pa.Table:
    """Pieces of repeated paths among the edges of one bucket."""
    hashes, docs, at, found = [], [], [], []
    for row in table.to_pylist():
        if row["settled"]:
            n = int.from_bytes(row["settled"][-4:], "little")
            found.append(W.unpacked(row["settled"][:-4], n * _PIECE.itemsize, np.uint8).view(_PIECE))
            continue
        n = row["n_runs"]
        lengths = W.unpacked(row["lengths"], n, np.int32)
        wide = np.zeros((len(row["hashes"]) // _EDGE_BYTES, 8), np.uint8)
        wide[:, :_EDGE_BYTES] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, _EDGE_BYTES)
        hashes.append(wide.view(np.uint64).reshape(-1))
        docs.append(np.repeat(W.unpacked(row["docs"], n, np.int64), lengths))
        offset = np.arange(len(hashes[-1])) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at.append(np.repeat(W.unpacked(row["starts"], n, np.int32), lengths) + offset)
    if hashes:
        edges, doc, at = np.concatenate(hashes), np.concatenate(docs), np.concatenate(at)
        order = np.argsort(doc, kind="stable")
        order = order[np.argsort(edges[order], kind="stable")]
        first = _first_of_equal(edges, order)
        again = np.flatnonzero(doc[first] < doc)
        again = again[np.lexsort((at[again], doc[again]))]
        found.append(_paths(doc[again], at[again], doc[first[again]], at[first[again]]))
    out = np.concatenate(found)
    return pa.table([out["doc"], out["start"], out["length"], out["source"], out["source_start"]], names=["doc_id", "start", "length", "source_id", "source_start"])


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Passages of at least ``window`` words that also stand in a document with a smaller id.

    ``docs`` has ``doc_id`` (an integer) and ``text``.  Returns one row for each
    longest path: ``doc_id, start, end, source_id, source_start``, in words from 0,
    ``end`` exclusive.  The source is the smallest id found for the passage.  Different
    texts of one id are different documents, of which the passages name only the id.
    """
    texts = numbered_texts(docs)
    return texts.with_ids(_passages(texts.distinct, texts.n_bytes, window), "doc_id", "source_id")


def _passages(docs: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Repeated passages of documents that each stand once in ``docs``."""
    packed = _packed_edges(docs, window, max(1, n_bytes // BUCKET_BYTES))
    pieces = packed.groupBy("bucket").applyInArrow(_repeated, _PIECES)
    pieces = saved(pieces, "repeated-pieces").withColumn("shift", F.col("source_start") - F.col("start"))
    path = ["doc_id", "source_id", "shift"]
    # The nodes where pieces start and end, in words.  Inside a path the end of one piece is
    # the start of the next, so nodes of only one kind are the ends of whole paths.
    begin = pieces.select(*path, F.col("start").alias("node"), F.lit(True).alias("starts"))
    stop = pieces.select(*path, (F.col("start") + F.col("length")).alias("node"), F.lit(True).alias("ends"))
    nodes = begin.join(stop, [*path, "node"], "full").filter("starts is null or ends is null")
    paths = nodes.groupBy(*path).agg(
        F.array_sort(F.collect_list(F.when(F.col("starts"), F.col("node")))).alias("start"),
        F.array_sort(F.collect_list(F.when(F.col("ends"), F.col("node") + F.lit(window - 1)))).alias("end"))
    return paths.select(*path, F.inline(F.arrays_zip("start", "end"))).select(
        "doc_id", "start", "end", "source_id", (F.col("start") + F.col("shift")).alias("source_start"))


_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _cut(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``text`` without the words in ``spans``, and how many words that takes."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    gone = np.zeros(len(starts) + 1, np.int64)
    for span in spans:
        gone[span["start"]] += 1
        gone[span["end"]] -= 1
    gone = np.cumsum(gone[:-1]) > 0
    borders = np.flatnonzero(np.concatenate(([True], gone[1:] != gone[:-1])))
    to = np.append(starts[borders[1:]], len(text))
    begin = np.where(borders == 0, 0, starts[borders])
    return b"".join(text[b:t] for b, t, g in zip(begin, to, gone[borders], strict=True) if not g), int(gone.sum())


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every word removed that a repeated passage covers.

    All columns stay, with ``text`` shortened; ``n_words`` (before) and
    ``n_removed`` are added, or replaced if ``docs`` has such columns.  White space
    between kept words stays as it is.  A null text has no words and stays null.
    Rows without an id are left as they are and are no source for others.  Rows that
    share an id but not the text are different documents; which of them counts as the
    earlier one is fixed by a hash of the text.  Equal rows get equal results.
    """
    texts = numbered_texts(docs)
    spans = _passages(texts.distinct, texts.n_bytes, window).groupBy(F.col("doc_id").alias(KEY)).agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    rows = texts.rows.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    joined = rows.join(spans, KEY, "left").select(*docs.columns, "__spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            at, n = names.index("text"), batch.num_rows
            texts, spans = W.text_bytes(batch.column(at)), batch.column(names.index("__spans")).to_pylist()
            total, removed = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for i, text in enumerate(texts):
                total[i] = len(text.split()) if text else 0
                if spans[i]:
                    texts[i], removed[i] = _cut(text, spans[i])
            columns = dict(zip(names, batch.columns, strict=True))
            columns |= {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(total), "n_removed": pa.array(removed)}
            columns.pop("__spans")
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return joined.mapInArrow(remove, docs.schema)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each document.

    ``doc_id, n_words, n_removed`` and ``kept_sha256``, the SHA-256 of the kept
    words joined by single spaces.
    """
    docs = without_repeated_passages(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"))
    white = " \t\n\x0b\f\r"
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(white)), "[ \\t-\\r]+", " ")
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
