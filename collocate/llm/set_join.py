"""Documents whose sets of word shingles are nearly equal, found exactly.

Two documents are linked when the Jaccard similarity of their shingle sets is at
least ``similarity``.  The join keeps one inverted list per shingle and skips what
set relations make needless:

1. **Index.**  Tasks send each text's distinct shingles, packed, to the bucket of
   their hash.  Of equal sets in one group of texts only the first is sent.
2. **Rare shingles first.**  Buckets count the sets that hold each shingle and
   send shingles held by several back to their documents.  A document with too few
   of these cannot reach the similarity with any other and leaves the join; most do.
3. **Block skipping.**  A linked pair shares a shingle among the first few of both
   sets in the order of rarity, so only those enter the lists.  A list is cut into
   blocks by set size, and a set meets only its own block and the next smaller one,
   as the sizes of linked sets differ by a third at most.
   Where a shared shingle stands so late in either set that the rest cannot make
   up a link, the pair is skipped.
4. **Derived answers.**  Within a block, each set is first compared with one leader.
   Sets linked to the same leader are in one component, whatever links they have
   among themselves, so the leader's answer serves for all of them.  Only sets that
   are still in different components are then compared with each other.

No link between different texts is lost; copies are never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm import words as W
from collocate.llm.documents import KEY, Texts, numbered_texts
from collocate.operators.components import connected_components
from collocate.session import ensure_checkpoint_dir
from collocate.tables import DOCUMENTS, read_table

SHINGLE = 5
SIMILARITY = 75  # per cent
BUCKET_BYTES = 4 << 20
PACK_BYTES = 8 << 20

_INDEX = pa.schema([("bucket", pa.int32()), ("shingles", pa.binary()), ("docs", pa.binary()), ("lengths", pa.binary()), ("n_docs", pa.int32()), ("sets", pa.binary()), ("members", pa.binary())])
_SET = np.dtype([("doc", "i8"), ("size", "i8"), ("key", "i8"), ("key2", "i8")])
_MEMBER = np.dtype([("doc", "i8"), ("size", "i8"), ("same_as", "i8")])


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _six_bytes(hashes: np.ndarray) -> bytes:
    """The low 48 bits; the bucket number, which grows with the input, stands for the others."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _from_six_bytes(data: bytes, bucket: int) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").reshape(-1) | np.uint64((bucket & 0xFFFF) << 48)


def shingle_sets(texts: list[bytes | None], shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, in order, and their number by text.

    Words are compared with A-Z in lower case.  A text with fewer words than a
    shingle has its whole word sequence as the only one.
    """
    hashes, counts = W.word_hashes([t.lower() if t else t for t in texts])
    row = np.repeat(np.arange(len(texts)), counts)
    keep = np.flatnonzero(W.inside(counts, shingle))
    found, row = W.window_hashes(hashes, shingle)[keep], row[keep]
    short = np.flatnonzero((counts > 0) & (counts < shingle))
    at = W.starts_of(counts)
    whole = [W.window_hashes(hashes[at[i] : at[i] + counts[i]], int(counts[i])) + np.uint64(counts[i]) for i in short]
    found, row = np.concatenate([found, *whole]), np.concatenate([row, short])
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.bincount(row[new], minlength=len(texts))


def _sum_by(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def _by_bucket(bucket: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """Of entries sorted by bucket and document: each bucket's slice, documents and entries of each."""
    if not len(bucket):
        return
    new_bucket = np.concatenate(([True], bucket[1:] != bucket[:-1]))
    runs = np.flatnonzero(new_bucket | np.concatenate(([True], doc[1:] != doc[:-1])))
    lengths = np.diff(np.append(runs, len(bucket))).astype(np.int32)
    borders = np.append(np.flatnonzero(new_bucket), len(bucket))
    run_at = np.searchsorted(runs, borders)
    for a, b, r, s in zip(borders[:-1], borders[1:], run_at[:-1], run_at[1:], strict=True):
        yield int(bucket[a]), slice(a, b), doc[runs[r:s]], lengths[r:s]


def _index_rows(ids: np.ndarray, texts: list[bytes | None], shingle: int, buckets: int) -> Iterator[tuple]:
    found, sizes = shingle_sets(texts, shingle)
    sets = np.zeros(len(texts), _SET)
    sets["doc"], sets["size"] = ids, sizes
    sets["key"], sets["key2"] = _sum_by(W.mix(found), sizes).view(np.int64), _sum_by(W.mix(~found), sizes).view(np.int64)
    sets["key"] = np.where(sizes > 0, sets["key"], ids)  # a text without words is like no other
    _, first, same = np.unique(sets[["size", "key", "key2"]], return_index=True, return_inverse=True)
    sent = np.zeros(len(texts), bool)
    sent[first] = True
    row = np.repeat(np.arange(len(texts)), sizes)
    keep = sent[row]
    found, doc = found[keep], ids[row[keep]]
    bucket = _bucket_of(found, buckets)
    order = np.argsort(bucket, kind="stable")
    found, doc, bucket = found[order], doc[order], bucket[order]
    for b, part, docs, lengths in _by_bucket(bucket, doc):
        yield b, _six_bytes(found[part]), W.packed(docs), W.packed(lengths), len(docs), None, None
    # Equal sets meet where their key leads them; copies of a set that was sent only name it.
    for b, part in _parts(sets[sent]["key"] % buckets):
        yield b, b"", b"", b"", 0, sets[sent][part].tobytes(), None
    members = np.zeros(len(texts), _MEMBER)
    members["doc"], members["size"], members["same_as"] = ids, sizes, ids[first[same.reshape(-1)]]
    yield int(ids[0] % buckets), b"", b"", b"", 0, None, members[~sent].tobytes()


def _parts(target: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``target`` with the places that have it."""
    order = np.argsort(target, kind="stable")
    borders = np.flatnonzero(np.diff(target[order], prepend=target[order][:1] - 1))
    for part in np.split(order, borders[1:]) if len(order) else []:
        yield int(target[part[0]]), part


def _index(docs: DataFrame, shingle: int, buckets: int) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), W.text_bytes(batch.column(1))
            order = np.argsort(ids, kind="stable")  # of equal sets, the smallest id is sent
            ids, texts = ids[order], [texts[i] for i in order]
            for part in W.groups([len(t or b"") for t in texts], PACK_BYTES):
                yield from W.rows(list(_index_rows(ids[part], texts[part], shingle, buckets)), _INDEX).to_batches()

    return docs.mapInArrow(index, "bucket int, shingles binary, docs binary, lengths binary, n_docs int, sets binary, members binary")


_SHARED = pa.schema([("bucket", pa.int32()), ("source", pa.int32()), ("shingles", pa.binary()), ("ranks", pa.binary()), ("docs", pa.binary()), ("lengths", pa.binary()), ("n_docs", pa.int32()), ("members", pa.binary())])


def _shared(buckets: int):
    """Sends shingles that several sets hold to the bucket of their documents."""

    def share(table: pa.Table) -> pa.Table:
        rows, hashes, docs = table.to_pylist(), [], []
        sets, members = [np.zeros(0, _SET)], [np.zeros(0, _MEMBER)]
        for row in rows:
            if row["sets"] is not None:
                sets.append(np.frombuffer(row["sets"], _SET))
            elif row["members"] is not None:
                members.append(np.frombuffer(row["members"], _MEMBER))
            else:
                hashes.append(_from_six_bytes(row["shingles"], row["bucket"]))
                docs.append(np.repeat(W.unpacked(row["docs"], row["n_docs"], np.int64), W.unpacked(row["lengths"], row["n_docs"], np.int32)))
        source, out = rows[0]["bucket"], []
        if hashes:
            found, doc = np.concatenate(hashes), np.concatenate(docs)
            order = np.argsort(found)
            by_hash = found[order]
            new = np.concatenate(([True], by_hash[1:] != by_hash[:-1]))
            held = np.diff(np.append(np.flatnonzero(new), len(found)))
            held_by = np.empty(len(found), np.int64)
            held_by[order] = held[np.cumsum(new) - 1]
            keep = np.flatnonzero(held_by > 1)
            found, doc, rank = found[keep], doc[keep], np.minimum(255, 4 * np.log2(held_by[keep])).astype(np.uint8)
            order = np.lexsort((doc, doc % buckets))
            found, doc, rank = found[order], doc[order], rank[order]
            for b, part, own, lengths in _by_bucket(doc % buckets, doc):
                out.append((b, source, _six_bytes(found[part]), W.packed(rank[part]), W.packed(own), W.packed(lengths), len(own), None))
        sets = np.sort(np.concatenate(sets), order=["size", "key", "key2", "doc"])
        same = sets[["size", "key", "key2"]]
        new = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1]))[: len(sets)])
        own = np.zeros(len(sets), _MEMBER)
        own["doc"], own["size"], own["same_as"] = sets["doc"], sets["size"], np.repeat(sets["doc"][new], np.diff(np.append(new, len(sets))))
        members = np.concatenate([own, *members])
        out += [(b, source, b"", b"", b"", b"", 0, members[part].tobytes()) for b, part in _parts(members["doc"] % buckets)]
        return W.rows(out, _SHARED)

    return share


_SETS = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("same_as", pa.int64()), ("shingles", pa.list_(pa.int64()))])


def _sets_of(similarity: int):
    """Each document of a bucket and the smallest id sent with an equal set.

    That one has its shared shingles, rarest first, if they can be enough for a link.
    """

    def gather(table: pa.Table) -> pa.Table:
        hashes, ranks, docs, members = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], []
        for row in table.to_pylist():
            if row["members"] is not None:
                members.append(np.frombuffer(row["members"], _MEMBER))
                continue
            hashes.append(_from_six_bytes(row["shingles"], row["source"]))
            ranks.append(W.unpacked(row["ranks"], len(hashes[-1]), np.uint8))
            docs.append(np.repeat(W.unpacked(row["docs"], row["n_docs"], np.int64), W.unpacked(row["lengths"], row["n_docs"], np.int32)))
        # An equal row elsewhere may name its own copy; the smallest name is the set's.
        every = np.sort(np.concatenate(members), order=["doc", "same_as"])
        every = every[np.concatenate(([True], every["doc"][1:] != every["doc"][:-1]))]
        found, rank, doc = np.concatenate(hashes), np.concatenate(ranks), np.concatenate(docs)
        order = np.lexsort((found, rank, doc))
        found, doc = found[order], doc[order]
        new = np.concatenate(([True], (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])))[: len(found)]
        found, doc = found[new], doc[new]  # equal rows send a shingle twice
        start = np.searchsorted(doc, every["doc"])
        n = np.searchsorted(doc, every["doc"], side="right") - start
        able = (n > 0) & (100 * n >= similarity * every["size"])
        able &= every["doc"] == every["same_as"]
        row = np.repeat(able, n)
        offsets = np.concatenate(([0], np.cumsum(np.where(able, n, 0)))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[row].view(np.int64)), mask=pa.array(~able))
        return pa.Table.from_arrays([*(pa.array(np.ascontiguousarray(every[c])) for c in _MEMBER.names), lists], schema=_SETS)

    return gather


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The ``pairs`` (``a, b``) that reach the similarity, as ``src, dst``."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"set_{name}"))

    both = F.size(F.array_intersect("set_a", "set_b"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", both.alias("both"), (F.col("size_a") + F.col("size_b")).alias("sum"))
    return sized.filter((100 + similarity) * F.col("both") >= similarity * F.col("sum")).select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint()


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Components of documents linked by near-equal shingle sets.

    ``docs`` has ``doc_id`` (an integer) and ``text``.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to, for
    every row with an id.  A text without words, or null, has no shingles and no
    links.  Rows that share an id but not the text are different documents.  Equal rows
    count as one document.
    """
    texts = numbered_texts(docs)
    found = texts.with_ids(_linked_texts(texts, shingle, similarity), "component_id")
    return texts.rows.select("doc_id", KEY).filter("doc_id is not null").join(found, KEY, "left").select(
        "doc_id", F.coalesce("size", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def without_similar_documents(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with only the first document of each component that links make.

    That is the one with the smallest id; of several texts with that id, a hash of the
    text decides.  Rows without an id stay, and so do all equal rows of a kept one.
    """
    texts = numbered_texts(docs)
    others = _linked_texts(texts, shingle, similarity).filter(F.col("component_id") != F.col(KEY)).select(KEY)
    return texts.rows.join(others, KEY, "left_anti").select(docs.columns)


def _linked_texts(texts: Texts, shingle: int, similarity: int) -> DataFrame:
    """``KEY, size, component_id`` of every numbered text; the component is a number too."""
    ensure_checkpoint_dir(texts.rows.sparkSession)
    buckets = max(1, texts.n_bytes // BUCKET_BYTES)
    sets = (
        _index(texts.distinct, shingle, buckets)
        .groupBy("bucket").applyInArrow(_shared(buckets), "bucket int, source int, shingles binary, ranks binary, docs binary, lengths binary, n_docs int, members binary")
        .groupBy("bucket").applyInArrow(_sets_of(similarity), "doc_id bigint, size bigint, same_as bigint, shingles array<bigint>")
        .checkpoint()
    )
    components = _components(sets.filter("shingles is not null").select("doc_id", "size", "shingles"), similarity)
    # A copy may name a set that itself names an equal one sent by another task.
    named = sets.select(F.col("doc_id").alias("same_as"), F.col("same_as").alias("set"))
    found = sets.select("doc_id", "size", "same_as").join(named, "same_as").join(components.withColumnRenamed("doc_id", "set"), "set", "left")
    return found.select(F.col("doc_id").alias(KEY), "size", F.coalesce("component", "set").alias("component_id"))


def _components(held: DataFrame, similarity: int) -> DataFrame:
    """``doc_id, component`` of every set in ``held``, which are all different."""
    # The first shingles of a set in the order of rarity; a linked pair shares one
    # at which enough of both sets is left (``rest``) to reach the similarity.
    shared = F.size("shingles")
    least = F.ceil(F.col("size") * similarity / 100)
    block = F.floor(F.log(F.col("size").cast("double")) / (math.log(100 / similarity) * 1.001))
    lists = held.select("doc_id", "size", shared.alias("shared"), block.alias("block"), F.posexplode(F.slice("shingles", 1, (shared - least + 1).cast("int"))).alias("at", "shingle")).select(
        "shingle", "block", "doc_id", "size", (F.col("shared") - F.col("at")).alias("rest"))
    meets = F.explode(F.array("block", F.col("block") + 1)).alias("meets")  # its own block and the next larger sets

    def enough(a: str, b: str) -> F.Column:
        return (100 + similarity) * F.least(f"{a}rest", f"{b}rest") >= similarity * (F.col(f"{a}size") + F.col(f"{b}size"))

    def pairs(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    leaders = lists.groupBy("shingle", "block").agg(F.min_by(F.struct("doc_id", "size", "rest"), "doc_id").alias("leader")).select("shingle", meets, "leader")
    first = lists.join(leaders.withColumnRenamed("meets", "block"), ["shingle", "block"]).filter((F.col("doc_id") != F.col("leader.doc_id")) & enough("", "leader."))
    nodes = held.select(F.col("doc_id").alias("node"))
    links = _linked(pairs(first, "doc_id", "leader.doc_id"), held, similarity)
    known = connected_components(nodes, links, [])

    # Sets of a list in one component need no more comparisons.  Whole components are
    # skipped by their largest rest and smallest set before single sets meet.
    lists = lists.join(known.withColumnRenamed("node", "doc_id"), "doc_id")
    several = lists.groupBy("shingle").agg((F.min("component") != F.max("component")).alias("several")).filter("several").select("shingle")
    lists = lists.join(several, "shingle").checkpoint()
    others = lists.groupBy("shingle", "block", "component").agg(F.max("rest").alias("rest"), F.min("size").alias("size")).select("shingle", meets, F.struct("block", "component", "rest", "size").alias("other"))
    near = lists.join(others.withColumnRenamed("meets", "block"), ["shingle", "block"]).filter((F.col("component") != F.col("other.component")) & enough("", "other."))
    near = near.select("shingle", F.struct("doc_id", "size", "rest").alias("set"), F.col("other.block").alias("block"), F.col("other.component").alias("component"))
    second = near.join(lists, ["shingle", "block", "component"]).filter(enough("", "set."))
    links = _linked(pairs(second, "doc_id", "set.doc_id"), held, similarity)

    def label(end: str) -> DataFrame:
        return known.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))

    links = links.join(label("src"), "src").join(label("dst"), "dst").select(F.col("of_src").alias("src"), F.col("of_dst").alias("dst"))
    merged = connected_components(known.select(F.col("component").alias("node")).distinct(), links, [])
    return known.join(merged.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component").select(F.col("node").alias("doc_id"), F.col("whole").alias("component"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: ``doc_id, n_shingles, component_id``."""
    return similar_documents(read_table(spark, data_dir, DOCUMENTS))
