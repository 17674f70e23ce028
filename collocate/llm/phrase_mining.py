"""Fixed phrases of a text corpus, per language, by how much more often they occur than
their parts would suggest.

Texts are read once and kept as blocks: the distinct words of a few million characters,
each once, and the sequence of their numbers.  From then on only words that are frequent
in the whole corpus matter; they get corpus-wide ids, which every block receives for its
own words through a join, so no task holds the vocabulary.  Pairs and triples of ids are
counted exactly in counting quotient filters (see ``ngram_filters``), first within a task
and then by merging the filters of all tasks, bucket by bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.documents import saved
from collocate.llm.ngram_filters import Filter, Permutation, counted, permutation
from collocate.llm.words import packed, text_bytes, unpacked
from collocate.operators.ranking import top_k
from collocate.tables import DOCUMENTS, read_table

BLOCK_BYTES = 1 << 25
TASK_ENTRIES = 1 << 22  # n-grams that a task gathers before it counts them
BUCKET_ENTRIES = 1 << 22
UNKNOWN = "und"

# Every sign that ends a piece becomes a full stop, a word of its own; tabs become spaces.
_FOLDED = bytearray(range(256)).lower()
for _sign in b".,;:!?\n\v\f\r":
    _FOLDED[_sign] = ord(".")
_FOLDED[ord("\t")] = ord(" ")


def word_codes(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of a text, and each word's number in order; number 0 ends a piece."""
    signs = np.frombuffer(b"." + text.translate(_FOLDED), np.uint8)
    inside, stop = signs != ord(" "), signs == ord(".")
    starts = np.ones(len(signs), bool)
    starts[1:] = ~inside[:-1] | stop[1:] | stop[:-1]
    offsets = np.append(np.flatnonzero(starts[inside]), np.count_nonzero(inside))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(signs[inside])])
    coded = words.dictionary_encode()
    return coded.dictionary.cast(pa.binary()).cast(pa.string()), coded.indices.to_numpy().astype(np.int32)


_BLOCK = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("n", pa.int64()), ("length", pa.int64()), ("codes", pa.binary())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, size, number = defaultdict(list), 0, TaskContext.get().partitionId() << 32

    def closed() -> Iterator[pa.RecordBatch]:
        nonlocal number
        for lang, own in texts.items():
            words, codes = word_codes(b".".join(own))
            counts = np.bincount(codes, minlength=len(words))[1:]
            row = [number, lang, words[1:], counts, int(counts.sum()), len(codes), packed(codes)]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _BLOCK, strict=True)], schema=_BLOCK)
            number += 1

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            texts[lang].append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield from closed()
                texts, size = defaultdict(list), 0
    yield from closed()


def word_blocks(docs: DataFrame) -> DataFrame:
    """``block, lang, words, counts, n, length, codes`` of all texts, saved."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)), "text").filter("text is not null")
    return saved(texts.mapInArrow(_blocks, "block bigint, lang string, words array<string>, counts array<bigint>, n bigint, length bigint, codes binary"), "word-blocks")


def frequent_words(blocks: DataFrame, least: int) -> tuple[DataFrame, int]:
    """``lang, word, count, id`` of words that occur ``least`` times in their language; the last id.

    An id is the number of the row's partition and its place there in as few bits as both take.
    """
    each = blocks.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("count"))))
    words = each.groupBy("lang", "word").agg(F.sum("count").alias("count")).filter(F.col("count") >= least)
    words = saved(words.withColumn("row", F.monotonically_increasing_id()), "frequent-words")
    place = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    partitions, places = words.agg(F.max(F.shiftright("row", 33)), F.max(place)).first()
    bits = (places or 0).bit_length()
    ids = (F.shiftleft(F.shiftright("row", 33), bits) + place + 1).alias("id")
    return words.select("lang", "word", "count", ids), ((partitions or 0) + 1 << bits)


_FILTER = pa.schema([("bucket", pa.int64()), ("n", pa.int64()), ("quotient_bits", pa.int32()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])
_FILTER_DDL = "bucket bigint, n bigint, quotient_bits int, runs binary, remainders binary, counts binary"


def _filters(grams: list[np.ndarray], deal: Permutation) -> Iterator[pa.RecordBatch]:
    """A filter for each bucket that the n-grams (rows of three ids) fall into."""
    buckets, numbers = deal.dealt(*np.concatenate(grams, axis=1))
    order = np.argsort(buckets, kind="stable")
    buckets, numbers = buckets[order], numbers[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] + np.uint64(1)))
    rows = [(int(buckets[a]), *Filter.of(*counted(numbers[a:b]), deal.own_bits)) for a, b in zip(starts, [*starts[1:], len(numbers)], strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FILTER, strict=True)], schema=_FILTER)


def frequent_ngrams(blocks: DataFrame, words: DataFrame, deal: Permutation, least: int) -> DataFrame:
    """``ids, count`` of all pairs and triples of words that occur ``least`` times within pieces."""
    each = blocks.select("block", "lang", F.posexplode("words").alias("code", "word"))
    ids = each.join(words, ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("ids"))
    coded = ids.join(blocks.select("block", "length", "codes"), "block").select("length", "codes", "ids.code", "ids.id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, size = [], 0
        for batch in batches:
            for length, codes, code, own in zip(*batch.columns, strict=True):
                codes = unpacked(codes.as_py(), length.as_py(), np.int32)
                table = np.zeros(int(codes.max()) + 1, np.uint64)  # 0: a rare word or the end of a piece
                table[code.values.to_numpy() + 1] = own.values.to_numpy()
                for start in range(0, len(codes), TASK_ENTRIES // 2):
                    run = table[codes[start : start + TASK_ENTRIES // 2 + 2]]
                    first = run[: TASK_ENTRIES // 2]
                    second, third = (np.append(run[i:], np.zeros(i, np.uint64))[: len(first)] for i in (1, 2))
                    pair = (first > 0) & (second > 0)
                    triple = pair & (third > 0)
                    grams += [np.stack([np.zeros(np.count_nonzero(pair), np.uint64), first[pair], second[pair]]), np.stack([first[triple], second[triple], third[triple]])]
                    size += len(grams[-1][0]) + len(grams[-2][0])
                    if size >= TASK_ENTRIES:
                        yield from _filters(grams, deal)
                        grams, size = [], 0
        if size:
            yield from _filters(grams, deal)

    def merge(table: pa.Table) -> pa.Table:
        numbers, counts = zip(*(Filter(*f.values()).entries(deal.own_bits) for f in table.drop_columns(["bucket"]).to_pylist()), strict=True)
        numbers, counts = counted(np.concatenate(numbers), np.concatenate(counts))
        often = counts >= least
        a, b, c = (x.astype(np.int64) for x in deal.ids(table["bucket"][0].as_py(), numbers[often]))
        return pa.table({"a": a, "b": b, "c": c, "count": counts[often]})

    filters = coded.mapInArrow(count, _FILTER_DDL)
    found = filters.groupBy("bucket").applyInArrow(merge, "a bigint, b bigint, c bigint, count bigint")
    ids = F.when(F.col("a") > 0, F.array("a", "b", "c")).otherwise(F.array("b", "c"))
    return found.select(ids.alias("ids"), "count")


def scored_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``ids, a, l, r, score`` of each phrase at its weakest cut."""
    counts = phrases.unionByName(words.select(F.array("id").alias("ids"), "count"))

    def part(name: str) -> DataFrame:
        return counts.select(F.col("ids").alias(f"{name}_ids"), F.col("count").alias(name))

    cut = F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut")
    cuts = phrases.select("ids", F.col("count").alias("a"), cut)
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("cut")).alias("l_ids"), F.expr("slice(ids, cut + 1, size(ids) - cut)").alias("r_ids"))
    joined = cuts.join(part("l"), "l_ids").join(part("r"), "r_ids")
    score = F.expr("(1000000BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    return joined.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select("ids", "a", "best.l", "best.r", "best.score")


def without_fragments(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases that do not mostly occur (``share`` percent) as a part of one longer phrase."""
    inner = F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids")
    longer = phrases.filter(F.size("ids") > 2).select(inner, "count").groupBy("ids").agg(F.max("count").alias("longer"))
    part = 100 * F.col("longer") >= share * F.col("count")
    return phrases.join(longer, "ids", "left").filter(~F.coalesce(part, F.lit(False))).drop("longer")


def mined_phrases(docs: DataFrame, least: int = 10, share: int = 50, k: int = 2000) -> DataFrame:
    """The ``k`` most fixed phrases of two or three words per language.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); all texts count in full, null ones
    as empty.  ASCII capitals are lowered, and phrases end at ``. , ; : ! ?`` and line ends.
    A phrase occurs ``least`` times.  Its score is a million times its count squared over
    the product of its two parts' counts, rounded down, at the cut where that is lowest.
    Fragments of longer phrases are left out (see :func:`without_fragments`).  Equal scores
    are ordered by count, then by phrase.

    Columns: lang, rank, phrase, a (the phrase's count), l, r (its parts' counts), n (words
    of the language), score.
    """
    blocks = word_blocks(docs)
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    n = totals.agg(F.sum("n")).first()[0] or 0
    words, last = frequent_words(blocks, least)
    phrases = saved(frequent_ngrams(blocks, words, permutation(last, 2 * n, BUCKET_ENTRIES), least), "phrases")
    kept = scored_phrases(phrases, words).join(without_fragments(phrases, share).select("ids"), "ids")
    spelled = kept.select("*", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    named = spelled.groupBy("ids", "a", "l", "r", "score", "lang").agg(text.alias("phrase")).join(totals, "lang")
    best = top_k(named, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], k)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed phrases of all documents."""
    return mined_phrases(read_table(spark, data_dir, DOCUMENTS))
