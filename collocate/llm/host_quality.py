"""Quality rules on documents, and on the hosts that keep failing them.

Every text is measured and judged by two base rules.  The failures are then added up
by host.  A host with few documents says little, so its failure rate is shrunk towards
a beta prior fitted to all hosts; a host goes, with all its documents, only when even
the low end of its shrunken rate is too high.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.documents import saved
from collocate.operators.joins import bounded_broadcast
from collocate.session import ensure_checkpoint_dir
from collocate.tables import DOCUMENTS, read_table

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
MOST_FAILING = 0.5  # of a host's documents
_SPACE = r"[ \t-\r]+"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _windows(items: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` items, a power of two: each joins two of half the size."""
    if size == 1:
        return items

    def joined(half: Column) -> Column:
        n = F.size(half) - size // 2
        return F.zip_with(F.slice(half, F.lit(1), n), F.slice(half, F.lit(1 + size // 2), n), lambda a, b: F.xxhash64(a, b))

    return _bound(_windows(items, size // 2), joined)


def _repeated_words(windows: Column, size: int) -> Column:
    """Words covered by windows that occur twice or more, from the windows' hashes in order."""

    def covered(ordered: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"], F.lit(False))

        again = F.array_sort(F.transform(F.filter(ordered, lambda w, i: same(i, i - 1) | same(i, i + 1)), lambda w: w["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(again, start, lambda done, at: F.struct((done["n"] + at + size - F.greatest(at, done["end"])).alias("n"), (at + size).alias("end")))["n"]

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _bound(ordered, covered)).otherwise(0)


def _counts(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
        "n_dup_lines": _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": F.when(F.size(words) > WINDOW, _bound(_windows(words, WINDOW), lambda found: _repeated_words(found, WINDOW))).otherwise(0),
    }
    return F.struct(*(c.cast("long").alias(n) for n, c in counts.items()))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each text and ``base_failed``; existing columns of these names go.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of eight that the text has twice or more.  A text
    fails with under 20 words or with over 30 % repeated words.  Null has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = _bound(F.filter(F.split(text, _SPACE), lambda w: w != ""), lambda words: _counts(text, words))
    columns = [c for c in docs.columns if c not in (*_COUNTS, "base_failed")]
    # inline() keeps filters on the counts from being moved below, where they would count again.
    docs = docs.select(*columns, F.inline(F.array(counts)))
    return docs.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def host_verdicts(judged: DataFrame, host: str) -> DataFrame:
    """Each host's documents, failures, shrunken failure ``rate`` and whether it is ``rejected``.

    ``judged`` has ``host`` and ``base_failed``.  Documents without a host are not counted.
    The prior has the mean and spread of the hosts' own rates.
    """
    hosts = judged.filter(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    found = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean = min(max(found[0] or 0.0, 0.001), 0.999)
    strength = min(max(mean * (1 - mean) / max(found[1] or 0.0, 1e-6) - 1, 2.0), 1000.0)
    total = F.col("n_docs") + strength
    shrunk = (F.col("n_failed") + mean * strength) / total
    low = F.col("rate") - 2 * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (total + 1))
    return hosts.withColumn("rate", shrunk).withColumn("rejected", low > MOST_FAILING)


def judged_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs``, without their text, with the counts of ``measured`` and ``kept``.

    A document is kept if it passes the base rules and its host is not rejected.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    judged = measured(docs).drop("text").checkpoint()  # texts are measured once; what stays is small
    rejected = host_verdicts(judged, host).filter("rejected").select(host, F.lit(True).alias("__rejected")).checkpoint()
    judged = judged.join(bounded_broadcast(rejected), host, "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("__rejected", F.lit(False))).drop("__rejected")


def kept_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judged_documents`` keeps, unchanged."""
    ensure_checkpoint_dir(docs.sparkSession)
    row = docs.select(F.struct(*docs.columns).alias("row"), "text", F.col(host).alias("host"))
    # Texts are measured once; of those that fail, only the failure is kept.
    judged = saved(measured(row).select("host", "base_failed", F.when(~F.col("base_failed"), F.col("row")).alias("row")), "judged-documents")
    rejected = host_verdicts(judged.select("host", "base_failed"), "host").filter("rejected").select("host").checkpoint()
    # Few hosts are ever rejected; a counted broadcast spares the texts a shuffle by host.
    return judged.filter("not base_failed").join(bounded_broadcast(rejected), "host", "left_anti").select("row.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document; the documents' sources are their hosts."""
    docs = judged_documents(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text", "source"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
