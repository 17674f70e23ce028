"""Licence notices and texts in documents, by likeness to licence templates.

Texts are normalised to lower-case words.  Runs of words of about a template's length are
compared with it by the Dice coefficient of their sets of word pairs, wherever they stand:
in a line, across lines or within a longer sentence.  A run that is like a template has
most of its pairs, so few texts need their runs looked at: first a text must have one of
the template's telling words, then enough of its pairs.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.license_templates import NOTICES
from collocate.tables import DOCUMENTS, read_table

LIKENESS = 0.75
# Runs are tried in lengths that differ by this factor, and by one word at least.
LENGTH_STEP = 1.05
_TEMPLATES = "array<struct<license:string,pairs:array<string>,lengths:array<int>>>"
_COMMON = frozenset("a all an and any are as at be by can for from has in is it not of on or that the this to under use used with you".split())


def _bound(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))


def _telling_words(pairs: list[str], ratio: float) -> set[str]:
    """Words of which every run with the share ``ratio`` of the ``pairs`` has one; long ones first."""
    left, found = set(pairs), set()
    for word in sorted({w for p in pairs for w in p.split(" ")}, key=lambda w: (w in _COMMON or w.isdigit(), -len(w), w)):
        if len(left) < ratio * len(pairs):
            break
        found.add(word)
        left = {p for p in left if word not in p.split(" ")}
    return found


def _lengths(n: int, ratio: float) -> list[int]:
    """Numbers of pairs that a run like a template of ``n`` pairs can have, in small steps."""
    found, length = {n}, max(1, int(n * ratio))
    while length <= n / ratio:
        found.add(length)
        length = max(length + 1, int(length * LENGTH_STEP))
    return sorted(found)


def with_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, likeness: float = LIKENESS, separator: str = "\n") -> DataFrame:
    """``docs`` with the licence notices found in each text.

    ``notices`` pairs a licence with the text of a template, of two words at least.
    Adds (or replaces) ``notices``, in the order of the text: the number of the passage
    where the notice begins, from 0, the licence of the likeliest template and the
    coefficient.  Of runs that overlap, the one with the most pairs of its template counts,
    then the likeliest, then the earliest, then the first licence by name.  ``separator`` is the regular expression between passages.
    Null and empty texts have no notices.
    """
    rows = docs.sparkSession.createDataFrame(notices, "license string, text string").select("license", _pairs(_words(F.col("text"))).alias("pairs")).collect()
    # Dice of sets of n and m pairs is at most 2 min(n, m) / (n + m).
    ratio = likeness / (2 - likeness)
    known = [{"license": r.license, "pairs": sorted(set(r.pairs)), "lengths": _lengths(len(r.pairs), ratio)} for r in rows]
    templates = F.from_json(F.lit(json.dumps(known)), _TEMPLATES)
    telling = F.split(F.lit(" ".join(sorted(set().union(*(_telling_words(t["pairs"], ratio) for t in known))))), " ")
    every = F.split(F.lit("\n".join(sorted({p for t in known for p in t["pairs"]}))), "\n")

    def runs(pairs: Column, template: Column) -> Column:
        """Runs that are like the template and begin with one of its pairs."""
        own = template["pairs"]

        def run(at: Column, length: Column) -> Column:
            sizes = _bound(F.array_distinct(F.slice(pairs, at, length)), lambda p: F.struct(F.size(F.array_intersect(p, own)).alias("shared"), F.size(p).alias("n")))
            return _bound(sizes, lambda s: F.struct(
                (-s["shared"]).alias("shared"), (-2 * s["shared"] / (s["n"] + F.size(own))).alias("order"), at.alias("start"), template["license"].alias("license"), (at + length).alias("end")))

        starts = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda at: F.array_contains(own, F.get(pairs, at - 1)))
        fits = F.flatten(F.transform(starts, lambda at: F.transform(F.filter(template["lengths"], lambda n: at + n <= F.size(pairs) + 1), lambda n: run(at, n))))
        return F.filter(fits, lambda r: r["order"] <= -likeness)

    def chosen(found: Column) -> Column:
        """Of runs that overlap, the best one.  Shared pairs come first, as a shorter run may leave out the version."""
        none = F.filter(found, lambda r: F.lit(False))
        return F.aggregate(F.array_sort(found), none, lambda kept, r: F.when(F.exists(kept, lambda k: (r["start"] <= k["end"]) & (k["start"] <= r["end"])), kept).otherwise(F.concat(kept, F.array(r))))

    def search(pairs: Column) -> Column:
        likely = _bound(F.array_intersect(pairs, every), lambda common: F.when(
            F.size(common) > 0, F.filter(templates, lambda t: F.size(F.array_intersect(common, t["pairs"])) >= ratio * F.size(t["pairs"]))))
        return _bound(likely, lambda ts: F.when(F.size(ts) > 0, _bound(F.flatten(F.transform(ts, lambda t: runs(pairs, t))), chosen)))

    text = F.coalesce(F.col("text"), F.lit(""))
    found = _bound(_words(text), lambda w: F.when(F.arrays_overlap(w, telling), _bound(_pairs(w), search)))

    def placed(found: Column) -> Column:
        """Each run with the number of passages that end before it."""
        sizes = F.transform(F.split(text, separator), lambda passage: F.size(_words(passage)))
        ends = F.aggregate(sizes, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
        return _bound(ends, lambda e: F.transform(F.array_sort(F.transform(found, lambda r: F.struct(r["start"], r["license"], r["order"]))), lambda r: F.struct(
            (F.size(F.filter(e, lambda end: end < r["start"])) - 1).alias("passage"), r["license"].alias("license"), (-r["order"]).alias("dice"))))

    none = F.array().cast("array<struct<passage:int,license:string,dice:double>>")
    notices_found = _bound(found, lambda f: F.when(F.size(f) > 0, placed(f)).otherwise(none))
    return docs.select(*(c for c in docs.columns if c != "notices"), F.inline(F.array(F.struct(notices_found.alias("notices")))))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document declares.

    ``doc_id, n_notices, licenses`` (distinct, by name) and ``dice``, the best
    coefficient, null without a notice.
    """
    docs = with_licenses(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"))
    return docs.select(
        "doc_id", F.size("notices").alias("n_notices"),
        F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["license"]))).alias("licenses"),
        F.array_max(F.transform("notices", lambda n: n["dice"])).alias("dice"))
