"""Raw n-gram records: parsing, quarantine and re-delivery handling.

A raw table has one row per delivered record: ``shard``, ``rec_key`` (the
record's offset in its shard), the raw text ``value``, ``corpus`` and
``delivered_at``.  Unigram values read ``word year count [volumes…]`` and are
split on any white space without trimming; bigram values read
``w1 w2<TAB>year<TAB>count[<TAB>volumes…]`` and are trimmed and split on
tabs.  A record that fails a check is not lost: it goes to the quarantine
with the first check it failed, so that every input row lands in exactly one
of the parsed table and the quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions import decade
from collocate.functions.text import (
    field,
    field_count,
    java_trim,
    parse_int,
    parse_long,
    split_fields,
    split_on_runs,
)
from collocate.tables import BIGRAM_RECORDS, UNIGRAM_RECORDS, read_table, spread

DELIVERY_COLUMNS = ["shard", "rec_key", "corpus", "delivered_at"]
RAW_COLUMNS = ["shard", "rec_key", "value", "corpus", "delivered_at"]

# Quarantine reasons, in the order the checks are made.
REASON_NULL = "null"
REASON_FIELDS = "fields"
REASON_WORDS = "words"
REASON_YEAR = "year"
REASON_COUNT = "count"
OUTCOME_OK = "ok"


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """First failing check's name, or ``ok``."""
    expr = None
    for failed, name in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(OUTCOME_OK))


def parse_once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Evaluate ``fields`` once per row and add them as columns.

    The fields go through a one-element ``inline`` generator.  A filter on
    them (such as ``outcome = 'ok'``) cannot be pushed beneath a generator,
    so Catalyst does not copy the parsing expressions into the filter: each
    record is split and parsed exactly once, after the scan was spread.

    A generator computes an expression again wherever it occurs in ``fields``, so what
    several fields need should be a column of ``df``.
    """
    struct = F.struct(*[v.alias(k) for k, v in fields.items()])
    return df.select(*keep, F.inline(F.array(struct)))


def classify_unigrams(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw unigram rows plus ``word``, ``year``, ``count`` and ``outcome``.

    ``outcome`` is ``ok`` or the quarantine reason; the typed columns are
    meaningful only for ``ok`` rows.  ``keep`` names further columns to keep.
    """
    kept = [*RAW_COLUMNS, *keep]
    split = raw.select(*kept, split_on_runs("value", "\t").alias("_parts"))
    parts = F.col("_parts")
    typed = split.select(*kept, "_parts", parse_int(field(parts, 1)).alias("_year"), parse_long(field(parts, 2)).alias("_count"))
    nf, year, count = field_count(parts), F.col("_year"), F.col("_count")
    outcome = _reason(
        [
            (F.col("value").isNull(), REASON_NULL),
            (nf < 3, REASON_FIELDS),
            (year.isNull(), REASON_YEAR),
            (count.isNull(), REASON_COUNT),
        ]
    )
    return parse_once(typed, kept, {
        "word": field(parts, 0), "year": year, "count": count, "outcome": outcome,
    })


def classify_bigrams(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw bigram rows plus ``w1``, ``w2``, ``year``, ``count`` and ``outcome``."""
    kept = [*RAW_COLUMNS, *keep]
    split = raw.select(*kept, split_fields(java_trim("value"), "\t").alias("_parts"))
    parts = F.col("_parts")
    trimmed = split.select(*kept, "_parts", split_on_runs(java_trim(field(parts, 0)), " ").alias("_words"),
                           java_trim(field(parts, 1)).alias("_year"), java_trim(field(parts, 2)).alias("_count"))
    typed = trimmed.select(*kept, "_parts", "_words", parse_int("_year").alias("_year"), parse_long("_count").alias("_count"))
    words, year, count = F.col("_words"), F.col("_year"), F.col("_count")
    outcome = _reason(
        [
            (F.col("value").isNull(), REASON_NULL),
            (F.size(parts) < 3, REASON_FIELDS),
            (F.size(words) != 2, REASON_WORDS),
            (year.isNull(), REASON_YEAR),
            (count.isNull(), REASON_COUNT),
        ]
    )
    return parse_once(typed, kept, {
        "w1": field(words, 0), "w2": field(words, 1), "year": year, "count": count,
        "outcome": outcome,
    })


def parse_unigrams(raw: DataFrame) -> DataFrame:
    """Typed unigram rows: delivery columns, ``word``, ``year``, ``count``."""
    return (
        classify_unigrams(raw)
        .filter(F.col("outcome") == OUTCOME_OK)
        .select(*DELIVERY_COLUMNS, "word", "year", "count")
    )


def parse_bigrams(raw: DataFrame) -> DataFrame:
    """Typed bigram rows: delivery columns, ``w1``, ``w2``, ``year``, ``count``."""
    return (
        classify_bigrams(raw)
        .filter(F.col("outcome") == OUTCOME_OK)
        .select(*DELIVERY_COLUMNS, "w1", "w2", "year", "count")
    )


def unigram_decades(parsed: DataFrame) -> DataFrame:
    """``corpus, decade, word, count`` from parsed unigram rows."""
    return parsed.select("corpus", decade("year").alias("decade"), "word", "count")


def bigram_decades(parsed: DataFrame) -> DataFrame:
    """``corpus, decade, w1, w2, count`` from parsed bigram rows."""
    return parsed.select("corpus", decade("year").alias("decade"), "w1", "w2", "count")


def version() -> Column:
    """A raw row as one version of its record; the smallest version is the latest."""
    return F.struct(
        (-F.unix_micros("delivered_at")).alias("t"),
        F.col("value").isNull().alias("v_null"),
        F.col("value").alias("value"),
        F.col("corpus").alias("corpus"),
        F.col("delivered_at").alias("delivered_at"),
    )


def latest_versions(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per record ``(shard, rec_key)``: its latest delivered version.

    With columns ``per``, one row for each of their values that the record has.

    Among rows delivered at the same latest time the smallest ``value`` wins
    (code-point order, NULL last), so identical repeats collapse.  This is an
    aggregation with a map-side partial step, so a record repeated many times
    is folded before the shuffle instead of piling up in one task.
    """
    return raw.groupBy("shard", "rec_key", *per).agg(F.min(version()).alias("best")).select(
        "shard", "rec_key", "best.value", "best.corpus", "best.delivered_at", *per
    )


def raw_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, UNIGRAM_RECORDS).select(*RAW_COLUMNS))


def raw_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, BIGRAM_RECORDS).select(*RAW_COLUMNS))
