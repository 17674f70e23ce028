"""Stop lists: text files of one word per line, with ``#`` comments.

Each line is trimmed of characters up to U+0020 (not NBSP, not a byte-order
mark); empty results and results starting with ``#`` are skipped.  Words are
kept exactly as written, so ``The`` and ``the`` are different entries.  The
union of all lists applies to every corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.text import java_trim
from collocate.operators.joins import BROADCAST_MAX_ROWS
from collocate.tables import STOP_LIST_LINES, read_table


class EmptyStopListError(ValueError):
    """Raised when the stop lists give no word at all."""


def stop_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every stop-word entry with the other columns kept (one row per line)."""
    word = java_trim(line_col)
    return (
        lines.withColumn("word", word)
        .filter((F.col("word") != F.lit("")) & ~F.col("word").startswith("#"))
    )


def stop_words_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct stop words (``word string``) from a table of list lines."""
    return stop_entries(lines, line_col).select("word").distinct()


def stop_words_from_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Distinct stop words from UTF-8 text files, one entry per line; fails if there are none.

    Only LF ends a line, and a byte-order mark stays part of the first one.  Each list
    is read whole, since the line reader drops such a mark.
    """
    lists = spark.read.text(paths, wholetext=True)
    return require_words(stop_words_from_lines(lists.select(F.explode(F.split("value", "\n")).alias("line"))))


def require_words(stop: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Fail fast when a stop list would filter nothing; mark it for broadcast.

    An empty set usually means a wrong path or an unreadable file; running on
    would silently keep every stop-word pair.  The same single count proves
    the set small enough to broadcast; a larger one is left to a shuffled
    join.
    """
    seen = stop.limit(max_broadcast_rows + 1).count()
    if seen == 0:
        raise EmptyStopListError("the stop lists give no word")
    return F.broadcast(stop) if seen <= max_broadcast_rows else stop


def stop_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STOP_LIST_LINES)


def load_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word set of both lists; fails if it is empty."""
    return require_words(stop_words_from_lines(stop_list_lines(spark, data_dir)))
