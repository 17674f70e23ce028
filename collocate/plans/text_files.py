"""Jobs over plain text: word counts, tokens, line checks and compaction.

A text body splits into lines at LF, CR LF or CR (a final line end starts no
further line) and a line into tokens on runs of space, tab, VT and FF, with
Java ``split`` rules: an empty line is one empty token, leading white space
gives one empty token, and trailing white space gives none.  Tokens keep
case, punctuation and Unicode form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.functions.text import body_lines, line_tokens
from collocate.sources.files import read_text_files, scan_text_lines
from collocate.tables import DOCUMENTS, TEXT_FILES, read_table, spread

# White space inside a line, as a character class.
LINE_WS_CLASS = r"[ \t\x0B\f]"


def text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, TEXT_FILES).select("path", "body", "modified_at"))


def tokens_of(df: DataFrame, body: str) -> DataFrame:
    """One ``token`` row per token of every line of column ``body``."""
    return df.select(F.explode(body_lines(body)).alias("_line")).select(
        F.explode(line_tokens("_line")).alias("token")
    )


def count_tokens(tokens: DataFrame) -> DataFrame:
    """``word, count``: occurrences of each distinct token (partial sums first)."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count("*").alias("count"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token over all text files."""
    return count_tokens(tokens_of(text_files(spark, data_dir), "body"))


def word_count_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every token in the text files at or below ``path``.

    Columns: word, count, files (the number of files with the word).
    """
    tokens = scan_text_lines(spark, path).select("file", F.explode(line_tokens("value")).alias("word"))
    per_file = tokens.groupBy("word", "file").agg(F.count("*").alias("count"))
    return per_file.groupBy("word").agg(F.sum("count").alias("count"), F.count("*").alias("files"))


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count rules applied to every document text (copies count every time)."""
    docs = spread(read_table(spark, data_dir, DOCUMENTS).select("text")).filter(F.col("text").isNotNull())
    return count_tokens(tokens_of(docs, "text"))


def token_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, tokens``: each line of ``files`` (path, body) with its tokens."""
    lines = files.select("path", F.posexplode(body_lines("body")).alias("_line", "_text"))
    return lines.select("path", (F.col("_line") + 1).cast("bigint").alias("line_no"), line_tokens("_text").alias("tokens"))


def tokenize_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: path, line_no (1-based), pos (1-based), token."""
    lines = text_files(spark, data_dir).select(
        "path", F.posexplode(body_lines("body")).alias("_i", "_line")
    )
    return lines.select(
        "path",
        (F.col("_i") + 1).cast("bigint").alias("line_no"),
        F.posexplode(line_tokens("_line")).alias("_p", "token"),
    ).select("path", "line_no", (F.col("_p") + 1).cast("int").alias("pos"), "token")


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty and blank lines, longest line, CR LF, final newline, bytes.

    Computed from each file's line array with higher-order functions, so
    lines are never exploded into rows.
    """
    files = text_files(spark, data_dir).withColumn("_lines", body_lines("body"))
    lines = F.col("_lines")
    blank = rf"\A{LINE_WS_CLASS}+\z"
    return files.select(
        "path",
        F.size(lines).cast("bigint").alias("lines"),
        F.size(F.filter(lines, lambda x: x == F.lit(""))).cast("bigint").alias("empty_lines"),
        F.size(F.filter(lines, lambda x: x.rlike(blank))).cast("bigint").alias("blank_lines"),
        F.coalesce(F.array_max(F.transform(lines, lambda x: F.length(x))), F.lit(0))
        .cast("bigint")
        .alias("max_line_chars"),
        F.col("body").contains("\r\n").alias("crlf"),
        F.col("body").rlike(r"[\r\n]\z").alias("final_newline"),
        F.octet_length("body").cast("bigint").alias("bytes"),
    )


def with_folder(files: DataFrame) -> DataFrame:
    """Text files with ``folder`` (path up to the last ``/``), markers left out."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return files.filter(~(name.startswith("_") | name.startswith("."))).withColumn("folder", folder)


def compact_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each folder's files merged into one sequence of whole lines, in path order.

    Columns: folder, line_no (1-based in the merged sequence), line.
    """
    return compact(text_files(spark, data_dir))


def compact_folder(spark: SparkSession, in_dir: str, out_dir: str) -> None:
    """Merge the small text files under ``in_dir``: one file per folder in ``out_dir``."""
    write_compacted(compact(read_text_files(spark, in_dir)), out_dir)


def compact(files: DataFrame) -> DataFrame:
    """Merged lines of a table of files (``path, body``) per folder.

    Line numbers are the file's offset plus the line's position in the file;
    the offsets are a running sum over one small row per file, so the lines
    themselves are never sorted as one group.
    """
    files = with_folder(files).withColumn("_lines", body_lines("body"))
    sizes = files.select("folder", "path", F.size("_lines").alias("_n"))
    before = (
        Window.partitionBy("folder")
        .orderBy("path")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        "path", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_offset")
    )
    return (
        files.select("folder", "path", "_lines")
        .join(offsets, "path")
        .select("folder", "_offset", F.posexplode("_lines").alias("_i", "line"))
        .select("folder", (F.col("_offset") + F.col("_i") + 1).alias("line_no"), "line")
    )


def write_compacted(compacted: DataFrame, path: str) -> None:
    """One text file per folder (``folder=<name>/``), lines in order, each ended by LF."""
    (
        compacted.repartition("folder")
        .sortWithinPartitions("folder", "line_no")
        .select("folder", F.col("line").alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .partitionBy("folder")
        .text(path)
    )


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Headerless text of the word and its counts, separated by tabs."""
    columns = [F.col(c).cast("string") for c in counts.columns]
    counts.select(F.concat_ws("\t", *columns).alias("value")).write.mode("errorifexists").text(path)
