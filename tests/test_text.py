"""Text rules: lines, tokens, word counts, line facts and compaction.

The file bodies are made up for the test.
"""

import os

from pyspark.sql import functions as F

from collocate.functions import text
from collocate.functions.text import body_lines, line_tokens
from collocate.plans import text_files as T


def _files(spark, bodies):
    rows = [(p, b) for p, b in bodies.items()]
    return spark.createDataFrame(rows, "path string, body string").withColumn(
        "modified_at", F.current_timestamp()
    )


def test_lines_and_tokens(spark):
    df = spark.createDataFrame(
        [("a\nb",), ("a\n",), ("a\n\n",), ("",), ("\n",), ("x\r\ny\rz",)], "body string"
    )
    got = [r[0] for r in df.select(body_lines("body")).collect()]
    assert got == [["a", "b"], ["a"], ["a", ""], [], [""], ["x", "y", "z"]]
    lines = spark.createDataFrame([("to be  or",), ("",), (" to\tbe ",), ("   ",), ("To be,",)], "l string")
    toks = [r[0] for r in lines.select(line_tokens("l")).collect()]
    assert toks == [["to", "be", "or"], [""], ["", "to", "be"], [], ["To", "be,"]]


def test_word_count_rules(spark):
    files = _files(spark, {"a.txt": "to be  or\n\n to\tbe \n   \nTo be,"})
    got = {r.word: r["count"] for r in T.count_tokens(T.tokens_of(files, "body")).collect()}
    assert got == {"": 2, "to": 2, "be": 2, "or": 1, "To": 1, "be,": 1}


def test_compaction_keeps_whole_lines(spark, scratch_dir):
    bodies = {
        "d/a.txt": "two\n\none\n", "d/b.txt": "three", "d/c.txt": "four\n", "d/d.txt": "",
        "d/_SUCCESS": "", "e/x.txt": "solo",
    }
    path = os.path.join(scratch_dir, "text_files.parquet")
    _files(spark, bodies).write.parquet(path)
    got = T.compact_text_files(spark, scratch_dir).orderBy("folder", "line_no").collect()
    assert [(r.folder, r.line_no, r.line) for r in got] == [
        ("d", 1, "two"), ("d", 2, ""), ("d", 3, "one"), ("d", 4, "three"), ("d", 5, "four"),
        ("e", 1, "solo"),
    ]
    out = os.path.join(scratch_dir, "compacted")
    T.write_compacted(T.compact_text_files(spark, scratch_dir), out)
    parts = [os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(out, "folder=d"))
             for f in fs if f.startswith("part-")]
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(parts))
    assert text == "two\n\none\nthree\nfour\n"


def test_file_line_stats(spark, scratch_dir):
    bodies = {"a.txt": "x\r\n\r\n  \r\nlonger", "b.txt": "", "c.txt": "é\n"}
    _files(spark, bodies).write.parquet(os.path.join(scratch_dir, "text_files.parquet"))
    got = {r.path: tuple(r)[1:] for r in T.file_line_stats(spark, scratch_dir).collect()}
    assert got == {
        "a.txt": (4, 1, 1, 6, True, False, 15),
        "b.txt": (0, 0, 0, 0, False, False, 0),
        "c.txt": (1, 0, 0, 1, False, True, 3),
    }


def test_tokenize_counts_match_word_count(spark, small_dir):
    toks = T.tokenize_text_files(spark, small_dir).groupBy(F.col("token").alias("word")).count()
    wc = T.word_count_job(spark, small_dir)
    assert toks.exceptAll(wc).count() == 0 and wc.exceptAll(toks).count() == 0


def test_quick_parsing_equals_the_plain_rules(spark):
    odd = ["", " ", "a b", "a  b", " a b", "a b ", "a\tb", "a\t\tb", "\ta\tb\t", "a b", "a\rb c", "a\x0bb", "\x00a\x1f", "é", "é ", "﻿a ", None,
           "7", "+7", "-7", "007", "-0", " 7", "7 ", "7.0", "1e3", "٣", "2147483647", "2147483648", "9223372036854775807", "9223372036854775808", "-"]
    number = F.col("v").rlike(text.INTEGER_TEXT)
    pairs = {
        "tab": (text.split_on_runs("v", "\t"), text.split_fields("v", text.WS_RUN)),
        "space": (text.split_on_runs("v", " "), text.split_fields("v", text.WS_RUN)),
        "trim": (text.java_trim("v"), F.trim(F.col("v"), F.lit(text.CONTROL_AND_SPACE))),
        "int": (text.parse_int("v"), F.when(number, F.col("v").try_cast("int"))),
        "long": (text.parse_long("v"), F.when(number, F.col("v").try_cast("bigint"))),
    }
    rows = spark.createDataFrame([(v,) for v in odd], "v string").repartition(2)
    for name, (quick, plain) in pairs.items():
        assert rows.filter(~quick.eqNullSafe(plain)).collect() == [], name
