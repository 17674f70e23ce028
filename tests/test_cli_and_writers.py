"""Command line and the writers that give jobs their file formats."""

import os
import subprocess
import sys

from collocate.plans import collocations, ingestion
from helpers import as_rows

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _part_lines(folder):
    out = []
    for dp, _, fs in sorted(os.walk(folder)):
        for f in sorted(fs):
            if f.startswith("part-"):
                with open(os.path.join(dp, f), encoding="utf-8") as fh:
                    out += fh.read().splitlines()
    return out


def test_cli_lists_jobs():
    out = subprocess.run([sys.executable, "-m", "collocate", "list"], cwd=ROOT,
                         capture_output=True, text=True, check=True).stdout
    assert "collocations_by_decade:" in out and "compact_text_files:" in out


def test_ranked_text_is_ordered_and_unquoted(spark, small_dir, scratch_dir):
    top = collocations.collocations_by_decade(spark, small_dir)
    path = os.path.join(scratch_dir, "top")
    collocations.write_ranked_tsv(top, path, ["corpus", "decade", "rank"])
    lines = _part_lines(path)
    keys = [(f[0], int(f[1]), int(f[-1])) for f in (ln.split("\t") for ln in lines)]
    assert keys == sorted(keys) and len(keys) == top.count()
    assert not any(ln.startswith('"') and ln.endswith('"') for ln in lines)


def test_ingested_tables_side_by_side(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "ingested")
    ingestion.write_ingested(spark, small_dir, out)
    for part, job in (("unigrams", ingestion.ingest_unigram_records),
                      ("bigrams", ingestion.ingest_bigram_records),
                      ("quarantine", ingestion.quarantine_bad_records)):
        got = ingestion.read_ingested(spark, out, part)
        assert as_rows(got.collect()) == as_rows(job(spark, small_dir).collect())


def test_ranked_text_prints_large_scores_in_full(spark, scratch_dir):
    rows = spark.createDataFrame([(1990, 1, 15_812_345.25)], "decade int, rank int, llr double")
    path = os.path.join(scratch_dir, "ranked")
    collocations.write_ranked_tsv(rows, path, ["decade", "rank"])
    assert [r.value for r in spark.read.text(path).collect()] == ["1990\t1\t15812345.250000"]


def test_report_files_keep_the_order_of_lines(spark, scratch_dir):
    lines = spark.createDataFrame([("eng", i, f"line {i}") for i in (3, 1, 2)] + [("heb", 4, "other")],
                                  "corpus string, seq bigint, line string")
    path = os.path.join(scratch_dir, "report")
    collocations.write_report_files(lines, path)
    assert _part_lines(os.path.join(path, "corpus=eng")) == ["line 1", "line 2", "line 3"]
    assert _part_lines(os.path.join(path, "corpus=heb")) == ["other"]
