"""A hot first word (a third of all pairs) with shuffle joins forced.

The corpus is made up for the test: ``,`` heads a third of the bigram
records, as a comma does in real n-gram data.  Broadcasts are switched off
so the word-count joins of ordinary words run as sort-merge joins, while
the hot word's pairs must take the broadcast branch; the ranking must
still equal the DuckDB statement.
"""

import datetime as dt
import os
import re

import duckdb
import pytest

from collocate.plans import duckdb_sql
from collocate.plans.collocations import collocations_by_decade, inconsistent_pairs, unmatched_pairs
from helpers import as_rows

SCHEMA = "shard string, rec_key bigint, value string, corpus string, delivered_at timestamp"
T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def _corpus(spark, d):
    words = [f"w{i}" for i in range(300)]
    uni = [("eng-1gram-000001", i, f"{w}\t{1990 + i % 10}\t{5 + i % 7}", "eng", T0)
           for i, w in enumerate(words)]
    uni.append(("eng-1gram-000001", 999, ",\t1995\t100000", "eng", T0))
    bi = []
    for i in range(3000):
        w1 = "," if i % 3 == 0 else words[i % 300]
        w2 = words[(i // 3) % 300] if i % 3 == 0 else words[(7 * i + 1) % 300]
        bi.append(("eng-2gram-000001", i, f"{w1} {w2}\t{1990 + i % 10}\t{1 + i % 4}", "eng", T0))
    spark.createDataFrame(uni, SCHEMA).write.parquet(os.path.join(d, "unigram_records.parquet"))
    spark.createDataFrame(bi, SCHEMA).write.parquet(os.path.join(d, "bigram_records.parquet"))
    spark.createDataFrame([("s.txt", 1, "the")], "list_name string, line_no int, line string").write.parquet(
        os.path.join(d, "stop_list_lines.parquet"))


@pytest.fixture()
def shuffled_joins(spark):
    old = {k: spark.conf.get(k, None) for k in CONF}
    for k, v in CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", [
    (collocations_by_decade, duckdb_sql.COLLOCATIONS_BY_DECADE_SQL),
    (inconsistent_pairs, duckdb_sql.INCONSISTENT_PAIRS_SQL),
    (unmatched_pairs, duckdb_sql.UNMATCHED_PAIRS_SQL),
], ids=["ranking", "inconsistent", "unmatched"])
def test_hot_first_word_is_split_and_exact(spark, scratch_dir, shuffled_joins, job, sql):
    _corpus(spark, scratch_dir)
    df = job(spark, scratch_dir)
    got = as_rows(df.collect())
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the other pairs take shuffle joins, the hot word's pairs a broadcast join
    assert plan.count("SortMergeJoin") >= 2
    assert re.search(r"BroadcastHashJoin \[corpus#\d+, decade#\d+, w1#\d+\]", plan)
    assert re.search(r"BroadcastHashJoin \[corpus#\d+, decade#\d+, w2#\d+\]", plan)
    con = duckdb.connect()
    for t in ("unigram_records", "bigram_records", "stop_list_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scratch_dir}/{t}.parquet/*.parquet')")
    assert got == as_rows(con.execute(sql).fetchall())
