"""The ranking kept current over several arrivals.  All records are made up."""

import os

from collocate.plans import collocations
from collocate.streaming import refresh
from helpers import as_rows, raw_records


def _deliver(spark, folder, unigrams, bigrams):
    for table, values in (("unigram_records", unigrams), ("bigram_records", bigrams)):
        raw_records(spark, values).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def test_each_arrival_is_added_to_the_sums(spark, scratch_dir):
    spark.createDataFrame([("a", 1, "the")], "list_name string, line_no int, line string").write.parquet(os.path.join(scratch_dir, "stop_list_lines.parquet"))
    state = os.path.join(scratch_dir, "state")
    arrivals = [
        (["new\t1990\t30", "york\t1995\t40", "the\t1990\t900", "war\t1981\t9", "cold\t1981\t9"], ["new york\t1990\t20", "the war\t1990\t5", "cold war\t1981\t4"]),
        (["new\t2001\t8", "deal\t2001\t9", "x\t2001\t90", "bad"], ["new deal\t2001\t7"]),
        (["york\t1999\t2", "x\t1992\t50"], ["new york\t1999\t1", "x york\t1992\t3"]),  # late rows of the 1990s
        ([None], ["york\t1990\t1"]),  # nothing that can be read
    ]
    for unigrams, bigrams in arrivals:
        _deliver(spark, scratch_dir, unigrams, bigrams)
        published = refresh.run_refresh(spark, scratch_dir, state)
        found = as_rows(refresh.newest(spark, published, refresh.RANKED_SCHEMA).collect())
        assert found and found == as_rows(collocations.collocations_by_decade(spark, scratch_dir).collect())
    places = {r.decade: r.path for r in refresh.newest(spark, f"{state}/places", refresh.PLACES_SCHEMA).collect()}
    assert ["batch_id=0" in places[1980], "batch_id=1" in places[2000], "batch_id=2" in places[1990]] == [True] * 3


def test_a_replayed_batch_counts_once(spark, scratch_dir):
    def sums():
        batch = spark.createDataFrame([("unigram", "eng", 1990, "a", None, None, 2)], refresh.SUMS_SCHEMA)
        return batch, os.path.join(scratch_dir, "state")

    batch, state = sums()
    for batch_id, expected in ((0, 2), (1, 4), (1, 4), (2, 6)):
        assert [r["count"] for r in refresh._add_to_sums(spark, batch, batch_id, state).collect()] == [expected]


def test_first_sums_of_a_decade_are_written_once(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    batches = [[1990, 1980], [1990, 2000]]
    for batch_id, decades in enumerate(batches):
        rows = [("unigram", "eng", d, "a", None, None, 2) for d in decades]
        found = refresh._add_to_sums(spark, spark.createDataFrame(rows, refresh.SUMS_SCHEMA), batch_id, state)
        expected = {d: 2 * sum(d in b for b in batches[: batch_id + 1]) for d in decades}
        assert {r.decade: r["count"] for r in found.collect()} == expected
        assert os.path.exists(f"{state}/sums") == (batch_id == 1)
    places = {r.decade: r.path for r in refresh.newest(spark, f"{state}/places", refresh.PLACES_SCHEMA).collect()}
    assert {d: "/arrived/" in p for d, p in places.items()} == {1980: True, 1990: False, 2000: True}
