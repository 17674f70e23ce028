"""Misread words against plain comparison of all pairs.  All words are made up."""

import os
import random
import unicodedata

import pytest

from collocate.plans.ingestion import ingest_unigram_records
from collocate.plans.misreadings import misread_words, suspect_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def plain_suspects(counts, times=100, shortest=4):
    """``counts``: (corpus, word) -> count."""
    sound = {k: n for k, n in counts.items() if n > 0 and len(k[1]) >= shortest}
    frequent = [(n, c, w) for (c, w), n in sound.items() if n >= times]
    out = []
    for (corpus, word), n in sound.items():
        likely = [(-m, w) for m, c, w in frequent if c == corpus and m >= times * n and abs(len(w) - len(word)) < 2 and one_edit(word, w)]
        if likely:
            out.append((corpus, word, n, min(likely)[1], -min(likely)[0]))
    return sorted(out)


def test_all_edits_are_found(spark):
    rng = random.Random(6)
    counts = {}
    for _ in range(1500):
        word = "".join(rng.choices("aé𝄞", k=rng.randrange(2, 7)))
        counts[rng.choice(["eng", "heb"]), word] = rng.choice([-1, 0, 1, 2, 3, 100, 299, 300, 10**17])
    long = "x" * 9000
    counts |= {("eng", long): 5, ("eng", long + "x"): 500, ("eng", "y" + long[1:]): 600, ("eng", "abcd"): 1, ("eng", "abdc"): 900}
    table = spark.createDataFrame([(*k, n) for k, n in counts.items()], "corpus string, word string, count bigint")
    found = sorted(map(tuple, suspect_words(table).collect()))
    assert found == plain_suspects(counts) and len(found) > 50
    assert suspect_words(table.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_on_records(spark, test_data_root, folder):
    data_dir = os.path.join(test_data_root, folder)
    rows = ingest_unigram_records(spark, data_dir).select("corpus", "word", "count").toPandas()
    rows["word"] = [unicodedata.normalize("NFC", w).lower() for w in rows["word"]]
    counts = rows.groupby(["corpus", "word"])["count"].sum().to_dict()
    assert sorted(map(tuple, misread_words(spark, data_dir).collect())) == plain_suspects(counts)
