"""Repeated passages, near duplicates and benchmark overlap against brute force.

All texts are made up for the tests.
"""

import random
import re
from collections import defaultdict

import pytest

from collocate.llm import contamination, set_join, substring_dedup

SCHEMA = "doc_id bigint, text string, n_words string, spans int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts() -> list[tuple]:
    """Copies, near copies, shared passages, ties, odd white space, nulls and a long text."""
    rng = random.Random(3)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    base, passage = prose(120), prose(40)
    texts = [" ".join(prose(80)) for _ in range(10)] + [" ".join(base)] * 3
    for i in range(12):
        near = list(base)
        for _ in range(i):
            near[rng.randrange(len(near))] = "changed"
        texts.append("\n".join(near))
    texts += [" \t".join(prose(10) + passage + prose(10)) for _ in range(8)]
    texts += [" ".join(passage), " ".join(passage[:12]), " ".join(passage[:13]), "", "   \n", None, "one", "One", "a b c d", "x" * 50_000, " ".join(prose(9000)), "again " * 60]
    rng.shuffle(texts)
    rows = [(i * 3, t, "clash", i) for i, t in enumerate(texts)]
    return rows + [rows[4], (None, texts[4], None, None)]


@pytest.fixture(params=[1 << 22, 3000], ids=["one bucket", "many buckets"])
def bucket_bytes(request, monkeypatch):
    for module in (substring_dedup, set_join):
        monkeypatch.setattr(module, "BUCKET_BYTES", request.param)


def test_repeated_passages_go_from_all_but_the_smallest_id(spark, bucket_bytes):
    rows = made_texts()
    first = {}
    for doc, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORDS.findall(text or "")
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc)
    got = substring_dedup.without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "text", "n_words", "n_removed", "spans"}
    texts = {r[0]: r[1] for r in rows}
    for row in got:
        words = WORDS.findall(texts[row.doc_id] or "")
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if row.doc_id is not None and first[tuple(words[i : i + 13])] < row.doc_id:
                gone[i : i + 13] = [True] * 13
        assert WORDS.findall(row.text or "") == [w for w, g in zip(words, gone, strict=True) if not g]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert (row.text is None) == (texts[row.doc_id] is None)


def test_a_path_names_one_passage_of_one_source(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words[:30])), (2, " ".join(words[30:])), (3, " ".join(words))]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == [(3, 0, 30, 1, 0), (3, 30, 60, 2, 0)]


def test_a_row_delivered_twice_loses_only_the_repeated_passage(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 2000)
    groups, removed = [[], [], []], {}
    for i in range(0, 400, 10):  # in some of them the shorter copy ends where a bucket does
        passage, own = [f"p{i}_{j}" for j in range(60)], f"own{i} " * 5
        part = passage[:30] if i % 20 else passage[30:]
        twice = (i + 9, own + " ".join(passage))
        for group, rows in zip(groups, [[(i + 1, " ".join(passage))], [(i + 5, " ".join(part)), twice], [twice]], strict=True):
            group += rows
        removed |= {i + 1: [0], i + 5: [30], i + 9: [60, 60]}
    rows = spark.sparkContext.parallelize(groups, 3).flatMap(lambda group: group)
    got = substring_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == sorted((doc, n) for doc, each in removed.items() for n in each)


def test_ids_with_several_texts_are_compared_text_by_text(spark):
    text, other, more = (" ".join(f"{w}{i}" for i in range(30)) for w in "wvu")
    rows = [(1, text), (1, text + " more"), (2, text), (3, text), (3, other), (4, other), (5, more), (5, None), (6, more)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = substring_dedup.without_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id, r.n_removed) for r in got if r.doc_id > 1) == [(2, 30), (3, 0), (3, 30), (4, 30), (5, 0), (5, 0), (6, 30)]
    assert sorted(r.n_removed for r in got if r.doc_id == 1) == [0, 30]
    assert {(r.doc_id, r.source_id) for r in substring_dedup.repeated_passages(docs).collect()} == {(1, 1), (2, 1), (3, 1), (4, 3), (6, 5)}
    assert sorted(map(tuple, set_join.similar_documents(docs).collect())) == [(1, 26, 1), (1, 27, 1), (2, 26, 1), (3, 26, 1), (3, 26, 3), (4, 26, 3), (5, 0, 5), (5, 26, 5), (6, 26, 5)]
    kept = set_join.without_similar_documents(docs).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 5, 5] and {r.text for r in kept if r.doc_id == 3} == {other}


def test_components_are_those_of_all_pairs(spark, bucket_bytes):
    rows = made_texts()
    sets = {}
    for doc, text, *_ in rows:
        words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    del sets[None]
    component = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = least
    got = set_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) - 1
    assert {tuple(r) for r in got} == {(d, len(sets[d]), component[d]) for d in sets}


def test_benchmark_overlap_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices("abcdefghij", k=n))) for i, n in enumerate([40, 30, 13, 5, 1])] + [(7, None), (8, " .. "), (None, "only here"), (2, None)]
    texts = [f"START {items[0][1][10:60].upper()}, end", items[1][1].replace(" ", "--"), "so e, only HERE!", None, "", items[2][1] + " tail " * 500, "Élan " + items[4][1]]
    texts += [" ".join(rng.choices("abcdefghijk", k=60)) for _ in range(20)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(item)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_bytes in (1 << 20, 30):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
        for row in contamination.with_contamination(docs, benchmark).collect():
            own = words(texts[row.doc_id])
            hit, found = [False] * len(own), set()
            for window, holders in windows.items():
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i : i + len(window)]) == window:
                        hit[i : i + len(window)] = [True] * len(window)
                        found |= holders
            assert (row.n_words, row.n_hit, row["items"]) == (len(own), sum(hit), sorted(found - {None}))
            assert row.contaminated == (sum(hit) > 0 and 20 * sum(hit) >= len(own))
            for span in row.hits:  # offsets lead to the same words in the original text
                assert words(texts[row.doc_id][span["from"] : span["to"]]) == own[span.start : span.end]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert substring_dedup.without_repeated_passages(docs).count() == 0
    assert set_join.similar_documents(docs).count() == 0
    assert contamination.with_contamination(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
