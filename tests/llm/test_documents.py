"""Quality rules, licences, URLs, grades, packing, order and lengths.  All rows are made up."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from collocate.llm import grades, host_quality, licenses, packing, token_counts, training_order, url_rules
from collocate.llm.tokens import Encoder, tokenizer_json

TEXTS = ["a b " * 30, None, "", " \n\t", "one line\none line\n\none line", "x" * 30_000, "é#*$ |<> &%", "w1 w2 w3 w4 w5 w6 w7 w8 " * 3 + "end", " ".join(f"u{i}" for i in range(6000)), "two  spaces\n\n\nand <|endoftext|> it's  12 "]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "h", "clash", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None, None, None), (None, TEXTS[4], "h", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words string, length int")


def test_counts_equal_brute_force(docs):
    for row in host_quality.judged_documents(docs).filter("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_hosts_go_only_on_much_evidence(spark):
    good, bad = " ".join(f"w{i}" for i in range(25)), "short"
    rows = [(bad, "farm")] * 95 + [(good, "farm")] * 5 + [(bad, "new")] * 2 + [(good, "new")] + [(good, f"h{i % 9}") for i in range(200)] + [(good, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, source string")
    kept = Counter(r.source for r in host_quality.judged_documents(docs).filter("kept").collect())
    assert "farm" not in kept and kept["new"] == 1 and kept[None] == 1 and sum(kept.values()) == 202
    whole = host_quality.kept_documents(docs)
    assert whole.columns == docs.columns and Counter(r.source for r in whole.collect()) == kept


def test_licence_notices(spark):
    texts = ["Code.\nReleased under the MIT license!\nmore", "licensed under the Apache License, version 2.0", "released under the moon", None, "", "This work is licensed under the GNU General Public License version 3 now"]
    found = licenses.with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [[(n.passage, n.license) for n in r.notices] for r in found] == [[(1, "MIT")], [(0, "Apache-2.0")], [], [], [], [(0, "GPL-3.0")]]
    assert found[0].notices[0].dice == 1 and found[5].notices[0].dice == 1


def test_licences_are_found_within_longer_texts(spark):
    templates = dict(licenses.NOTICES)  # the last one of each licence
    prose = "some words of a page that says much else "
    gpl = "This work is licensed under the GNU General Public License, version 2."
    nd = "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."
    texts = {
        prose + "This project is released under the MIT License. " + prose + gpl: ["MIT", "GPL-2.0"],
        "Copyright 2020 A. Body\n\n" + templates["MIT"].replace(". ", ".\n"): ["MIT"],
        dict(reversed(licenses.NOTICES))["BSD-2-Clause"]: ["BSD-2-Clause"],
        dict(reversed(licenses.NOTICES))["BSD-3-Clause"]: ["BSD-3-Clause"],
        prose + "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        nd: ["CC-BY-ND-4.0"],
        gpl.replace(", version 2", " as version 3"): ["GPL-3.0"],
        gpl.replace(", version 2", ""): ["GPL-1.0-or-later"],
        "Released under the MIT License. " * 27: ["MIT"] * 27,
        prose * 30: [],
    }
    found = licenses.with_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [n.license for n in r.notices] for r in found} == texts


def test_notices_of_source_files(spark):
    notice = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    kinds = {("program", "General", "3"): "GPL-3.0-or-later", ("program", "General", "2"): "GPL-2.0-or-later", ("library", "Lesser General", "2.1"): "LGPL-2.1-or-later", ("program", "Affero General", "3"): "AGPL-3.0-or-later"}
    docs = spark.createDataFrame([("# " + notice.format(*k).replace(" under", "\n# under") + "\ncode follows", v) for k, v in kinds.items()], "text string, expected string")
    assert [[n.license for n in r.notices] for r in licenses.with_licenses(docs).collect()] == [[v] for v in kinds.values()]


def test_long_licences_without_their_beginning(spark):
    parts = {
        "Apache-2.0": "2. Grant of Copyright License. Subject to the terms and conditions of\n      this License, each Contributor hereby grants to You a perpetual,\n      worldwide, non-exclusive, no-charge, royalty-free, irrevocable\n      copyright license to reproduce, prepare Derivative Works of,\n      publicly display, publicly perform, sublicense, and distribute the\n      Work and such Derivative Works in Source or Object form.\n\n   3. Grant of Patent License.",
        "GPL-3.0": "0. Definitions.\n\n  \"This License\" refers to version 3 of the GNU General Public License.\n\n  \"Copyright\" also means copyright-like laws that apply to other kinds of\nworks, such as semiconductor masks.\n\n  \"The Program\" refers to any copyrightable work",
        "AGPL-3.0": "0. Definitions.\n\n  \"This License\" refers to version 3 of the GNU Affero General Public License.\n\n  \"Copyright\" also means copyright-like laws that apply to other kinds of\nworks, such as semiconductor masks.\n\n  \"The Program\" refers to",
        "GPL-2.0": "0. This License applies to any program or other work which contains\na notice placed by the copyright holder saying it may be distributed\nunder the terms of this General Public License.  The \"Program\", below,\nrefers to any such program or work",
        "MPL-2.0": "2.1. Grants\n\nEach Contributor hereby grants You a world-wide, royalty-free,\nnon-exclusive license:\n\n(a) under intellectual property rights (other than patent or trademark)\n    Licensable by such Contributor to use, reproduce, make available,\n    modify, display, perform, distribute, and otherwise exploit its\n    Contributions, either on an unmodified basis",
    }
    docs = spark.createDataFrame([(f"{v}\nmore text follows", k) for k, v in parts.items()], "text string, expected string")
    assert [[n.license for n in r.notices] for r in licenses.with_licenses(docs).collect()] == [[k] for k in parts]


def test_url_rules_and_learnt_rules(spark):
    urls = {1: "https://A.Example.com/en/x?q", 2: "http://www.example.com/en/", 3: "http://x.net/es/1#t", 4: "http://x.net/de/1", 5: None, 6: "no scheme", 7: "ftp://com?x/", 8: "http://notexample.com/en/1"}
    pages = [(k, u) for k, u in urls.items()] + [(100 + i, f"http://h{i % 7}.casino.org/win/{i}") for i in range(60)] + [(200 + i, f"http://h{i % 7}.org/read/{i}") for i in range(60)]
    labels = [(100 + i, True) for i in range(40)] + [(200 + i, i == 0) for i in range(40)] + [(1, None)]
    found = url_rules.judged_urls(spark.createDataFrame(pages, "page_id bigint, url string"), spark.createDataFrame(labels, "page_id bigint, bad boolean")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(pages)
    assert got[1] == ("a.example.com", "/en/x", "example.com/en/", "block") and got[2][2:] == ("www.example.com/en/", "allow")
    assert got[3][2:] == ("net/es/", "block") and got[4][2:] == (None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7] == ("com", "", None, "allow") and got[8][2:] == ("com/", "allow")
    assert {got[100 + i][3] for i in range(60)} == {"block"} and {got[200 + i][3] for i in range(60)} == {"allow"}


def test_single_tokens_need_no_share_of_all_pages(spark):
    pages = [([f"w{i % 900}", "shared"], False) for i in range(30_000)] + [(["rare", f"r{i % 5}"], i > 0) for i in range(25)]
    rules = url_rules.learnt_rules(spark.createDataFrame(pages, "tokens array<string>, bad boolean"), support=0.002)
    assert [(r.tokens, r.key, r.confidence) for r in rules.collect()] == [(["rare"], "rare", 0.96)]


def test_grades_without_examples(spark):
    docs = spark.createDataFrame([("some text", 1), (None, 2)], "text string, grade int")
    found = grades.graded(docs, *grades.fitted(docs.limit(0), 3)).collect()
    assert [r.above for r in found] == [[0.5, 0.5]] * 2


def test_grades_hold_out(spark):
    rng = random.Random(1)

    def text(grade: int) -> str:
        words = [f"w{rng.randrange(200)}" for _ in range(rng.randrange(10, 60))]
        return " ".join(words + [["vile", "nasty"][rng.randrange(2)]] * (grade == 0) + ["|", "$$$"] * 5 * (grade == 1))

    rows = [(i, text(g), g) for i, g in enumerate(rng.choices([0, 1, 2], [1, 2, 7], k=3000))]
    table = spark.createDataFrame(rows + [(-1, None, 1), (-2, "", None)], "doc_id bigint, text string, grade int")
    model = grades.fitted(table.filter("doc_id < 2000"), 3)
    assert (np.diff(model[1]) >= 0).all()
    held = [r for r in grades.graded(table, *model).collect() if r.doc_id >= 2000]
    right = sum((r.above[0] >= 0.5) + (r.above[1] >= 0.5) == r.grade for r in held)
    assert right / len(held) > 0.95
    assert all(r.expected_grade == pytest.approx(sum(r.above)) for r in held)


def test_ids_equal_the_tokenizer_s():
    from tokenizers import Tokenizer

    rng = random.Random(11)
    tokenizer = Tokenizer.from_str(tokenizer_json())
    bits = ["<|endoftext|>", "\n", "\n\n", " ", "  ", "\x1c", "\u2003", "word", "é", "12", "'s", "\t" * 12_000, " " * 9_999, " " * 10_000, " " * 10_001, "\u3000" * 15_000]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 9))) for _ in range(400)] + ["a" + "\n" * 5_000_000 + "b", "\n" * 1_000_000]
    special, plain = Encoder(tokenizer_json(), special=True), Encoder(tokenizer_json())
    assert all(special.encode(t).tolist() == tokenizer.encode(t, add_special_tokens=False).ids for t in texts)
    tokenizer.encode_special_tokens = True
    assert all(plain.encode(t).tolist() == tokenizer.encode(t, add_special_tokens=False).ids for t in texts)
    assert plain.id_type == "<u2"


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(2)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 400)
        bins, places = packing.best_fit(lengths, capacity)
        room = []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [r for r in room if r >= lengths[i]]
            room.append((room.pop(room.index(min(fits))) if fits else capacity) - lengths[i])
        assert bins.max() + 1 == len(room)
        for b in range(bins.max() + 1):
            own = np.flatnonzero(bins == b)[np.argsort(places[bins == b])]
            assert (places[own] == np.cumsum(lengths[own]) - lengths[own]).all() and lengths[own].sum() <= capacity


def test_packed_pieces_give_back_every_text(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json())
    pieces = packing.packed_documents(docs).toPandas()
    for doc, own in pieces[pieces.doc_id > 0].groupby("doc_id"):
        ids = np.array([*tokenizer.encode(TEXTS[int(doc)] or "", add_special_tokens=False).ids, 2], "<u4")
        own = own.sort_values("piece")
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)]
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 1024


def test_training_order_is_a_keyed_permutation_and_resumes(spark, docs):
    for n in (1, 2, 3, 17, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(n), n, 9)) == list(range(n))
    assert (training_order.permuted(np.arange(1000), 1000, 1) != training_order.permuted(np.arange(1000), 1000, 2)).mean() > 0.9
    shards = training_order.training_shards(docs.repartition(3), 5, length=64, shard_sequences=10).cache()
    every = [r.ids for r in training_order.sequences_from(shards, 0, 10**6).orderBy("slot").collect()]
    assert {len(i) for i in every} == {128}
    part = training_order.sequences_from(shards, 7, 25).orderBy("slot").collect()
    assert [(r.slot, r.ids) for r in part] == list(enumerate(every))[7:32]
    # Back in their order before the permutation, the sequences are the texts by doc_id.
    slots = training_order.permuted(np.arange(len(every)), len(every), 5)
    stream = np.frombuffer(b"".join(every[s] for s in slots), "<u2").tolist()
    encoder = Encoder(tokenizer_json())
    expected = [[*encoder.encode(t).tolist(), training_order.END] for t in [TEXTS[4], TEXTS[0], *TEXTS]]
    ids = [i for text in expected for i in text]
    assert stream == ids + [training_order.END] * (-len(ids) % 64)


def test_training_order_does_not_depend_on_splits(spark, docs):
    copies = docs.unionByName(docs).unionByName(docs.selectExpr("null AS doc_id", "reverse(text) AS text", "source", "n_words", "length"))
    found = [training_order.training_shards(rows, 3, length=16, shard_sequences=50).orderBy("shard").collect() for rows in (copies.repartition(1), copies.repartition(7, "text"))]
    assert found[0] == found[1] and len(found[0]) > 5


def test_documents_across_blocks_are_counted_whole(spark, tmp_path):
    rng = np.random.default_rng(4)
    expected = []
    for name, lengths in {"a": rng.integers(0, 50, 40), "b": [300, 0, 0, 5], "c": [9]}.items():
        ids = np.concatenate([np.append(np.ones(n, "<u2"), np.uint16(7)) for n in lengths] + [np.ones(4 * (name == "b"), "<u2")]).astype("<u2")
        (tmp_path / name).write_bytes(ids.tobytes())
        start = np.cumsum(np.array(lengths) + 1) - lengths - 1
        expected += [(name, i, s, n, True) for i, (s, n) in enumerate(zip(start, lengths, strict=True))]
        expected += [(name, 4, 309, 4, False)] * (name == "b")
    (tmp_path / "empty").write_bytes(b"")
    found = token_counts.document_lengths(token_counts.token_blocks(spark, str(tmp_path), 32), 7).collect()
    assert sorted((r.file[-1], *tuple(r)[1:]) for r in found) == sorted(expected)


def test_flat_files_beyond_2_gb_are_counted(spark, tmp_path):
    size = (2 << 30) + 64
    with open(tmp_path / "large", "wb") as file:  # a sparse file: zeros take no room on the disk
        for at in (10, size - 4):
            file.seek(at)
            file.write(np.uint16(7).tobytes())
        file.truncate(size)
    found = token_counts.document_lengths(token_counts.token_blocks(spark, str(tmp_path)), 7).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(0, 0, 5, True), (1, 6, size // 2 - 8, True), (2, size // 2 - 1, 1, False)]


def test_flat_files_of_a_store_that_only_spark_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "_reachable", lambda path: False)
    (tmp_path / "a").write_bytes(np.array([1, 7, 1, 1, 7], "<u2").tobytes())
    found = token_counts.document_lengths(token_counts.token_blocks(spark, str(tmp_path), 4), 7).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(0, 0, 1, True), (1, 2, 2, True)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert host_quality.judged_documents(docs).count() == licenses.with_licenses(docs).count() == packing.packed_documents(docs).count() == 0
    assert training_order.training_shards(docs, 1).count() == 0
    pages, labels = spark.createDataFrame([], "page_id bigint, url string"), spark.createDataFrame([], "page_id bigint, bad boolean")
    assert url_rules.judged_urls(pages, labels).count() == 0
    weights, thresholds = grades.fitted(docs.selectExpr("text", "1 AS grade"), 2)
    assert not weights.any() and not thresholds.any()
