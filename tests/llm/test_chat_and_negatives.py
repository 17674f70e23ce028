"""Replayed chat logs and hard negatives.  All chat turns and vectors are made up."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from collocate.llm.chat import escaped, formatted_conversations, rendered, turns, unescaped
from collocate.llm.hard_negatives import hard_negatives

LOG = "conv_id bigint, message double, seq bigint, kind string, role string, text string"


def read_back(parts, conversation):
    own = sorted((p for p in parts if p.conv_id == conversation), key=lambda p: (p.part is not None, p.part))
    said = [t for p in own for t in turns(p.text)]
    learnt = [unescaped(p.text[s.start : s.end]) for p in own for s in p.loss]
    assert sum(p.n_turns for p in own) == len(said) and learnt == [text for role, text in said if role == "assistant"]
    return said


def test_control_strings_come_back():
    rng = random.Random(4)
    bits = ["<|end|>", "<|start|>", "<|text|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "<", "[", "|", "é", "\n", "<\\s>", "INST]", "ok "]
    for _ in range(2000):
        messages = [(rng.choice(["user", "assistant", "<|text|>", ""]), "".join(rng.choices(bits, k=rng.randrange(9)))) for _ in range(3)]
        text, spans = rendered(messages)
        assert turns(text) == messages and text.count("<|end|>") == 3 and "[INST]" not in text and "</s>" not in text
        assert [unescaped(text[s["start"] : s["end"]]) for s in spans] == [t for r, t in messages if r == "assistant"]
    assert escaped("plain") == "plain" and unescaped("<\\\\s>") == "<\\s>"


def test_logs_are_replayed(spark):
    log = [
        (1, 1.0, 7, "delta", None, "lo"), (1, 1.0, 6, "delta", None, "hel"), (1, 1.0, 6, "delta", None, "hel"), (1, 1.0, 5, "open", "assistant", None),
        (1, 0.0, 1, "open", "user", "hi"), (1, 0.0, 9, "edit", None, "hi there"), (1, 0.0, 10, "unheard of", None, "x"),
        (1, 2.0, 11, "open", "assistant", "wrong"), (1, 2.0, 12, "regenerate", None, ""), (1, 2.0, 13, "delta", None, "ri"), (1, 2.0, 14, "delta", None, "ght"),
        (1, 2.5, 15, "open", None, None), (None, None, None, "open", "user", "lost"), (None, None, None, "delta", None, None),
    ]
    log += [(2, float(i), i, "open", "assistant" if i % 2 else "user", f"m{i} " * (1 + (i == 3) * 50_000)) for i in range(1000)]
    parts = formatted_conversations(spark.createDataFrame(log, LOG).withColumn("part", F.lit("clash"))).collect()
    assert read_back(parts, 1) == [("user", "hi there"), ("assistant", "hello"), ("assistant", "right"), ("", "")]
    assert read_back(parts, None) == [("user", "lost")]
    assert [t for _, t in read_back(parts, 2)] == [e[5] for e in log if e[0] == 2] and sum(p.conv_id == 2 for p in parts) == 4
    assert formatted_conversations(spark.createDataFrame([], LOG)).collect() == []


def plain_negatives(rows, positives, negatives, least, most):
    vectors = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            new = (label, [math.floor(256 * x) for x in v])
            vectors[i] = min(new, vectors.get(i, new))
    out = []
    for a, (label, v) in vectors.items():
        if a % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, (other, w) in vectors.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and least * -p <= -100 * s[0] <= most * -p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (4, 20))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(0, 0.1, 20)).tolist()) for i in range(-20, 5000)]
    rows += [(10_000 + i, i % 3, rows[7][2]) for i in range(300)]  # one very common vector
    rows += [(None, 1, rows[0][2]), (20_000, None, rows[0][2]), (20_010, 1, None), (20_020, 1, [None, *rows[0][2][1:]]), (20_030, 1, [math.nan] * 20), (20_040, 1, [math.inf] * 20), rows[30], (30, 0, rows[31][2]), (20_050, 9, rows[1][2])]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumn("slab", F.lit("clash"))
    for counts in ((5, 10, 30, 90), (2, 3, 80, 99)):
        found = hard_negatives(table, F.col("vec_id") % 10 == 0, *counts)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows, *counts)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
