"""Word clusters against a brute-force union-find, and judgment-based jobs.

Judgments below are made up for the test.
"""

from pyspark.sql import functions as F

from collocate.plans import judgments, trends


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_brute_force(spark):
    edges = [("b", "a"), ("c", "b"), ("x", "y"), ("z", "z"), ("Ä", "d"), ("d", "c"), ("m", "n")]
    top = spark.createDataFrame([("eng", w1, w2) for w1, w2 in edges] + [("heb", "q", "p")],
                                "corpus string, w1 string, w2 string")
    got = {(r.corpus, r.word): (r.component, r.size) for r in trends.word_components(top).collect()}
    nodes = {w for e in edges for w in e}
    expected = {("eng", n): v for n, v in _union_find(edges, nodes).items()}
    expected.update({("heb", "p"): ("p", 2), ("heb", "q"): ("p", 2)})
    assert got == expected


def test_majority_verdicts(spark):
    rows = [("eng", "a ", "b", "good"), ("eng", "a", "b", "good"), ("eng", "a", "b", "bad"),
            ("eng", "c", "d", "good"), ("eng", "c", "d", "bad"), ("eng", "e", "f", None),
            ("eng", "A", "b", "bad")]
    df = spark.createDataFrame(rows, "corpus string, w1 string, w2 string, verdict string")
    got = {(r.w1, r.w2): r.verdict for r in judgments.judged_pairs(df).collect()}
    assert got == {("a", "b"): "good", ("c", "d"): None, ("e", "f"): None, ("A", "b"): "bad"}


def test_threshold_fit_brute_force(spark):
    rows = [("eng", 5.0, "good"), ("eng", 1.0, "bad"), ("eng", 3.0, "good"), ("eng", 3.0, "bad"),
            ("eng", 0.5, "bad"), ("eng", 7.0, "good"), ("heb", 2.0, "bad"), ("heb", 2.0, "good")]
    df = spark.createDataFrame(rows, "corpus string, score double, verdict string")
    got = {r.corpus: (r.threshold, r.accuracy, r.pairs, r.good) for r in judgments.fit_threshold(df).collect()}
    for corpus in ("eng", "heb"):
        pts = [(s, v) for c, s, v in rows if c == corpus]
        best = None
        for t in sorted({s for s, _ in pts}):
            right = sum((s >= t) == (v == "good") for s, v in pts)
            if best is None or right > best[1]:
                best = (t, right)
        assert got[corpus] == (best[0], best[1] / len(pts), len(pts), sum(v == "good" for _, v in pts))


def test_classifier_beats_chance_on_held_out_pairs(spark, mid_dir):
    from collocate.plans.collocations import BY_DECADE, ngram_inputs, scored_pairs, slice_counts
    from collocate.tables import PAIR_JUDGMENTS, read_table

    scored = scored_pairs(slice_counts(ngram_inputs(spark, mid_dir), BY_DECADE))
    judged = judgments.judged_pairs(read_table(spark, mid_dir, PAIR_JUDGMENTS))
    rows = judgments.training_rows(scored, judged)
    train, test = rows.randomSplit([0.7, 0.3], seed=11)
    model = judgments.train_classifier(train)
    pred = judgments.predict(model, test.drop(*judgments.FEATURES))
    n = pred.count()
    right = pred.filter(F.col("predicted") == F.col("verdict")).count()
    majority = max(test.filter("verdict = 'good'").count(), test.filter("verdict = 'bad'").count())
    assert n > 0 and right >= majority
