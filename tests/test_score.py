"""The log-likelihood ratio against values from exact decimal arithmetic."""

import math
from decimal import Decimal, getcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from collocate.functions.score import cells_non_negative, with_llr

VECTORS = [
    (30, 50, 40, 1000, 157.615225394),
    (0, 50, 40, 1000, 4.190052178),
    (10, 10, 10, 100, 65.016594678),
    (5, 5, 5, 5, 0.0),
    (0, 0, 0, 0, 0.0),
    (2000000, 50000000, 30000000, 100000000000, 15815747.51327411),
    (5, 1000, 2000, 100000000000, 114.32975387),
    (15001, 50000000, 30000000, 100000000000, 0.000066719),
    (-1, 50, 40, 1000, None),
    (25, 20, 50, 1000, None),
    (25, 50, 20, 1000, None),
    (2, 5, 5, 5, None),
]
SCHEMA = "c12 bigint, c1 bigint, c2 bigint, n bigint"


def _scores(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    ok = cells_non_negative(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    out = with_llr(df.withColumn("ok", ok))
    return [(r.c12, r.c1, r.c2, r.n, r.llr if r.ok else None) for r in out.collect()]


def test_vectors(spark):
    got = _scores(spark, [v[:4] for v in VECTORS])
    for (c12, c1, c2, n, llr), expected in zip(got, VECTORS):
        if expected[4] is None:
            assert llr is None, (c12, c1, c2, n)
        else:
            assert math.isclose(llr, expected[4], rel_tol=0, abs_tol=1e-8), (c12, c1, c2, n, llr)


def _exact(c12, c1, c2, n):
    getcontext().prec = 60
    cells = [
        (c12, Decimal(c1) * c2 / n),
        (c1 - c12, Decimal(c1) * (n - c2) / n),
        (c2 - c12, Decimal(n - c1) * c2 / n),
        (n - c1 - c2 + c12, Decimal(n - c1) * (n - c2) / n),
    ]
    return float(2 * sum(Decimal(o) * (Decimal(o) / e).ln() for o, e in cells if o > 0 and e > 0))


def _from_cells(o):
    o11, o12, o21, o22 = o
    return (o11, o11 + o12, o11 + o21, o11 + o12 + o21 + o22)


tables = st.tuples(
    st.integers(0, 10**6), st.integers(0, 10**6), st.integers(0, 10**6), st.integers(1, 10**7)
).map(_from_cells)


@settings(max_examples=40, deadline=None)
@given(st.lists(tables, min_size=1, max_size=20))
def test_properties(spark, rows):
    got = _scores(spark, rows)
    swapped = _scores(spark, [(c12, c2, c1, n) for c12, c1, c2, n in rows])
    for (c12, c1, c2, n, llr), (_, _, _, _, llr_swapped) in zip(got, swapped):
        assert llr >= 0
        assert math.isclose(llr, llr_swapped, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(llr, _exact(c12, c1, c2, n), rel_tol=1e-9, abs_tol=1e-7)


def test_scales_with_the_counts(spark):
    base = (30, 50, 40, 1000)
    got = _scores(spark, [base, tuple(3 * x for x in base)])
    assert math.isclose(got[1][4], 3 * got[0][4], rel_tol=1e-12)


def test_other_measures_against_formulas(spark):
    from collocate.functions.score import other_measures

    rows = [(30, 50, 40, 1000), (0, 50, 40, 1000), (10, 10, 10, 100), (5, 5, 5, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    cols = other_measures(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    got = df.withColumns(cols).collect()
    for r in got:
        c12, c1, c2, n = r.c12, r.c1, r.c2, r.n
        e11 = c1 * c2 / n
        o = [c12, c1 - c12, c2 - c12, n - c1 - c2 + c12]
        margins = (o[0] + o[1]) * (o[0] + o[2]) * (o[1] + o[3]) * (o[2] + o[3])
        assert (r.pmi is None) == (c12 == 0)
        if c12 > 0:
            assert math.isclose(r.pmi, math.log2(c12 / e11), rel_tol=1e-12, abs_tol=1e-12)
            assert math.isclose(r.t_score, (c12 - e11) / math.sqrt(c12), rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r.dice, 2 * c12 / (c1 + c2), rel_tol=1e-12)
        if margins:
            chi = n * (o[0] * o[3] - o[1] * o[2]) ** 2 / margins
            assert math.isclose(r.chi_square, chi, rel_tol=1e-12)
        else:
            assert r.chi_square is None
