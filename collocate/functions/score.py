"""The log-likelihood ratio (G²) of a word pair's 2×2 contingency table.

Dunning, "Accurate Methods for the Statistics of Surprise and Coincidence",
Computational Linguistics 19(1), 1993.  For a pair (w1, w2) in a corpus slice
of ``n`` tokens, with pair count ``c12`` and word counts ``c1`` and ``c2``::

    o11 = c12                 e11 = c1 * c2 / n
    o12 = c1 - c12            e12 = c1 * (n - c2) / n
    o21 = c2 - c12            e21 = (n - c1) * c2 / n
    o22 = n - c1 - c2 + c12   e22 = (n - c1) * (n - c2) / n

    llr = 2 * sum of o * ln(o / e) over the cells with o > 0 and e > 0

The sum is evaluated in a cancellation-free form.  Every cell deviates from
its expectation by the same amount ``d = o11 - e11`` (with alternating sign),
and the four deviations sum to zero, so::

    llr / 2 = sum over all cells of ([o > 0 and e > 0] * o * ln(o / e) - (o - e))
            = sum over included cells of e * h(x)  +  sum over the others of (e - o)

with ``x = (o - e) / e`` and ``h(x) = (1 + x) ln(1 + x) - x >= 0``.  ``h`` is
taken from its Taylor series near zero.  Large cells (``n`` around 1e11) then
keep full double precision, where the textbook form loses about five digits.
Products of counts are taken in double precision so they cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cells(c12: Column, c1: Column, c2: Column, n: Column) -> dict[str, Column]:
    """The four observed cells as 64-bit integers (NULL if one overflows)."""
    return {
        "o11": c12,
        "o12": F.try_subtract(c1, c12),
        "o21": F.try_subtract(c2, c12),
        "o22": F.try_add(F.try_subtract(F.try_subtract(n, c1), c2), c12),
    }


def cells_non_negative(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """True when no observed cell is negative, evaluated without overflow.

    Each comparison relies only on the ones before it: once c12 >= 0 and
    c2 >= c12, ``c2 - c12`` cannot overflow, and ``n - c1`` can only
    overflow downwards, where the table is impossible anyway.
    """
    n_minus_c1 = F.try_subtract(n, c1)
    return (
        (c12 >= 0)
        & (c1 >= c12)
        & (c2 >= c12)
        & F.coalesce(n_minus_c1 >= (c2 - c12), F.lit(False))
    )


def _wide(c: str) -> Column:
    return F.col(c).cast("decimal(19,0)")


def above_chance(c12: str, c1: str, c2: str, n: str) -> Column:
    """True when the pair count exceeds ``c1 * c2 / n``, compared exactly."""
    return _wide(c12) * _wide(n) > _wide(c1) * _wide(c2)


def excess_over_chance(c12: str, c1: str, c2: str, n: str) -> Column:
    """``c12 * n / (c1 * c2) - 1``, exact up to the last division."""
    chance = _wide(c1) * _wide(c2)
    return (_wide(c12) * _wide(n) - chance).cast("double") / chance.cast("double")


def _h(x: Column) -> Column:
    """(1 + x) ln(1 + x) - x, accurate for small |x| as well.

    Near zero the Taylor series x²/2 - x³/6 + x⁴/12 - x⁵/20 + x⁶/30 is used,
    in Horner form.
    """
    series = x * x * (0.5 - x * (1 / 6 - x * (1 / 12 - x * (1 / 20 - x / 30))))
    return F.when(F.abs(x) < 1e-3, series).otherwise((x + 1) * F.log1p(x) - x)


def with_llr(df: DataFrame, c12: str = "c12", c1: str = "c1", c2: str = "c2",
             n: str = "n", out: str = "llr") -> DataFrame:
    """Add Dunning's G² as column ``out``; 0.0 when ``n`` is 0.

    Meant for rows whose cells are all non-negative (see
    :func:`cells_non_negative`); the value for other rows is unspecified.
    The expected cells, the shared deviation, its four ratios and the four terms
    are built in separate projections so that each is computed once per row and
    the generated code stays small: Java does not compile a method of over 8000
    bytes, which makes scoring many times slower.
    """
    tmp = [f"_llr_{i}" for i in range(18)]
    nd, c1d, c2d, c12d, e11, e12, e21, e22, d, o22, t1, t2, t3, t4, x11, x12, x21, x22 = (F.col(t) for t in tmp)
    staged = df.withColumns({
        tmp[0]: F.col(n).cast("double"),
        tmp[1]: F.col(c1).cast("double"),
        tmp[2]: F.col(c2).cast("double"),
        tmp[3]: F.col(c12).cast("double"),
        tmp[9]: cells(F.col(c12), F.col(c1), F.col(c2), F.col(n))["o22"].cast("double"),
    })
    safe_n = F.when(nd != 0, nd)
    staged = staged.withColumns({
        tmp[4]: c1d * c2d / safe_n,
        tmp[5]: c1d * (nd - c2d) / safe_n,
        tmp[6]: (nd - c1d) * c2d / safe_n,
        tmp[7]: (nd - c1d) * (nd - c2d) / safe_n,
        tmp[9]: F.coalesce(o22, nd - c1d - c2d + c12d),
    })
    # o11 - e11 = -(o12 - e12) = -(o21 - e21) = o22 - e22
    staged = staged.withColumn(tmp[8], c12d - e11)

    staged = staged.withColumns({
        tmp[14 + i]: dev / F.when(exp > 0, exp)
        for i, (dev, exp) in enumerate(((d, e11), (-d, e12), (-d, e21), (d, e22)))
    })

    def term(obs: Column, exp: Column, x: Column) -> Column:
        return F.when((obs > 0) & (exp > 0), exp * _h(x)).otherwise(exp - obs)

    staged = staged.withColumns({
        tmp[10]: term(c12d, e11, x11),
        tmp[11]: term(c1d - c12d, e12, x12),
        tmp[12]: term(c2d - c12d, e21, x21),
        tmp[13]: term(o22, e22, x22),
    })
    total = 2.0 * (t1 + t2 + t3 + t4)
    value = F.when(nd == 0, F.lit(0.0)).otherwise(F.greatest(total, F.lit(0.0)) + F.lit(0.0))
    return staged.withColumn(out, value).drop(*tmp)


def other_measures(c12: Column, c1: Column, c2: Column, n: Column) -> dict[str, Column]:
    """Classic association measures of a pair, for comparison with the llr.

    ``pmi`` (log2 of observed over expected pair count), ``t_score``
    ((c12 - e11) / sqrt(c12)), ``dice`` (2 c12 / (c1 + c2)) and
    ``chi_square`` (Pearson's statistic of the 2x2 table).  Each is NULL
    where it is undefined (a zero count or margin).  Manning and Schütze,
    "Foundations of Statistical Natural Language Processing", ch. 5.
    """
    o11 = c12.cast("double")
    o12 = (c1 - c12).cast("double")
    o21 = (c2 - c12).cast("double")
    o22 = (n - c1 - c2 + c12).cast("double")
    nd, c1d, c2d = n.cast("double"), c1.cast("double"), c2.cast("double")
    e11 = c1d * c2d / F.when(nd != 0, nd)
    margins = (o11 + o12) * (o11 + o21) * (o12 + o22) * (o21 + o22)
    return {
        "pmi": F.when((o11 > 0) & (e11 > 0), F.log2(o11 / e11)),
        "t_score": F.when(o11 > 0, (o11 - e11) / F.sqrt(o11)),
        "dice": F.when(c1d + c2d > 0, 2 * o11 / (c1d + c2d)),
        "chi_square": F.when(margins > 0, nd * F.pow(o11 * o22 - o12 * o21, 2) / margins),
    }
