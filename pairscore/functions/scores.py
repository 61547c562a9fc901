"""Association statistics of a word pair, as Spark column expressions.

A pair (w1, w2) inside one analysis group is described by four counts:
``c12`` (occurrences of the pair), ``c1`` (occurrences of pairs whose first
word is w1), ``c2`` (pairs whose second word is w2) and ``n`` (all pairs of
the group). They form a 2x2 contingency table of first word against second
word, and the log-likelihood ratio G² (Dunning 1993) measures how far the
observed table departs from independence.

Everything here is a plain expression, so scoring fuses into the same
generated code as the projection that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def observed_cells(c12: Column, c1: Column, c2: Column, n: Column) -> tuple[Column, Column, Column, Column]:
    """The four observed cells o11, o12, o21, o22 in exact 64-bit arithmetic."""
    return c12, c1 - c12, c2 - c12, n - c1 - c2 + c12


def expected_cells(c1: Column, c2: Column, n: Column) -> tuple[Column, Column, Column, Column]:
    """Expected cells under independence, as doubles: row total times column total over n.

    The counts are widened to double before multiplying, so ``c1 * c2`` can
    never overflow a long.
    """
    d1, d2, dn = c1.cast("double"), c2.cast("double"), n.cast("double")
    return (
        d1 * d2 / dn,
        d1 * (dn - d2) / dn,
        (dn - d1) * d2 / dn,
        (dn - d1) * (dn - d2) / dn,
    )


def _term(observed: Column, expected: Column) -> Column:
    """One cell's share of G²: O * ln(O / E), or 0 when O or E is not positive."""
    o = observed.cast("double")
    return F.when((o > 0) & (expected > 0), o * F.log(o / expected)).otherwise(F.lit(0.0))


def llr(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """G² = 2 * sum over the four cells of O * ln(O / E).

    No smoothing, sign or clamp: a pair much rarer than chance also scores
    high. Cells are added in the order 11, 12, 21, 22.
    """
    o11, o12, o21, o22 = observed_cells(c12, c1, c2, n)
    e11, e12, e21, e22 = expected_cells(c1, c2, n)
    return F.lit(2.0) * (_term(o11, e11) + _term(o12, e12) + _term(o21, e21) + _term(o22, e22))


def rank_score(score: Column) -> Column:
    """The score used for ranking: rounded to 6 decimals so that scores that
    differ only in floating-point noise tie and are then ordered by the words."""
    return F.round(score, 6)
