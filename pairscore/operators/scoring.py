"""Row-wise scoring of pairs that carry ``c12``, ``c1``, ``c2`` and ``n``.

These are projections only: no shuffle, and they fuse into the generated code
of whatever stage produces the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions import scores

KEY = ["w1", "w2"]


def contingency_table(df: DataFrame, group: list[str]) -> DataFrame:
    """The observed 2x2 cells ``o11, o12, o21, o22`` of every pair, as exact longs."""
    o11, o12, o21, o22 = scores.observed_cells(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    return df.select(*group, *KEY, o11.alias("o11"), o12.alias("o12"), o21.alias("o21"), o22.alias("o22"))


def expected_cells(df: DataFrame, group: list[str]) -> DataFrame:
    """Expected cells under independence and whether the pair is attracted
    (seen more often than chance: ``c12 > e11``)."""
    e11, e12, e21, e22 = scores.expected_cells(F.col("c1"), F.col("c2"), F.col("n"))
    return df.select(
        *group,
        *KEY,
        e11.alias("e11"),
        e12.alias("e12"),
        e21.alias("e21"),
        e22.alias("e22"),
        (F.col("c12") > e11).alias("attracted"),
    )


def with_llr(df: DataFrame) -> DataFrame:
    """Add the G² score ``llr`` computed from ``c12, c1, c2, n``."""
    return df.withColumn("llr", scores.llr(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n")))


def with_attraction(df: DataFrame) -> DataFrame:
    """Add ``e11`` (expected pair count) and ``attracted`` (``c12 > e11``)."""
    e11 = scores.expected_cells(F.col("c1"), F.col("c2"), F.col("n"))[0]
    return df.withColumn("e11", e11).withColumn("attracted", F.col("c12") > F.col("e11"))
