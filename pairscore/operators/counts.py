"""Exact counts of kept pairs per analysis group.

The analysis group is ``(lang, decade)`` by default; any list of columns
works (``["lang"]`` pools all years of a language). Counts are exact 64-bit
sums of ``match_count``; there is no minimum count. ``c1`` and ``c2`` are
positional sums over kept pairs, not counts of the words in the text.

All aggregations are hash aggregations with map-side partial sums, so a hot
word or pair reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["lang", "decade"]

TAG_PAIR = "C12"
TAG_FIRST = "C1"
TAG_SECOND = "C2"
TAG_TOTAL = "N"


def pair_counts(rows: DataFrame, group: list[str] = GROUP, count: str = "match_count") -> DataFrame:
    """``c12``: occurrences of each ordered pair ``(w1, w2)`` per group."""
    return rows.groupBy(*group, "w1", "w2").agg(F.sum(count).alias("c12"))


def first_word_counts(rows: DataFrame, group: list[str] = GROUP, count: str = "match_count") -> DataFrame:
    """``c1``: occurrences of pairs with each first word, per group."""
    return rows.groupBy(*group, "w1").agg(F.sum(count).alias("c1"))


def second_word_counts(rows: DataFrame, group: list[str] = GROUP, count: str = "match_count") -> DataFrame:
    """``c2``: occurrences of pairs with each second word, per group."""
    return rows.groupBy(*group, "w2").agg(F.sum(count).alias("c2"))


def decade_totals(rows: DataFrame, group: list[str] = GROUP, count: str = "match_count") -> DataFrame:
    """``n``: all pair occurrences of each group."""
    return rows.groupBy(*group).agg(F.sum(count).alias("n"))


def tagged_counts(rows: DataFrame, group: list[str] = GROUP, count: str = "match_count") -> DataFrame:
    """All four count levels from one pass, as one tagged table.

    A grouping-sets aggregation over ``(w1, w2)``, ``(w1)``, ``(w2)`` and ``()``
    within the group: every input row feeds all four levels, partial sums are
    taken before the single shuffle, and ``grouping_id`` tells the levels apart.
    """
    g = [F.col(c) for c in group]
    sets = [[*g, F.col("w1"), F.col("w2")], [*g, F.col("w1")], [*g, F.col("w2")], g]
    agg = rows.groupingSets(sets, *g, F.col("w1"), F.col("w2")).agg(
        F.sum(count).alias("cnt"), F.grouping_id().alias("_level")
    )
    tag = (
        F.when(F.col("_level") == 0, TAG_PAIR)
        .when(F.col("_level") == 1, TAG_FIRST)
        .when(F.col("_level") == 2, TAG_SECOND)
        .otherwise(TAG_TOTAL)
    )
    return agg.select(*group, tag.alias("tag"), "w1", "w2", "cnt")


def word_and_slot_counts(rows: DataFrame, group: list[str], count: str = "match_count") -> DataFrame:
    """Counts of first words, of second words and of the pairs' slots, from one pass.

    Each row has one of ``w1``, ``w2`` and ``slot``; the others are null.
    """
    g = [F.col(c) for c in group]
    keys = [F.col(c) for c in ("w1", "w2", "slot")]
    return rows.groupingSets([[*g, key] for key in keys], *g, *keys).agg(F.sum(count).alias("count"))
