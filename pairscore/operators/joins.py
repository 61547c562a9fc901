"""Joins that attach counts to word pairs.

Word frequencies follow a power law: one first word (a comma, say) can own a
large share of all distinct pairs of a decade. These are plain equi-joins, which
adaptive execution splits where one key's rows make a partition too large. It
can do so when both sides are shuffled for the join alone, so callers save a
table of counts before they join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a saved table that are sent to every task, some 100 bytes each.
SENT = 1 << 20


def sent(table: DataFrame) -> DataFrame:
    """A saved table, marked to be sent to every task unless it has over :data:`SENT` rows.

    For joins with every word pair of the texts, which would be costly to shuffle.
    """
    return F.broadcast(table) if table.count() <= SENT else table


def join_first_word(pairs: DataFrame, first_counts: DataFrame, group: list[str]) -> DataFrame:
    """Attach ``c1`` to every pair on ``(group, w1)``; unmatched pairs drop out."""
    return pairs.join(first_counts, [*group, "w1"])


def join_second_word(with_c1: DataFrame, second_counts: DataFrame, group: list[str]) -> DataFrame:
    """Attach ``c2`` to every pair on ``(group, w2)``; unmatched pairs drop out."""
    return with_c1.join(second_counts, [*group, "w2"])


def join_decade_total(with_c2: DataFrame, totals: DataFrame, group: list[str], bounded: bool = True) -> DataFrame:
    """Attach the group total ``n``; pairs whose group has no total above 0 drop out.

    With ``bounded=True`` the caller vouches that ``totals`` has one row per
    analysis group. Years are limited to 1400..2099, so that is at most 70 rows
    per language and decade grouping, and the totals are broadcast. Otherwise
    the planner decides by their size, so callers save them first: the planner
    knows the size of a saved table.
    """
    usable = totals.filter(F.col("n") > 0)
    if bounded:
        usable = F.broadcast(usable)
    return with_c2.join(usable, group, "inner")
