"""Which pairs can be among the best of their group, told before their words' counts
are attached.

The ``k``-th best score among a group's most frequent pairs is a floor: no pair
below it is in the top ``k``. For every other pair there is a bound on its score:

* A pair seen at least as often as chance scores highest if its words occur
  nowhere else, so its own count bounds it.
* A pair seen less often than chance scores highest if it is never seen, and the
  higher the more frequent its words are. So each word's count bounds it, together
  with that of the most frequent word in the other place.

Pairs whose bound is under the floor are left out. That never changes a ranking,
and it spares them the two joins, which would move every distinct pair twice.

Plain text has almost as many distinct pairs as words, so there even counting them
moves a multiple of the text. There the pairs of a group are first counted in a fixed
number of slots, dealt by a hash of the words. A slot's count is at least that of each
of its pairs, so it bounds their scores too. Only pairs of slots that can reach the
floor are then counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions import scores
from pairscore.operators import joins as J
from pairscore.operators import ranking as R
from pairscore.sources.storage import save_table

# Frequent pairs that are scored to find the floor. Spark cuts a ranking of up to
# so many rows per group in each task.
TRIED = 1000

# Slots of a group. A pair among the 100 best of a text has about a ten-thousandth of
# its group's occurrences, a slot without such a pair mostly far fewer.
SLOTS = 1 << 15


def most_frequent(pairs: DataFrame, group: list[str], k: int) -> DataFrame:
    """The pairs of each group that are scored first."""
    return R.top_k(pairs, group, max(k, TRIED), score="c12").drop("rank")


def limits(scored: DataFrame, first: DataFrame, second: DataFrame, group: list[str], k: int) -> DataFrame:
    """Per group: the total ``n``, the counts of the most frequent first and second
    word, and the ``floor``, which is 0 if fewer than ``k`` pairs were scored."""
    floor = R.top_k(scored, group, k).filter(F.col("rank") == k).select(*group, F.col("llr").alias("floor"))
    sizes = first.groupBy(*group).agg(F.sum("c1").alias("n"), F.max("c1").alias("most_c1"))
    sizes = sizes.join(second.groupBy(*group).agg(F.max("c2").alias("most_c2")), group).join(floor, group, "left")
    # Scores are rounded before they are compared, and their error grows with n.
    margin = 1e-5 + 1e-14 * F.col("n")
    return sizes.withColumn("floor", F.greatest(F.coalesce("floor", F.lit(0.0)) - margin, F.lit(0.0)))


def _reaches(count: Column, other: Column) -> Column:
    """Whether a word can be in a pair that is rare enough to score above the floor."""
    n, floor = F.col("n"), F.col("floor")
    return (floor > 0) & ((count + other > n) | (scores.llr(F.lit(0), count, other, n) >= floor))


def _frequent_words(first: DataFrame, second: DataFrame, limits: DataFrame, group: list[str]) -> DataFrame:
    """The words that are frequent enough for pairs rarer than chance to count. They
    are few, and saved, so that the planner knows how few."""
    often = [
        words.join(limits, group).filter(_reaches(F.col(count), F.col(other))).select(*group, F.lit(place).alias("place"), F.col(place).alias("word"))
        for words, place, count, other in ((first, "w1", "c1", "most_c2"), (second, "w2", "c2", "most_c1"))
    ]
    return save_table(often[0].union(often[1]), "frequent_words")


def _mark_frequent(rows: DataFrame, often: DataFrame, group: list[str]) -> DataFrame:
    for place in ("w1", "w2"):
        words = often.filter(F.col("place") == place).select(*group, F.col("word").alias(place), F.lit(True).alias(f"often_{place}"))
        rows = rows.join(words, [*group, place], "left")
    return rows


def _alone(count: Column) -> Column:
    """Whether a pair seen ``count`` times reaches the floor if its words occur nowhere else."""
    return scores.llr(count, count, count, F.col("n")) >= F.col("floor")


def possible_pairs(pairs: DataFrame, first: DataFrame, second: DataFrame, limits: DataFrame, group: list[str]) -> DataFrame:
    """The ``pairs`` that can score at least the floor of their group in ``limits``."""
    often = _frequent_words(first, second, limits, group)
    marked = _mark_frequent(pairs.join(limits, group), often, group)
    return marked.filter(_alone(F.col("c12")) | (F.col("often_w1") & F.col("often_w2"))).select(*pairs.columns)


def with_slot(rows: DataFrame) -> DataFrame:
    """Add the ``slot`` of each row's pair. All rows of a pair have the same."""
    return rows.withColumn("slot", F.pmod(F.xxhash64("w1", "w2"), F.lit(SLOTS)).cast("int"))


def rows_in_full_slots(rows: DataFrame, slots: DataFrame, group: list[str], k: int) -> DataFrame:
    """The rows of the pairs that are scored first: those in the fullest ``slots`` of each group."""
    full = R.top_k(slots, group, max(k, TRIED), score="count", tiebreak=("slot",))
    return rows.join(J.sent(save_table(full.select(*group, "slot"), "full_slots")), [*group, "slot"], "left_semi")


def possible_rows(rows: DataFrame, slots: DataFrame, first: DataFrame, second: DataFrame, limits: DataFrame, group: list[str]) -> DataFrame:
    """The rows of all pairs that can score at least the floor of their group in ``limits``.

    The bound grows with a slot's count up to half of the group.
    """
    reaching = slots.join(limits, group).filter(_alone(F.col("count")) | (2 * F.col("count") > F.col("n")))
    possible = save_table(reaching.select(*group, "slot"), "possible_slots").withColumn("possible", F.lit(True))
    marked = _mark_frequent(rows.join(J.sent(possible), [*group, "slot"], "left"), J.sent(_frequent_words(first, second, limits, group)), group)
    return marked.filter(F.col("possible") | (F.col("often_w1") & F.col("often_w2"))).select(*rows.columns)
