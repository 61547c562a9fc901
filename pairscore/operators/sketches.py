"""Approximate answers from bounded-size sketches.

Exact distinct counts and exact quantiles need the whole set of values of a
group in one place. The sketches here have a fixed size per group whatever
the vocabulary, merge across tasks before the shuffle, and carry a stated
error bound.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.operators import counts as C
from pairscore.operators import joins as J
from pairscore.operators import ranking as R
from pairscore.operators import scoring as S
from pairscore.sources.storage import save_table

GROUP = ["lang", "decade"]

# HyperLogLog++ relative standard deviation: about 1% typical error, so a 5%
# error is a five-sigma event. Each sketch holds 2^14 registers.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: the rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000

# Pairs per group that a task keeps track of.
TRACKED_PAIRS = 20_000

# The pandas functions below run in executor Python workers; shipping this
# module by value lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_vocabulary(kept: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated numbers of distinct first words, second words and ordered pairs
    per language and decade, from HyperLogLog++ sketches."""
    return kept.groupBy(*GROUP).agg(
        F.approx_count_distinct("w1", rsd).cast("double").alias("est_first_words"),
        F.approx_count_distinct("w2", rsd).cast("double").alias("est_second_words"),
        F.approx_count_distinct(F.struct("w1", "w2"), rsd).cast("double").alias("est_pairs"),
    )


def approx_score_quantiles(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pair scores per group."""
    q = F.percentile_approx("llr", [0.5, 0.9, 0.99], accuracy)
    per_group = scored.groupBy(*GROUP).agg(q.alias("q"))
    return per_group.select(*GROUP, F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def _lightened(counts: pd.DataFrame, size: int) -> pd.DataFrame:
    """Keeps at most ``size`` pairs per group: all give up the count of the first
    that is one too many, and those left with nothing go."""
    ranked = counts.sort_values("c12", ascending=False)
    rank = ranked.groupby(GROUP, sort=False).cumcount()
    over = ranked[rank == size].set_index(GROUP)["c12"].rename("over")
    ranked = ranked.join(over, on=GROUP)
    ranked["c12"] -= ranked.pop("over").fillna(0).astype("int64")
    return ranked[ranked["c12"] > 0]


def _frequent(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    held, room = None, size
    for batch in batches:
        batch = batch.rename(columns={"match_count": "c12"})
        both = batch if held is None else pd.concat([held, batch])
        held = both.groupby([*GROUP, "w1", "w2"], as_index=False, sort=False)["c12"].sum()
        if len(held) > room:
            held = _lightened(held, size)
            room = max(size, 2 * len(held))
    if held is not None:
        yield _lightened(held, size)


def frequent_pairs(kept: DataFrame, size: int = TRACKED_PAIRS) -> DataFrame:
    """The frequent pairs of every group with a count ``c12`` that is too low by at
    most ``n / size``, where ``n`` counts all pairs of the group.

    Each task holds at most ``size`` pairs per group in a Misra-Gries summary, which
    loses a count only along with ``size`` others. Summaries add up, and so do their
    errors, which stay below the share of ``n`` in any number of tasks. A pair with
    more than ``n / size`` occurrences is never lost.
    """
    rows = kept.select(*GROUP, "w1", "w2", "match_count")
    summaries = rows.mapInPandas(lambda batches: _frequent(batches, size), "lang string, decade int, w1 string, w2 string, c12 long")
    return summaries.groupBy(*GROUP, "w1", "w2").agg(F.sum("c12").alias("c12"))


def approx_top_pairs(kept: DataFrame, k: int = R.TOP_K, size: int = TRACKED_PAIRS) -> DataFrame:
    """Top pairs per group among its frequent ones, from approximate pair counts.

    Only :func:`frequent_pairs` are shuffled, joined and ranked, however many pairs
    there are. Word counts and totals are exact: a vocabulary is far smaller than
    its pairs. Strong pairs are frequent ones unless a corpus is tiny, where the
    summaries hold every pair and the result is exact.
    """
    pairs = save_table(frequent_pairs(kept, size), "frequent_pairs")
    words = kept.select(*GROUP, F.col("match_count").alias("c12"), F.inline(F.array(*[
        F.struct(F.lit(place).alias("place"), F.col(word).alias("word")) for place, word in ((1, "w1"), (2, "w2"))
    ])))
    words = save_table(words.groupBy(*GROUP, "place", "word").agg(F.sum("c12").alias("n")), "word_counts")
    firsts, seconds = (
        words.filter(F.col("place") == place).select(*GROUP, F.col("word").alias(f"w{place}"), F.col("n").alias(f"c{place}")) for place in (1, 2)
    )
    counted = J.join_second_word(J.join_first_word(pairs, firsts, GROUP), seconds, GROUP)
    counted = J.join_decade_total(counted, C.decade_totals(firsts, count="c1"), GROUP)
    return R.top_k(S.with_llr(counted), GROUP, k).select(*GROUP, "rank", "w1", "w2", "c12", "c1", "c2", "n", "llr")
