"""How the top pairs change over time, and how they link words together.

Inputs are top-k results (at most k rows per language and decade), which are
small by construction: k times the number of groups, and decades are limited
to 70 per language. Callers save them, so the planner knows their size and
decides how to join them.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

STEP = 10

# The pandas function below runs in executor Python workers; shipping this
# module by value lets it run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _previous(top: DataFrame, *extra: str) -> DataFrame:
    """Top rows re-labelled with the decade that follows theirs."""
    return top.select("lang", (F.col("decade") + STEP).alias("decade"), "w1", "w2", *extra)


def emerging_pairs(top: DataFrame) -> DataFrame:
    """Top pairs of a decade that were not in the previous decade's top of the
    same language. A decade whose previous decade has no top rows gives none."""
    has_previous = top.select("lang", (F.col("decade") + STEP).alias("decade")).distinct()
    previous = _previous(top)
    entered = top.join(has_previous, ["lang", "decade"], "left_semi").join(previous, ["lang", "decade", "w1", "w2"], "left_anti")
    return entered.select("lang", "decade", "rank", "w1", "w2", "llr")


def rank_changes(top: DataFrame) -> DataFrame:
    """Pairs in the top of two consecutive decades, with their rank in each and
    the gain (positive when the pair rose)."""
    previous = _previous(top, F.col("rank").alias("previous_rank"))
    both = top.join(previous, ["lang", "decade", "w1", "w2"], "inner")
    return both.select(
        "lang", "decade", "w1", "w2", "previous_rank", "rank", (F.col("previous_rank") - F.col("rank")).alias("rank_gain")
    )


def score_history(scored: DataFrame, top: DataFrame) -> DataFrame:
    """For every pair that reaches any decade's top: its score in every decade of
    its language where it occurs, and its rank there (null outside the top).

    The tracked pairs and the ranks are top-k sized. Where the planner broadcasts
    them, the full score table is only scanned.
    """
    tracked = top.select("lang", "w1", "w2").distinct()
    ranks = top.select("lang", "decade", "w1", "w2", "rank")
    history = scored.join(tracked, ["lang", "w1", "w2"], "inner")
    return history.join(ranks, ["lang", "decade", "w1", "w2"], "left").select("lang", "w1", "w2", "decade", "llr", "rank")


CLUSTER_SCHEMA = StructType(
    [
        StructField("lang", StringType()),
        StructField("decade", IntegerType()),
        StructField("word", StringType()),
        StructField("cluster", StringType()),
        StructField("size", IntegerType()),
    ]
)


def _components(edges: pd.DataFrame) -> pd.DataFrame:
    """Connected components of one group's pair graph (union-find).

    The group is one language and decade of a top-k result, so it holds at
    most k edges. Each word is labelled with the smallest word of its
    component (by code point) and the component's size.
    """
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for a, b in zip(edges["w1"], edges["w2"]):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = {w: find(w) for w in parent}
    sizes: dict[str, int] = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    words = sorted(roots)
    return pd.DataFrame(
        {
            "lang": edges["lang"].iloc[0],
            "decade": int(edges["decade"].iloc[0]),
            "word": words,
            "cluster": [roots[w] for w in words],
            "size": [sizes[roots[w]] for w in words],
        }
    )


def strong_pair_clusters(top: DataFrame) -> DataFrame:
    """Group the words of each language and decade's top pairs into clusters of
    words linked through those pairs.

    Each group is a bounded top-k edge list, handled in one pandas call per
    group; the grouping itself is a Spark shuffle on (lang, decade).
    """
    edges = top.select("lang", "decade", "w1", "w2")
    return edges.groupBy("lang", "decade").applyInPandas(_components, CLUSTER_SCHEMA)


def year_series(yearly: DataFrame, top: DataFrame) -> DataFrame:
    """The rows of ``yearly``, counts per pair and year, of every pair that reaches
    any top list of its language."""
    tracked = top.select("lang", "w1", "w2").distinct()
    return yearly.join(tracked, ["lang", "w1", "w2"], "left_semi").select("lang", "w1", "w2", "year", "decade", "c12")


def score_trend(scored: DataFrame, min_decades: int = 3) -> DataFrame:
    """For every pair scored in at least ``min_decades`` decades of its
    language: the least-squares slope of its score over the decade (score per
    year), with the number of decades and the first and last decade.

    One aggregation keyed by the pair; a pair has at most one row per decade
    (70 per language), so no key can grow large.
    """
    per_pair = scored.groupBy("lang", "w1", "w2").agg(
        F.count(F.lit(1)).alias("decades"),
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.regr_slope(F.col("llr"), F.col("decade").cast("double")).alias("slope"),
    )
    return per_pair.filter(F.col("decades") >= min_decades).select(
        "lang", "w1", "w2", F.col("decades").cast("int").alias("decades"), "first_decade", "last_decade", "slope"
    )
