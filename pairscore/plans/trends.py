"""Trend jobs over a data folder: how the top pairs move between decades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.operators import counts as C
from pairscore.operators import trends as T
from pairscore.plans import flow, inputs
from pairscore.sources import storage
from pairscore.plans.ranking import TOP_PAIRS_SQL, scored_pairs_sql
from pairscore.plans.corpus import DECADE_BUCKET_SQL


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top pairs, saved once: they are small (k rows per group) and each
    trend job reads them more than once."""
    return storage.save_table(flow.top_pairs(inputs.kept_corpus(spark, data_dir)), "top_pairs")


def emerging_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that enter a decade's top 100 without being in the previous decade's."""
    return T.emerging_pairs(_top(spark, data_dir))


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How pairs that stay in the top 100 move between consecutive decades."""
    return T.rank_changes(_top(spark, data_dir))


def pair_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank in every decade for every pair that is ever in a top 100."""
    scored = flow.scored_pairs(inputs.kept_corpus(spark, data_dir))
    return T.score_history(scored, storage.save_table(flow.ranked(scored), "top_pairs"))


def pair_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of every pair that is ever in a decade's top 100, to tell
    steady word pairs from one-year bursts.

    The corpus is parsed once: decades are summed from the saved yearly counts.
    """
    kept = inputs.kept_corpus(spark, data_dir)
    yearly = storage.save_table(C.pair_counts(kept, ["lang", "decade", "year"]), "yearly_pair_counts")
    top = flow.top_pairs(yearly.withColumnRenamed("c12", "match_count"))
    return T.year_series(yearly, storage.save_table(top, "top_pairs"))


def pair_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair scored in at least three decades: the slope of its score over
    time, to find word pairs that are rising or fading."""
    return T.score_trend(flow.scored_pairs(inputs.kept_corpus(spark, data_dir)))


def strong_pair_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of words linked through each decade's top pairs."""
    return T.strong_pair_clusters(_top(spark, data_dir))


# What the trend jobs return, stated as DuckDB SQL.

EMERGING_PAIRS_SQL = f"""
WITH top AS ({TOP_PAIRS_SQL})
SELECT t.lang, t.decade, t.rank, t.w1, t.w2, t.llr FROM top t
WHERE EXISTS (SELECT 1 FROM top p WHERE p.lang = t.lang AND p.decade = t.decade - 10)
  AND NOT EXISTS (SELECT 1 FROM top p WHERE p.lang = t.lang AND p.decade = t.decade - 10
                                          AND p.w1 = t.w1 AND p.w2 = t.w2)
"""

RANK_CHANGES_SQL = f"""
WITH top AS ({TOP_PAIRS_SQL})
SELECT t.lang, t.decade, t.w1, t.w2, p.rank AS previous_rank, t.rank, p.rank - t.rank AS rank_gain
FROM top t JOIN top p ON p.lang = t.lang AND p.decade = t.decade - 10 AND p.w1 = t.w1 AND p.w2 = t.w2
"""

PAIR_SCORE_HISTORY_SQL = f"""
WITH top AS ({TOP_PAIRS_SQL}), scored AS ({scored_pairs_sql(DECADE_BUCKET_SQL)}),
tracked AS (SELECT DISTINCT lang, w1, w2 FROM top)
SELECT s.lang, s.w1, s.w2, s.decade, s.llr, t.rank
FROM scored s JOIN tracked k ON s.lang = k.lang AND s.w1 = k.w1 AND s.w2 = k.w2
LEFT JOIN top t ON t.lang = s.lang AND t.decade = s.decade AND t.w1 = s.w1 AND t.w2 = s.w2
"""

STRONG_PAIR_CLUSTERS_SQL = f"""
WITH RECURSIVE top AS ({TOP_PAIRS_SQL}),
edges AS (SELECT lang, decade, w1 AS a, w2 AS b FROM top UNION SELECT lang, decade, w2, w1 FROM top),
nodes AS (SELECT DISTINCT lang, decade, a AS word FROM edges),
reach(lang, decade, word, other) AS (
    SELECT lang, decade, word, word FROM nodes
    UNION
    SELECT r.lang, r.decade, r.word, e.b FROM reach r
    JOIN edges e ON e.lang = r.lang AND e.decade = r.decade AND e.a = r.other
)
SELECT lang, decade, word, min(other) AS cluster, CAST(count(DISTINCT other) AS INTEGER) AS size
FROM reach GROUP BY lang, decade, word
"""

PAIR_YEAR_SERIES_SQL = f"""
WITH top AS ({TOP_PAIRS_SQL}), kept AS ({DECADE_BUCKET_SQL}),
tracked AS (SELECT DISTINCT lang, w1, w2 FROM top)
SELECT k.lang, k.w1, k.w2, k.year, k.decade, CAST(sum(k.match_count) AS BIGINT) AS c12
FROM kept k JOIN tracked t ON k.lang = t.lang AND k.w1 = t.w1 AND k.w2 = t.w2
GROUP BY k.lang, k.w1, k.w2, k.year, k.decade
"""

PAIR_SCORE_TREND_SQL = f"""
SELECT lang, w1, w2, CAST(count(*) AS INTEGER) AS decades, min(decade) AS first_decade,
       max(decade) AS last_decade, regr_slope(llr, CAST(decade AS DOUBLE)) AS slope
FROM ({scored_pairs_sql(DECADE_BUCKET_SQL)})
GROUP BY lang, w1, w2 HAVING count(*) >= 3
"""
