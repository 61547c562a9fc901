"""Counting, joining and scoring jobs over a data folder.

Each returns one stage of the word-association job for the corpus of the
folder, grouped by language and decade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.operators import counts as C
from pairscore.operators import joins as J
from pairscore.operators import scoring as S
from pairscore.plans import flow, inputs
from pairscore.plans.corpus import DECADE_BUCKET_SQL

GROUP = flow.GROUP


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``c12`` of every ordered pair per language and decade."""
    return C.pair_counts(inputs.kept_corpus(spark, data_dir))


def first_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``c1`` of every first word per language and decade."""
    return C.first_word_counts(inputs.kept_corpus(spark, data_dir))


def second_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``c2`` of every second word per language and decade."""
    return C.second_word_counts(inputs.kept_corpus(spark, data_dir))


def decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n``, all kept pair occurrences, per language and decade."""
    return C.decade_totals(inputs.kept_corpus(spark, data_dir))


def tagged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four count levels in one tagged table, from one pass."""
    return C.tagged_counts(inputs.kept_corpus(spark, data_dir))


def _pairs_and_marginals(spark: SparkSession, data_dir: str):
    pairs = flow.saved_pair_counts(inputs.kept_corpus(spark, data_dir))
    return (pairs, *flow.marginals(pairs))


def join_first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with the first-word count ``c1`` attached."""
    pairs, first, _, _ = _pairs_and_marginals(spark, data_dir)
    return J.join_first_word(pairs, first, GROUP).select(*GROUP, "w1", "w2", "c12", "c1")


def join_second_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with ``c1`` and the second-word count ``c2`` attached."""
    pairs, first, second, _ = _pairs_and_marginals(spark, data_dir)
    with_c1 = J.join_first_word(pairs, first, GROUP)
    return J.join_second_word(with_c1, second, GROUP).select(*GROUP, "w1", "w2", "c12", "c1", "c2")


def join_decade_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with ``c1``, ``c2`` and the group total ``n`` attached."""
    counted = flow.counted_pairs(inputs.kept_corpus(spark, data_dir))
    return counted.select(*GROUP, "w1", "w2", "c12", "c1", "c2", "n")


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four observed cells of every pair's 2x2 table."""
    return S.contingency_table(flow.counted_pairs(inputs.kept_corpus(spark, data_dir)), GROUP)


def expected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected cells under independence, and whether the pair is attracted."""
    return S.expected_cells(flow.counted_pairs(inputs.kept_corpus(spark, data_dir)), GROUP)


def llr_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """G² association score of every counted pair."""
    scored = flow.scored_pairs(inputs.kept_corpus(spark, data_dir))
    return scored.select(*GROUP, "w1", "w2", "llr")


# What the counting and scoring jobs return, stated as DuckDB SQL. The marginals
# are window sums over the pair counts, which state the same numbers as the joins.


PAIR_COUNTS_SQL = f"""
SELECT lang, decade, w1, w2, CAST(SUM(match_count) AS BIGINT) AS c12
FROM ({DECADE_BUCKET_SQL}) GROUP BY lang, decade, w1, w2
"""

FIRST_WORD_COUNTS_SQL = f"""
SELECT lang, decade, w1, CAST(SUM(match_count) AS BIGINT) AS c1
FROM ({DECADE_BUCKET_SQL}) GROUP BY lang, decade, w1
"""

SECOND_WORD_COUNTS_SQL = f"""
SELECT lang, decade, w2, CAST(SUM(match_count) AS BIGINT) AS c2
FROM ({DECADE_BUCKET_SQL}) GROUP BY lang, decade, w2
"""

DECADE_TOTALS_SQL = f"""
SELECT lang, decade, CAST(SUM(match_count) AS BIGINT) AS n
FROM ({DECADE_BUCKET_SQL}) GROUP BY lang, decade
"""

TAGGED_COUNTS_SQL = f"""
WITH kept AS ({DECADE_BUCKET_SQL})
SELECT lang, decade, 'C12' AS tag, w1, w2, CAST(SUM(match_count) AS BIGINT) AS cnt FROM kept GROUP BY lang, decade, w1, w2
UNION ALL
SELECT lang, decade, 'C1', w1, NULL, CAST(SUM(match_count) AS BIGINT) FROM kept GROUP BY lang, decade, w1
UNION ALL
SELECT lang, decade, 'C2', NULL, w2, CAST(SUM(match_count) AS BIGINT) FROM kept GROUP BY lang, decade, w2
UNION ALL
SELECT lang, decade, 'N', NULL, NULL, CAST(SUM(match_count) AS BIGINT) FROM kept GROUP BY lang, decade
"""

COUNTED_PAIRS_SQL = f"""
SELECT lang, decade, w1, w2, c12,
       CAST(SUM(c12) OVER (PARTITION BY lang, decade, w1) AS BIGINT) AS c1,
       CAST(SUM(c12) OVER (PARTITION BY lang, decade, w2) AS BIGINT) AS c2,
       CAST(SUM(c12) OVER (PARTITION BY lang, decade) AS BIGINT) AS n
FROM ({PAIR_COUNTS_SQL})
"""

JOIN_FIRST_WORD_SQL = f"SELECT lang, decade, w1, w2, c12, c1 FROM ({COUNTED_PAIRS_SQL})"

JOIN_SECOND_WORD_SQL = f"SELECT lang, decade, w1, w2, c12, c1, c2 FROM ({COUNTED_PAIRS_SQL})"

JOIN_DECADE_TOTAL_SQL = f"SELECT lang, decade, w1, w2, c12, c1, c2, n FROM ({COUNTED_PAIRS_SQL}) WHERE n > 0"

CONTINGENCY_TABLE_SQL = f"""
SELECT lang, decade, w1, w2, c12 AS o11, c1 - c12 AS o12, c2 - c12 AS o21, n - c1 - c2 + c12 AS o22
FROM ({JOIN_DECADE_TOTAL_SQL})
"""

EXPECTED_CELLS_SQL = f"""
SELECT lang, decade, w1, w2,
       CAST(c1 AS DOUBLE) * CAST(c2 AS DOUBLE) / CAST(n AS DOUBLE) AS e11,
       CAST(c1 AS DOUBLE) * (CAST(n AS DOUBLE) - CAST(c2 AS DOUBLE)) / CAST(n AS DOUBLE) AS e12,
       (CAST(n AS DOUBLE) - CAST(c1 AS DOUBLE)) * CAST(c2 AS DOUBLE) / CAST(n AS DOUBLE) AS e21,
       (CAST(n AS DOUBLE) - CAST(c1 AS DOUBLE)) * (CAST(n AS DOUBLE) - CAST(c2 AS DOUBLE)) / CAST(n AS DOUBLE) AS e22,
       c12 > CAST(c1 AS DOUBLE) * CAST(c2 AS DOUBLE) / CAST(n AS DOUBLE) AS attracted
FROM ({JOIN_DECADE_TOTAL_SQL})
"""


def _term_sql(o: str, e: str) -> str:
    return f"CASE WHEN ({o}) > 0 AND ({e}) > 0 THEN CAST({o} AS DOUBLE) * ln(CAST({o} AS DOUBLE) / ({e})) ELSE 0.0 END"


_D1, _D2, _DN = "CAST(c1 AS DOUBLE)", "CAST(c2 AS DOUBLE)", "CAST(n AS DOUBLE)"
LLR_SQL_EXPR = "2.0 * ({} + {} + {} + {})".format(
    _term_sql("c12", f"{_D1} * {_D2} / {_DN}"),
    _term_sql("c1 - c12", f"{_D1} * ({_DN} - {_D2}) / {_DN}"),
    _term_sql("c2 - c12", f"({_DN} - {_D1}) * {_D2} / {_DN}"),
    _term_sql("n - c1 - c2 + c12", f"({_DN} - {_D1}) * ({_DN} - {_D2}) / {_DN}"),
)

SCORED_PAIRS_SQL = f"""
SELECT lang, decade, w1, w2, c12, c1, c2, n, {LLR_SQL_EXPR} AS llr FROM ({JOIN_DECADE_TOTAL_SQL})
"""

LLR_SCORE_SQL = f"SELECT lang, decade, w1, w2, llr FROM ({SCORED_PAIRS_SQL})"
