"""Jobs that show how words are used, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import ranking as R
from pairscore.operators import records as P
from pairscore.operators import scoring as S
from pairscore.operators import usage as U
from pairscore.plans import flow, inputs
from pairscore.plans.corpus import DECADE_BUCKET_SQL, TEXT_TO_BIGRAMS_SQL
from pairscore.plans.counting import LLR_SQL_EXPR, PAIR_COUNTS_SQL
from pairscore.plans.ranking import DOCUMENT_STOPWORDS, SIGNIFICANCE_THRESHOLD, scored_pairs_sql, without_document_stopwords
from pairscore.sources import storage

# Text whose pairs one task counts.
PART_BYTES = 8 << 20


def distinctive_pairs(spark: SparkSession, data_dir: str, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` pairs most characteristic of each decade among those of its language."""
    return U.distinctive_pairs(flow.saved_pair_counts(inputs.kept_corpus(spark, data_dir)), k)


def word_usage_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the company of every word changed since the decade before."""
    counted = S.with_attraction(flow.counted_pairs(inputs.kept_corpus(spark, data_dir)))
    return U.usage_shift(counted.filter("attracted"))


def similar_words(spark: SparkSession, data_dir: str, k: int = 10, threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """For every word, the ``k`` words used most alike: a thesaurus drawn from the corpus.

    Words are compared by their partners, the second words that follow them
    significantly more often than chance.
    """
    return _similar(flow.scored_pairs(inputs.kept_corpus(spark, data_dir), ["lang"]), k, threshold)


def _similar(scored: DataFrame, k: int, threshold: float) -> DataFrame:
    partners = S.with_attraction(scored).filter(F.col("attracted") & (F.col("llr") >= threshold))
    return U.similar_words(partners.select("lang", F.col("w1").alias("word"), F.col("w2").alias("partner")), k)


def fixed_expressions(spark: SparkSession, data_dir: str, k: int = R.TOP_K, substitutes: int = 10) -> DataFrame:
    """The ``k`` set expressions of each language: pairs whose first word can't be
    swapped for any of the words used most like it."""
    scored = storage.save_table(flow.scored_pairs(inputs.kept_corpus(spark, data_dir), ["lang"]), "scored_pairs")
    similar = storage.save_table(_similar(scored, substitutes, SIGNIFICANCE_THRESHOLD), "similar_words")
    return U.fixed_expressions(scored, similar, k)


def pair_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly each word pair is spread over the documents of its language, to
    tell common usage from pairs that a few texts repeat.

    Whole texts are dealt by their number, as they take far less room than their
    pairs, and into parts small enough to count their pairs in memory.
    """
    docs = inputs.documents(spark, data_dir).select("doc_id", "lang", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.repartition(1 + size // PART_BYTES, "doc_id")
    return U.pair_dispersion(without_document_stopwords(P.text_to_bigrams(dealt)))


# What the jobs return, stated as DuckDB SQL.


def _llr_sql(c12: str, c1: str, c2: str, n: str, source: str) -> str:
    """All columns of ``source`` with the score of four of them as ``llr``."""
    return f"SELECT s.*, {LLR_SQL_EXPR} AS llr FROM (SELECT t.*, {c12} AS c12, {c1} AS c1, {c2} AS c2, {n} AS n FROM ({source}) t) s"


_BY_DECADE_SQL = f"""
SELECT lang, decade, w1, w2, c12 AS uses, CAST(sum(c12) OVER (PARTITION BY lang, w1, w2) AS BIGINT) AS total,
       CAST(sum(c12) OVER (PARTITION BY lang, decade) AS BIGINT) AS in_decade, CAST(sum(c12) OVER (PARTITION BY lang) AS BIGINT) AS in_all
FROM ({PAIR_COUNTS_SQL})
"""

DISTINCTIVE_PAIRS_SQL = f"""
SELECT lang, decade, CAST(rank AS INTEGER) AS rank, w1, w2, uses AS c12, total, in_decade AS n, llr FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2) AS rank
    FROM ({_llr_sql("uses", "total", "in_decade", "in_all", _BY_DECADE_SQL)})
    WHERE uses > CAST(total AS DOUBLE) * in_decade / in_all AND in_decade < in_all
) WHERE rank <= 100
"""

WORD_USAGE_SHIFT_SQL = f"""
WITH pairs AS (
    SELECT *, ln(CAST(c12 AS DOUBLE) * n / (CAST(c1 AS DOUBLE) * c2)) AS weight FROM ({scored_pairs_sql(DECADE_BUCKET_SQL)})
    WHERE c12 > CAST(c1 AS DOUBLE) * c2 / n
), entries AS (
    SELECT lang, decade, w1 AS word, 'after' AS side, w2 AS partner, weight FROM pairs
    UNION ALL SELECT lang, decade, w2, 'before', w1, weight FROM pairs
), profiles AS (
    SELECT lang, decade, word, count(*) AS partners, sqrt(sum(weight * weight)) AS length FROM entries GROUP BY lang, decade, word
), common AS (
    SELECT e.lang, e.decade, e.word, count(*) AS shared, sum(e.weight * p.weight) AS product
    FROM entries e JOIN entries p ON p.lang = e.lang AND p.decade = e.decade - 10 AND p.word = e.word AND p.side = e.side AND p.partner = e.partner
    GROUP BY e.lang, e.decade, e.word
)
SELECT n.lang, n.decade, n.word, n.partners, p.partners AS previous_partners, coalesce(shared, 0) AS shared,
       coalesce(product / (n.length * p.length), 0) AS similarity
FROM profiles n JOIN profiles p ON p.lang = n.lang AND p.decade = n.decade - 10 AND p.word = n.word
LEFT JOIN common c ON c.lang = n.lang AND c.decade = n.decade AND c.word = n.word
"""

_PARTNERS_SQL = f"""
SELECT lang, w1 AS word, w2 AS partner, count(*) OVER (PARTITION BY lang, w1) AS size FROM ({scored_pairs_sql(DECADE_BUCKET_SQL, group="lang")})
WHERE llr >= {SIGNIFICANCE_THRESHOLD} AND c12 > CAST(c1 AS DOUBLE) * c2 / n
"""

_COMMON_PARTNERS_SQL = f"""
SELECT a.lang, a.word, b.word AS similar_word, count(*) AS shared, any_value(a.size) AS size, any_value(b.size) AS other_size, any_value(v) AS v
FROM partners a JOIN partners b ON a.lang = b.lang AND a.partner = b.partner AND a.word <> b.word
JOIN (SELECT lang, count(DISTINCT partner) AS v FROM partners GROUP BY lang) l ON l.lang = a.lang
GROUP BY a.lang, a.word, b.word
"""

SIMILAR_WORDS_SQL = f"""
WITH partners AS MATERIALIZED ({_PARTNERS_SQL})
SELECT lang, word, CAST(rank AS INTEGER) AS rank, similar_word, shared, llr AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, word ORDER BY round(llr, 6) DESC, similar_word) AS rank
    FROM ({_llr_sql("shared", "size", "other_size", "v", _COMMON_PARTNERS_SQL)})
    WHERE shared > CAST(size AS DOUBLE) * other_size / v
) WHERE rank <= 10
"""

_SWAPPED_SQL = f"""
WITH pairs AS MATERIALIZED ({scored_pairs_sql(DECADE_BUCKET_SQL, group="lang")}), alike AS MATERIALIZED ({SIMILAR_WORDS_SQL}),
firsts AS (SELECT DISTINCT lang, w1, c1 FROM pairs),
totals AS (SELECT s.lang, s.word, CAST(sum(f.c1) AS BIGINT) AS total FROM alike s JOIN firsts f ON f.lang = s.lang AND f.w1 = s.similar_word GROUP BY s.lang, s.word),
swaps AS (
    SELECT s.lang, s.word, p.w2, CAST(sum(p.c12) AS BIGINT) AS swapped
    FROM alike s JOIN pairs p ON p.lang = s.lang AND p.w1 = s.similar_word GROUP BY s.lang, s.word, p.w2
)
SELECT p.lang, p.w1, p.w2, p.c12 AS uses, p.c1 AS first_uses, coalesce(s.swapped, 0) AS swapped, t.total AS substitutes_total
FROM pairs p JOIN totals t ON t.lang = p.lang AND t.word = p.w1
LEFT JOIN swaps s ON s.lang = p.lang AND s.word = p.w1 AND s.w2 = p.w2
"""

FIXED_EXPRESSIONS_SQL = f"""
SELECT lang, CAST(rank AS INTEGER) AS rank, w1, w2, uses AS c12, first_uses AS c1, swapped, substitutes_total, llr FROM (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY round(llr, 6) DESC, w1, w2) AS rank
    FROM ({_llr_sql("uses", "first_uses", "uses + swapped", "first_uses + substitutes_total", _SWAPPED_SQL)})
    WHERE uses / first_uses > swapped / substitutes_total
) WHERE rank <= 100
"""

_WORDS = ", ".join(f"'{word}'" for word in DOCUMENT_STOPWORDS)

PAIR_DISPERSION_SQL = f"""
WITH pairs AS MATERIALIZED (
    SELECT lang, doc_id, w1, w2, count(*) AS times FROM ({TEXT_TO_BIGRAMS_SQL}) WHERE w1 NOT IN ({_WORDS}) AND w2 NOT IN ({_WORDS}) GROUP BY ALL
), shares AS (
    SELECT lang, doc_id, sum(times) / sum(sum(times)) OVER (PARTITION BY lang) AS share FROM pairs GROUP BY lang, doc_id
), totals AS (
    SELECT lang, w1, w2, CAST(sum(times) AS BIGINT) AS c12, count(*) AS documents FROM pairs GROUP BY lang, w1, w2
)
SELECT lang, w1, w2, c12, documents, round((sum(abs(times / c12 - share)) + 1 - sum(share)) / 2, 6) AS dispersion
FROM pairs JOIN totals USING (lang, w1, w2) JOIN shares USING (lang, doc_id) GROUP BY lang, w1, w2, c12, documents
"""
