"""Report jobs over a data folder: parse quality, stop-list effect, corpus size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.operators import records as P
from pairscore.operators import reports as REP
from pairscore.plans import inputs
from pairscore.plans.corpus import DECADE_BUCKET_SQL, PARSED_RECORDS_SQL, STOPWORD_TABLE_SQL
from pairscore.sources.stopwords import stopword_table


def _stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return stopword_table(inputs.stop_lines(spark, data_dir))


def parse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: records read, repeated, parsed, rejected and kept."""
    return REP.parse_quality(inputs.corpus_records(spark, data_dir), _stop(spark, data_dir))


def stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop word: how many parsed records and occurrences it removes."""
    parsed = P.parse_records(inputs.corpus_records(spark, data_dir))
    return REP.stopword_hits(parsed, _stop(spark, data_dir))


def stopword_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and decade: the share of parsed occurrences the stop lists remove."""
    parsed = P.parse_records(inputs.corpus_records(spark, data_dir))
    return REP.stopword_share(parsed, _stop(spark, data_dir))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and decade: records, distinct pairs and words, occurrences."""
    return REP.corpus_profile(inputs.kept_corpus(spark, data_dir))


def vocabulary_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and decade: distinct words of the kept pairs, and how many
    appeared or disappeared since the previous decade."""
    return REP.vocabulary_turnover(inputs.kept_corpus(spark, data_dir))


# What the reports return, stated as DuckDB SQL.

_STOPPED_SQL = f"""
WITH parsed AS ({PARSED_RECORDS_SQL}), stop AS ({STOPWORD_TABLE_SQL})
SELECT p.*, NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = p.lang AND s.word IN (p.w1, p.w2)) AS kept
FROM parsed p
"""

PARSE_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT lang, count(*) AS records FROM ngram_records GROUP BY lang),
d AS (SELECT lang, count(*) AS distinct_records FROM (SELECT DISTINCT lang, key, value FROM ngram_records) GROUP BY lang),
p AS (SELECT lang, count(*) AS parsed, count(*) FILTER (WHERE kept) AS kept,
             coalesce(sum(match_count) FILTER (WHERE kept), 0) AS kept_match_count
      FROM ({_STOPPED_SQL}) GROUP BY lang)
SELECT r.lang, r.records, d.distinct_records, coalesce(p.parsed, 0) AS parsed,
       r.records - coalesce(p.parsed, 0) AS rejected, coalesce(p.kept, 0) AS kept,
       CAST(coalesce(p.kept_match_count, 0) AS BIGINT) AS kept_match_count
FROM r JOIN d USING (lang) LEFT JOIN p USING (lang)
"""

STOPWORD_HITS_SQL = f"""
WITH parsed AS ({PARSED_RECORDS_SQL}), stop AS ({STOPWORD_TABLE_SQL})
SELECT s.lang, s.word, count(p.lang) AS records, CAST(coalesce(sum(p.match_count), 0) AS BIGINT) AS match_count
FROM stop s LEFT JOIN parsed p ON p.lang = s.lang AND (p.w1 = s.word OR p.w2 = s.word)
GROUP BY s.lang, s.word
"""

STOPWORD_SHARE_REPORT_SQL = f"""
SELECT lang, year - year % 10 AS decade,
       CAST(sum(match_count) AS BIGINT) AS parsed_match_count,
       CAST(coalesce(sum(match_count) FILTER (WHERE kept), 0) AS BIGINT) AS kept_match_count,
       1 - coalesce(sum(match_count) FILTER (WHERE kept), 0) / sum(match_count) AS removed_share
FROM ({_STOPPED_SQL}) GROUP BY lang, year - year % 10
"""

CORPUS_PROFILE_SQL = f"""
SELECT lang, decade, count(*) AS records, count(DISTINCT (w1, w2)) AS distinct_pairs,
       count(DISTINCT w1) AS first_words, count(DISTINCT w2) AS second_words,
       CAST(sum(match_count) AS BIGINT) AS n
FROM ({DECADE_BUCKET_SQL}) GROUP BY lang, decade
"""

VOCABULARY_TURNOVER_SQL = f"""
WITH kept AS ({DECADE_BUCKET_SQL}),
words AS (SELECT DISTINCT lang, decade, w1 AS word FROM kept UNION SELECT DISTINCT lang, decade, w2 FROM kept),
groups AS (SELECT DISTINCT lang, decade FROM words)
SELECT g.lang, g.decade,
       (SELECT count(*) FROM words w WHERE w.lang = g.lang AND w.decade = g.decade) AS words,
       (SELECT count(*) FROM words w WHERE w.lang = g.lang AND w.decade = g.decade
          AND NOT EXISTS (SELECT 1 FROM words p WHERE p.lang = w.lang AND p.decade = w.decade - 10 AND p.word = w.word)) AS new_words,
       (SELECT count(*) FROM words p WHERE p.lang = g.lang AND p.decade = g.decade - 10
          AND NOT EXISTS (SELECT 1 FROM words w WHERE w.lang = p.lang AND w.decade = p.decade + 10 AND w.word = p.word)) AS lost_words
FROM groups g
WHERE EXISTS (SELECT 1 FROM groups p WHERE p.lang = g.lang AND p.decade = g.decade - 10)
"""
