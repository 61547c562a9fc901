"""Record-level jobs over a data folder: parsing, validation, stop lists, decades.

Each function takes a session and a data folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.operators import records as P
from pairscore.plans import inputs
from pairscore.sources.stopwords import stopword_table as clean_stop_lines


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed word-pair rows of the corpus records that can be read (value only)."""
    return P.parse_records(inputs.corpus_records(spark, data_dir))


def parse_records_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`parse_records`, reading the record key as the first token."""
    return P.parse_records(inputs.corpus_records(spark, data_dir), keyed=True)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus records that cannot be parsed, unchanged, for inspection."""
    return P.rejected_records(inputs.corpus_records(spark, data_dir))


def dedupe_corpus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus records with exact repeats removed."""
    return P.dedupe_records(inputs.corpus_records(spark, data_dir))


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed yearly pair counts that have two words, a usable year and a positive count."""
    return P.valid_records(inputs.yearly_bigrams(spark, data_dir))


def stopword_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's stop list as distinct ``(lang, word)`` rows."""
    return clean_stop_lines(inputs.stop_lines(spark, data_dir))


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records without pairs that contain a stop word of their language."""
    parsed = P.parse_records(inputs.corpus_records(spark, data_dir))
    return P.stopword_filter(parsed, clean_stop_lines(inputs.stop_lines(spark, data_dir)))


def decade_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept word-pair rows labelled with their decade."""
    return inputs.kept_corpus(spark, data_dir)


def text_to_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated word-pair occurrences of the plain-text documents."""
    return P.text_to_bigrams(inputs.documents(spark, data_dir))


# What the record-level jobs return, stated as DuckDB SQL over views named like
# the input tables. Tests compare the Spark jobs with it.

def _parsed_records_sql(keyed: bool) -> str:
    tokens = r"""list_filter(regexp_split_to_array(
               regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '[ \t\n\x0B\f\r]+'), lambda t: t <> '')"""
    if keyed:
        tokens = f"list_concat([CAST(key AS VARCHAR)], {tokens})"
    return f"""
WITH tok AS (
    SELECT lang, key, value, {tokens} AS tokens
    FROM ngram_records
), cls AS (
    SELECT lang, key, value, tokens,
           list_transform(tokens, lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+')
                                            THEN TRY_CAST(t AS BIGINT) END) AS nums
    FROM tok
), split AS (
    SELECT lang, key, value,
           list_filter(tokens, lambda t, i: nums[i] IS NULL) AS words,
           list_filter(nums, lambda x: x IS NOT NULL) AS numbers
    FROM cls
), located AS (
    SELECT *, coalesce(list_position(list_transform(numbers, lambda x: x BETWEEN 1400 AND 2099), true), 0) AS year_at
    FROM split
), parsed AS (
    SELECT lang, key, value, words, numbers, year_at,
           CASE WHEN year_at > 0 THEN list_filter(numbers[year_at + 1:], lambda x: x > 0)[1] END AS cnt
    FROM located
)
SELECT lang, key, words[1] AS w1, words[2] AS w2,
       CAST(numbers[year_at] AS INTEGER) AS year, cnt AS match_count
FROM parsed
WHERE len(words) >= 2 AND len(numbers) >= 2 AND year_at > 0 AND cnt IS NOT NULL
"""


PARSED_RECORDS_SQL = _parsed_records_sql(keyed=False)

PARSED_RECORDS_KEYED_SQL = _parsed_records_sql(keyed=True)

REJECTED_RECORDS_SQL = r"""
WITH numbered AS (SELECT *, row_number() OVER () AS rid FROM ngram_records),
tok AS (
    SELECT rid, list_filter(regexp_split_to_array(
               regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '[ \t\n\x0B\f\r]+'), lambda t: t <> '') AS tokens
    FROM numbered
), cls AS (
    SELECT rid, tokens,
           list_transform(tokens, lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+')
                                            THEN TRY_CAST(t AS BIGINT) END) AS nums
    FROM tok
), split AS (
    SELECT rid, list_filter(tokens, lambda t, i: nums[i] IS NULL) AS words,
           list_filter(nums, lambda x: x IS NOT NULL) AS numbers
    FROM cls
), located AS (
    SELECT *, coalesce(list_position(list_transform(numbers, lambda x: x BETWEEN 1400 AND 2099), true), 0) AS year_at
    FROM split
), good AS (
    SELECT rid FROM located
    WHERE len(words) >= 2 AND len(numbers) >= 2 AND year_at > 0
      AND list_filter(numbers[year_at + 1:], lambda x: x > 0)[1] IS NOT NULL
)
SELECT lang, key, value FROM numbered WHERE rid NOT IN (SELECT rid FROM good)
"""

STOPWORD_TABLE_SQL = r"""
SELECT DISTINCT lang, word FROM (
    SELECT lang, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM stopword_lines
) WHERE word <> '' AND NOT starts_with(word, '#')
"""

STOPWORD_FILTER_SQL = f"""
WITH parsed AS ({PARSED_RECORDS_SQL}), stop AS ({STOPWORD_TABLE_SQL})
SELECT p.* FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = p.lang AND s.word = p.w1)
  AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = p.lang AND s.word = p.w2)
"""

DECADE_BUCKET_SQL = f"""
SELECT lang, year - year % 10 AS decade, key, w1, w2, year, match_count
FROM ({STOPWORD_FILTER_SQL})
"""

DEDUPE_CORPUS_RECORDS_SQL = "SELECT DISTINCT lang, key, value FROM ngram_records"

VALID_RECORDS_SQL = """
SELECT lang, w1, w2, year, match_count, volume_count FROM yearly_bigrams
WHERE lang IS NOT NULL AND w1 IS NOT NULL AND w2 IS NOT NULL AND w1 <> '' AND w2 <> ''
  AND year BETWEEN 1400 AND 2099 AND match_count > 0
"""

TEXT_TO_BIGRAMS_SQL = r"""
WITH tok AS (
    SELECT doc_id, lang, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS t
    FROM documents WHERE text IS NOT NULL AND lang IS NOT NULL
)
SELECT doc_id, CAST(i AS INTEGER) AS position, lang, t[i] AS w1, t[i + 1] AS w2,
       CAST(1980 + doc_id % 30 AS INTEGER) AS year, CAST(1 AS BIGINT) AS match_count
FROM tok, range(1, len(t)) AS r(i)
"""
