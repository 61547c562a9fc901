"""Ranking jobs: the flagship top pairs and its variants.

The flagship, :func:`top_pairs`, answers "which word pairs are most strongly
associated in each language and decade?" from raw corpus records and stop
lists, saves the result and writes the ranked text report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.rows import rows_where
from pairscore.operators import records as P
from pairscore.operators import ranking as R
from pairscore.operators import scoring as S
from pairscore.plans import flow, inputs, results
from pairscore.plans.corpus import DECADE_BUCKET_SQL, STOPWORD_TABLE_SQL, TEXT_TO_BIGRAMS_SQL, VALID_RECORDS_SQL
from pairscore.plans.counting import LLR_SQL_EXPR
from pairscore.sources import storage
from pairscore.sources.corpus import read_sequence_files
from pairscore.sources.stopwords import read_stopword_files

GROUP = flow.GROUP

# The single stop list used for plain-text documents in every language.
DOCUMENT_STOPWORDS = "the of and to a in is that de la que el le et der die und |".split()

# Chi-square critical value for one degree of freedom at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


def _save_with_report(spark: SparkSession, result: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    out = out_dir or storage.job_dir(spark, job)
    saved = results.save(result, f"{out}/top")
    results.write_ranked_report(saved, f"{out}/report")
    return saved


def top_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` most strongly associated pairs per language and decade.

    Saves the result under ``out_dir`` (a new folder under the shared root by
    default) with the ranked report next to it, and returns the saved rows.
    """
    result = flow.top_pairs(inputs.kept_corpus(spark, data_dir), k=k)
    return _save_with_report(spark, result, "top_pairs", out_dir)


def top_pairs_from_files(
    spark: SparkSession, corpus: dict[str, str], stop_lists: dict[str, str], out_dir: str | None = None, k: int = R.TOP_K
) -> DataFrame:
    """The flagship job from files: ``corpus`` and ``stop_lists`` name the
    SequenceFiles and the stop-list file of every language.

    A language that lacks either, or whose path doesn't exist, raises before any
    job runs. Saves the result and the ranked report as :func:`top_pairs` does.
    """
    without = [lang for lang in corpus.keys() ^ stop_lists.keys()]
    if without:
        raise ValueError("no corpus or no stop list for " + ", ".join(sorted(without)))
    lines = read_stopword_files(spark, stop_lists)
    records = read_sequence_files(spark, corpus)
    return _save_with_report(spark, flow.top_pairs(flow.kept_rows(records, lines), k=k), "top_pairs_from_files", out_dir)


def top_pairs_multilang(
    spark: SparkSession,
    data_dir: str,
    langs: tuple[str, ...] = ("he", "en"),
    out_dir: str | None = None,
    k: int = R.TOP_K,
) -> DataFrame:
    """The flagship job for a chosen set of languages in one plan.

    Each language uses only its own records and its own stop list. A chosen
    language without records or without a stop list raises ``ValueError``
    before the main job runs.
    """
    chosen = list(langs)
    records = inputs.corpus_records(spark, data_dir).filter(F.col("lang").isin(chosen))
    lines = inputs.stop_lines(spark, data_dir).filter(F.col("lang").isin(chosen))
    with_records = {r["lang"] for r in records.select("lang").distinct().collect()}
    with_list = {r["lang"] for r in lines.select("lang").distinct().collect()}
    missing = [f"{lang} ({'records' if lang not in with_records else 'stop list'})" for lang in chosen if lang not in with_records or lang not in with_list]
    if missing:
        raise ValueError("no input for chosen languages: " + ", ".join(missing))
    result = flow.top_pairs(flow.kept_rows(records, lines), k=k)
    return _save_with_report(spark, result, "top_pairs_multilang", out_dir)


def top_pairs_typed(spark: SparkSession, data_dir: str, k: int = R.TOP_K) -> DataFrame:
    """The flagship ranking over counts exported with a schema, validated first."""
    rows = flow.kept_typed_rows(inputs.yearly_bigrams(spark, data_dir), inputs.stop_lines(spark, data_dir))
    return flow.top_pairs(rows, k=k)


def document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, dated pair rows of the plain-text documents."""
    return P.decade_bucket(without_document_stopwords(P.text_to_bigrams(inputs.documents(spark, data_dir))))


def without_document_stopwords(pairs: DataFrame) -> DataFrame:
    """Pairs of plain text in which neither word is on the stop list for documents."""
    return pairs.filter(~F.col("w1").isin(DOCUMENT_STOPWORDS) & ~F.col("w2").isin(DOCUMENT_STOPWORDS))


def top_pairs_from_documents(spark: SparkSession, data_dir: str, k: int = R.TOP_K) -> DataFrame:
    """The flagship ranking over word pairs derived from plain-text documents."""
    return flow.top_text_pairs(document_rows(spark, data_dir), k=k)


def top_pairs_whole_span(spark: SparkSession, data_dir: str, k: int = R.TOP_K) -> DataFrame:
    """The flagship ranking with all years of a language pooled into one group."""
    return flow.top_pairs(inputs.kept_corpus(spark, data_dir), group=["lang"], k=k)


# Default minimum pair count for the count-guarded ranking.
MIN_PAIR_COUNT = 5


def top_pairs_min_count(spark: SparkSession, data_dir: str, min_count: int = MIN_PAIR_COUNT, k: int = R.TOP_K) -> DataFrame:
    """The flagship ranking over pairs seen at least ``min_count`` times.

    Marginals and totals still count every kept pair; only the ranked pairs
    must reach the count, which keeps one-off pairs with inflated scores out
    of the list.
    """
    scored = flow.scored_pairs(inputs.kept_corpus(spark, data_dir))
    return flow.ranked(scored.filter(F.col("c12") >= min_count), GROUP, k)


def top_k_per_decade(spark: SparkSession, data_dir: str, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` highest-scoring pairs per language and decade."""
    scored = flow.scored_pairs(inputs.kept_corpus(spark, data_dir))
    return R.top_k(scored, GROUP, k).select(*GROUP, "rank", "w1", "w2", "llr")


def top_attracted_pairs(spark: SparkSession, data_dir: str, k: int = R.TOP_K) -> DataFrame:
    """The best pairs among those seen more often than chance (``c12 > e11``)."""
    scored = S.with_attraction(flow.scored_pairs(inputs.kept_corpus(spark, data_dir)))
    row = F.struct(*GROUP, "w1", "w2", "c12", "e11", "llr", "attracted")
    attracted = scored.select(rows_where(row, lambda r: r["attracted"]))
    best = R.top_k(attracted, GROUP, k)
    return best.select(*GROUP, "rank", "w1", "w2", "c12", "e11", "llr")


def significant_pairs(spark: SparkSession, data_dir: str, threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    """Every pair whose score reaches ``threshold``, with no cap on the count."""
    scored = flow.scored_pairs(inputs.kept_corpus(spark, data_dir))
    row = F.struct(*GROUP, "w1", "w2", "llr")
    return scored.select(rows_where(row, lambda r: r["llr"] >= threshold))


def top_partners_per_word(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every first word, its ``k`` most strongly associated second words.

    The per-word window keeps at most ``k`` rows per word in each task before
    the shuffle, so a very frequent first word costs no more than any other.
    """
    scored = flow.scored_pairs(inputs.kept_corpus(spark, data_dir))
    best = R.top_k(scored, [*GROUP, "w1"], k, tiebreak=("w2",))
    return best.select(*GROUP, "w1", "rank", "w2", "c12", "llr")


# What the ranking jobs return, stated as DuckDB SQL built over any query of kept,
# dated rows. Marginals are window sums over the pair counts.


def scored_pairs_sql(kept_sql: str, group: str = "lang, decade") -> str:
    return f"""
WITH pairs AS (
    SELECT {group}, w1, w2, CAST(SUM(match_count) AS BIGINT) AS c12 FROM ({kept_sql}) GROUP BY {group}, w1, w2
), counted AS (
    SELECT {group}, w1, w2, c12,
           CAST(SUM(c12) OVER (PARTITION BY {group}, w1) AS BIGINT) AS c1,
           CAST(SUM(c12) OVER (PARTITION BY {group}, w2) AS BIGINT) AS c2,
           CAST(SUM(c12) OVER (PARTITION BY {group}) AS BIGINT) AS n
    FROM pairs
)
SELECT {group}, w1, w2, c12, c1, c2, n, {LLR_SQL_EXPR} AS llr FROM counted WHERE n > 0
"""


def top_rows_sql(scored_sql: str, group: str = "lang, decade", k: int = 100, where: str = "TRUE") -> str:
    return f"""
SELECT {group}, CAST(rank AS INTEGER) AS rank, w1, w2, c12, c1, c2, n, llr FROM (
    SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY round(llr, 6) DESC, w1, w2) AS rank
    FROM ({scored_sql}) WHERE {where}
) WHERE rank <= {k}
"""


TYPED_KEPT_SQL = f"""
WITH valid AS ({VALID_RECORDS_SQL}), stop AS ({STOPWORD_TABLE_SQL})
SELECT lang, year - year % 10 AS decade, w1, w2, year, match_count FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = v.lang AND s.word = v.w1)
  AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = v.lang AND s.word = v.w2)
"""

_DOCUMENT_KEPT_SQL = f"""
SELECT lang, year - year % 10 AS decade, w1, w2, year, match_count FROM ({TEXT_TO_BIGRAMS_SQL})
WHERE w1 NOT IN ({", ".join("'" + w + "'" for w in DOCUMENT_STOPWORDS)})
  AND w2 NOT IN ({", ".join("'" + w + "'" for w in DOCUMENT_STOPWORDS)})
"""

TOP_PAIRS_SQL = top_rows_sql(scored_pairs_sql(DECADE_BUCKET_SQL))

TOP_PAIRS_MULTILANG_SQL = top_rows_sql(scored_pairs_sql(f"SELECT * FROM ({DECADE_BUCKET_SQL}) WHERE lang IN ('he', 'en')"))

TOP_PAIRS_TYPED_SQL = top_rows_sql(scored_pairs_sql(TYPED_KEPT_SQL))

TOP_PAIRS_FROM_DOCUMENTS_SQL = top_rows_sql(scored_pairs_sql(_DOCUMENT_KEPT_SQL))

TOP_PAIRS_WHOLE_SPAN_SQL = top_rows_sql(scored_pairs_sql(DECADE_BUCKET_SQL, group="lang"), group="lang")

TOP_K_PER_DECADE_SQL = f"SELECT lang, decade, rank, w1, w2, llr FROM ({TOP_PAIRS_SQL})"

TOP_ATTRACTED_PAIRS_SQL = f"""
SELECT lang, decade, rank, w1, w2, c12, CAST(c1 AS DOUBLE) * CAST(c2 AS DOUBLE) / CAST(n AS DOUBLE) AS e11, llr
FROM ({top_rows_sql(scored_pairs_sql(DECADE_BUCKET_SQL), where="c12 > CAST(c1 AS DOUBLE) * CAST(c2 AS DOUBLE) / CAST(n AS DOUBLE)")})
"""

SIGNIFICANT_PAIRS_SQL = f"""
SELECT lang, decade, w1, w2, llr FROM ({scored_pairs_sql(DECADE_BUCKET_SQL)}) WHERE llr >= {SIGNIFICANCE_THRESHOLD}
"""

TOP_PARTNERS_PER_WORD_SQL = f"""
SELECT lang, decade, w1, CAST(rank AS INTEGER) AS rank, w2, c12, llr FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, decade, w1 ORDER BY round(llr, 6) DESC, w2) AS rank
    FROM ({scored_pairs_sql(DECADE_BUCKET_SQL)})
) WHERE rank <= 10
"""

TOP_PAIRS_MIN_COUNT_SQL = top_rows_sql(scored_pairs_sql(DECADE_BUCKET_SQL), where=f"c12 >= {MIN_PAIR_COUNT}")
