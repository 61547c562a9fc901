"""Jobs that start from saved stage text instead of the corpus.

The word-association job can stop after any stage and go on later from the
saved lines: counts, first-join, second-join or score lines. Each entry point
here reads the lines it needs from a ``(path, line)`` table (see
:mod:`pairscore.sources.stages`), does its stage, saves its own lines and
returns its rows. Lines from different runs may be mixed; they are matched
only on language, decade and word text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import audit as A
from pairscore.operators import joins as J
from pairscore.operators import ranking as R
from pairscore.operators import scoring as S
from pairscore.functions.text import to_double
from pairscore.plans import flow, inputs, results
from pairscore.plans.counting import LLR_SQL_EXPR
from pairscore.sources import stages, storage

GROUP = flow.GROUP


def _stage_lines(spark: SparkSession, data_dir: str | None, lines: DataFrame | None) -> DataFrame:
    """Saved ``(path, line)`` rows: given directly (for example from
    :func:`pairscore.sources.stages.read_stage_text`), or the data folder's
    ``stage_lines`` table."""
    return lines if lines is not None else inputs.stage_lines(spark, data_dir)


def read_tagged_counts(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Typed rows of the saved counts lines, told apart by tag."""
    return stages.read_tagged_counts(_stage_lines(spark, data_dir, lines))


def parsed_counts(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The saved counts lines parsed once and saved by tag, for jobs that read
    the pair, marginal and total rows separately: the text is parsed a single
    time, and each reader scans only its tag's folder."""
    return storage.save_table(read_tagged_counts(spark, data_dir, lines), "parsed_counts", partition_by=["tag"])


def read_with_c1_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the saved first-join lines."""
    return stages.read_with_c1_lines(inputs.stage_lines(spark, data_dir))


def read_with_c2_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the saved second-join lines."""
    return stages.read_with_c2_lines(inputs.stage_lines(spark, data_dir))


def read_scored_lines(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Typed rows of the saved score lines."""
    return stages.read_scored_lines(_stage_lines(spark, data_dir, lines))


def count_tables(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Split typed counts rows into pair, first-word, second-word and total tables."""
    tag = F.col("tag")
    pairs = counts.filter(tag == "C12").select(*GROUP, "w1", "w2", F.col("cnt").alias("c12"))
    firsts = counts.filter(tag == "C1").select(*GROUP, "w1", F.col("cnt").alias("c1"))
    seconds = counts.filter(tag == "C2").select(*GROUP, "w2", F.col("cnt").alias("c2"))
    totals = counts.filter(tag == "N").select(*GROUP, F.col("cnt").alias("n"))
    return pairs, firsts, seconds, totals


def _one_total(totals: DataFrame) -> DataFrame:
    """The largest total of each group, saved: a table this small is broadcast,
    so the pairs aren't shuffled to a few groups to meet it."""
    return storage.save_table(totals.groupBy(*GROUP).agg(F.max("n").alias("n")), "group_totals")


def _write_and_read_back(df: DataFrame, line, path: str, numbers: list[str]) -> DataFrame:
    stages.write_lines_by_lang(df, line, path)
    written = stages.read_lines_by_lang(df.sparkSession, path)
    return stages.parse_pair_lines(written, numbers)


def join_first_word_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Stage two from saved counts: attach ``c1`` to every ``C12`` row that has a
    ``C1`` row, save the first-join lines and return the saved rows."""
    pairs, firsts, _, _ = count_tables(parsed_counts(spark, data_dir, lines))
    joined = J.join_first_word(pairs, firsts, GROUP)
    out = out_dir or storage.job_dir(spark, "join_first_word_job")
    rows = joined.select(*GROUP, "w1", "w2", "c12", "c1")
    return _write_and_read_back(rows, stages.with_c1_line(), f"{out}/with-c1", stages.WITH_C1_NUMBERS)


def join_second_word_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Stage three from saved lines: attach ``c2`` from the counts lines to every
    saved first-join pair, save the second-join lines and return the saved rows."""
    lines = _stage_lines(spark, data_dir, lines)
    pairs = stages.read_with_c1_lines(lines)
    _, _, seconds, _ = count_tables(stages.read_tagged_counts(lines))
    joined = J.join_second_word(pairs, seconds, GROUP)
    out = out_dir or storage.job_dir(spark, "join_second_word_job")
    rows = joined.select(*GROUP, "w1", "w2", "c12", "c1", "c2")
    return _write_and_read_back(rows, stages.with_c2_line(), f"{out}/with-c2", stages.WITH_C2_NUMBERS)


def coverage_of_totals(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Per group: how many pairs have a usable total (above 0) and how many not."""
    usable = totals.groupBy(*GROUP).agg(F.max("n").alias("n")).filter(F.col("n") > 0).withColumn("usable", F.lit(True))
    flagged = pairs.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("pairs")).join(usable, GROUP, "left")
    with_total = F.when(F.col("usable"), F.col("pairs")).otherwise(F.lit(0))
    return flagged.select(
        *GROUP,
        with_total.alias("pairs_with_total"),
        (F.col("pairs") - with_total).alias("pairs_without_total"),
    )


def score_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Stage four from saved lines: score the second-join pairs with the group
    totals of the counts lines, save the score lines and return the scores.

    Pairs whose group has no total, or a total of 0 or less, are dropped; a
    small report of pairs with and without a usable total is saved next to
    the scores.
    """
    lines = _stage_lines(spark, data_dir, lines)
    pairs = stages.read_with_c2_lines(lines)
    _, _, _, totals = count_tables(stages.read_tagged_counts(lines))
    scored = S.with_llr(J.join_decade_total(pairs, _one_total(totals), GROUP, bounded=False))
    out = out_dir or storage.job_dir(spark, "score_job")
    coverage_of_totals(pairs, totals).write.parquet(f"{out}/coverage")
    rows = scored.select(*GROUP, "w1", "w2", "llr")
    stages.write_lines_by_lang(rows, stages.scored_line(), f"{out}/scored")
    written = stages.read_lines_by_lang(spark, f"{out}/scored")
    return stages.parse_pair_lines(written, ["llr"], to_double)


def top_k_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = R.TOP_K, lines: DataFrame | None = None
) -> DataFrame:
    """Stage five from saved score lines: the ``k`` best pairs per language and
    decade, written as one ordered report file per language."""
    scores = read_scored_lines(spark, data_dir, lines)
    best = R.top_k(scores, GROUP, k).select(*GROUP, "rank", "w1", "w2", "llr")
    out = out_dir or storage.job_dir(spark, "top_k_job")
    saved = results.save(best, f"{out}/top")
    results.write_ranked_report(saved, f"{out}/report")
    return saved


def rank_from_counts(counts: DataFrame, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` best pairs per language and decade from a tagged count table.

    A pair lacking its ``C1``, ``C2`` or ``N`` row, or whose total is not above
    0, is dropped.
    """
    pairs, firsts, seconds, totals = count_tables(counts)
    with_c1 = J.join_first_word(pairs, firsts, GROUP)
    with_c2 = J.join_second_word(with_c1, seconds, GROUP)
    counted = J.join_decade_total(with_c2, _one_total(totals), GROUP, bounded=False)
    return flow.ranked(S.with_llr(counted), GROUP, k)


def top_pairs_from_counts(spark: SparkSession, data_dir: str, k: int = R.TOP_K, lines: DataFrame | None = None) -> DataFrame:
    """Restart after stage one: score and rank pairs from saved counts lines
    only, without reading the corpus again."""
    return rank_from_counts(parsed_counts(spark, data_dir, lines), k)


def total_coverage_report(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Per language and decade of the saved counts: the totals found, the largest
    total, whether it is usable (above 0), and how many pairs it covers."""
    counts = read_tagged_counts(spark, data_dir, lines).filter(F.col("tag").isin("C12", "N"))
    is_n = F.col("tag") == "N"
    per_group = counts.groupBy(*GROUP).agg(
        F.count_if(is_n).alias("totals"),
        F.max(F.when(is_n, F.col("cnt"))).alias("n"),
        F.count_if(F.col("tag") == "C12").alias("pairs"),
    )
    usable = F.coalesce(F.col("n") > 0, F.lit(False))
    with_total = F.when(usable, F.col("pairs")).otherwise(F.lit(0).cast("bigint"))
    return per_group.select(
        *GROUP,
        "totals",
        "n",
        usable.alias("usable"),
        "pairs",
        with_total.alias("pairs_with_total"),
        (F.col("pairs") - with_total).alias("pairs_without_total"),
    )


def audit_saved_counts(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Saved counts that are missing, repeated or at odds with the pair counts, to
    be looked at before a restart from them."""
    return A.faulty_counts(read_tagged_counts(spark, data_dir, lines))


# What the saved-stage readers and jobs return, stated as DuckDB SQL over the
# view stage_lines(path, line).

_FIELDS = "string_split(regexp_replace(line, '\\t+$', ''), chr(9))"
_INT = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS {1}) END"
_FLOAT = (
    "CASE WHEN regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity') "
    "THEN TRY_CAST({0} AS DOUBLE) END"
)


def _stage_fields_sql(stage: str) -> str:
    return f"SELECT {_FIELDS} AS f FROM stage_lines WHERE split_part(path, '/', 3) = '{stage}'"


READ_TAGGED_COUNTS_SQL = f"""
WITH parts AS ({_stage_fields_sql('counts')}),
typed AS (
    SELECT f[1] AS lang, {_INT.format('f[2]', 'INTEGER')} AS decade, f[3] AS tag,
           CASE WHEN f[3] IN ('C12', 'C1') THEN f[4] END AS w1,
           CASE WHEN f[3] = 'C12' THEN f[5] WHEN f[3] = 'C2' THEN f[4] END AS w2,
           {_INT.format('f[len(f)]', 'BIGINT')} AS cnt
    FROM parts
    WHERE (f[3] = 'C12' AND len(f) >= 6) OR (f[3] = 'C1' AND len(f) >= 5)
       OR (f[3] = 'C2' AND len(f) >= 4) OR (f[3] = 'N' AND len(f) >= 4)
)
SELECT * FROM typed WHERE decade IS NOT NULL AND cnt IS NOT NULL
"""


def _pair_lines_sql(stage: str, numbers: list[str], number_sql: str = _INT) -> str:
    cols = ", ".join(
        (number_sql.format(f"f[{5 + i}]", "BIGINT") if number_sql is _INT else number_sql.format(f"f[{5 + i}]")) + f" AS {name}"
        for i, name in enumerate(numbers)
    )
    ok = " AND ".join(f"{name} IS NOT NULL" for name in numbers)
    return f"""
WITH parts AS ({_stage_fields_sql(stage)}),
typed AS (
    SELECT f[1] AS lang, {_INT.format('f[2]', 'INTEGER')} AS decade, f[3] AS w1, f[4] AS w2, {cols}
    FROM parts WHERE len(f) >= {4 + len(numbers)}
)
SELECT * FROM typed WHERE decade IS NOT NULL AND {ok}
"""


READ_WITH_C1_LINES_SQL = _pair_lines_sql("with-c1", ["c12", "c1"])

READ_WITH_C2_LINES_SQL = _pair_lines_sql("with-c2", ["c12", "c1", "c2"])

READ_SCORED_LINES_SQL = f"""
SELECT lang, decade, w1, w2, CASE WHEN llr = 0 THEN 0.0 ELSE llr END AS llr
FROM ({_pair_lines_sql("scored", ["llr"], _FLOAT)}) WHERE NOT isnan(llr)
"""

JOIN_FIRST_WORD_JOB_SQL = f"""
WITH c AS ({READ_TAGGED_COUNTS_SQL})
SELECT p.lang, p.decade, p.w1, p.w2, p.cnt AS c12, f.cnt AS c1
FROM c p JOIN c f ON p.lang = f.lang AND p.decade = f.decade AND p.w1 = f.w1
WHERE p.tag = 'C12' AND f.tag = 'C1'
"""

JOIN_SECOND_WORD_JOB_SQL = f"""
WITH c AS ({READ_TAGGED_COUNTS_SQL}), p AS ({READ_WITH_C1_LINES_SQL})
SELECT p.lang, p.decade, p.w1, p.w2, p.c12, p.c1, s.cnt AS c2
FROM p JOIN c s ON p.lang = s.lang AND p.decade = s.decade AND p.w2 = s.w2
WHERE s.tag = 'C2'
"""

SCORE_JOB_SQL = f"""
WITH c AS ({READ_TAGGED_COUNTS_SQL}), p AS ({READ_WITH_C2_LINES_SQL}),
counted AS (
    SELECT p.*, t.cnt AS n FROM p JOIN c t ON p.lang = t.lang AND p.decade = t.decade
    WHERE t.tag = 'N' AND t.cnt > 0
)
SELECT lang, decade, w1, w2, {LLR_SQL_EXPR} AS llr FROM counted
"""

TOP_K_JOB_SQL = f"""
SELECT lang, decade, CAST(rank AS INTEGER) AS rank, w1, w2, llr FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2) AS rank
    FROM ({READ_SCORED_LINES_SQL})
) WHERE rank <= 100
"""

TOP_PAIRS_FROM_COUNTS_SQL = f"""
WITH c AS ({READ_TAGGED_COUNTS_SQL}),
counted AS (
    SELECT p.lang, p.decade, p.w1, p.w2, p.cnt AS c12, f.cnt AS c1, s.cnt AS c2, t.cnt AS n
    FROM c p
    JOIN c f ON f.tag = 'C1' AND p.lang = f.lang AND p.decade = f.decade AND p.w1 = f.w1
    JOIN c s ON s.tag = 'C2' AND p.lang = s.lang AND p.decade = s.decade AND p.w2 = s.w2
    JOIN c t ON t.tag = 'N' AND p.lang = t.lang AND p.decade = t.decade
    WHERE p.tag = 'C12' AND t.cnt > 0
), scored AS (SELECT *, {LLR_SQL_EXPR} AS llr FROM counted)
SELECT lang, decade, CAST(rank AS INTEGER) AS rank, w1, w2, c12, c1, c2, n, llr FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, decade ORDER BY round(llr, 6) DESC, w1, w2) AS rank
    FROM scored
) WHERE rank <= 100
"""

TOTAL_COVERAGE_REPORT_SQL = f"""
WITH c AS ({READ_TAGGED_COUNTS_SQL}),
g AS (
    SELECT lang, decade, count(*) FILTER (WHERE tag = 'N') AS totals,
           max(cnt) FILTER (WHERE tag = 'N') AS n,
           count(*) FILTER (WHERE tag = 'C12') AS pairs
    FROM c WHERE tag IN ('C12', 'N') GROUP BY lang, decade
)
SELECT lang, decade, totals, n, coalesce(n > 0, false) AS usable, pairs,
       CASE WHEN coalesce(n > 0, false) THEN pairs ELSE 0 END AS pairs_with_total,
       pairs - CASE WHEN coalesce(n > 0, false) THEN pairs ELSE 0 END AS pairs_without_total
FROM g
"""

AUDIT_SAVED_COUNTS_SQL = f"""
WITH c AS ({READ_TAGGED_COUNTS_SQL}),
saved AS (SELECT lang, decade, tag, w1, w2, count(*) AS lines, CAST(sum(cnt) AS BIGINT) AS saved FROM c GROUP BY ALL),
expected AS (
    SELECT lang, decade, 'C1' AS tag, w1, NULL AS w2, CAST(sum(cnt) AS BIGINT) AS expected FROM c WHERE tag = 'C12' GROUP BY lang, decade, w1
    UNION ALL SELECT lang, decade, 'C2', NULL, w2, CAST(sum(cnt) AS BIGINT) FROM c WHERE tag = 'C12' GROUP BY lang, decade, w2
    UNION ALL SELECT lang, decade, 'N', NULL, NULL, CAST(sum(cnt) AS BIGINT) FROM c WHERE tag = 'C12' GROUP BY lang, decade
), pairs AS (SELECT *, NULL AS expected FROM saved WHERE tag = 'C12' AND lines > 1),
marginals AS (
    SELECT coalesce(s.lang, e.lang) AS lang, coalesce(s.decade, e.decade) AS decade, coalesce(s.tag, e.tag) AS tag,
           coalesce(s.w1, e.w1) AS w1, coalesce(s.w2, e.w2) AS w2, coalesce(lines, 0) AS lines, saved, coalesce(expected, 0) AS expected
    FROM (SELECT * FROM saved WHERE tag <> 'C12') s FULL JOIN expected e
      ON s.lang = e.lang AND s.decade = e.decade AND s.tag = e.tag AND coalesce(s.w1, s.w2, '') = coalesce(e.w1, e.w2, '')
)
SELECT * FROM pairs UNION ALL SELECT * FROM marginals WHERE lines <> 1 OR saved <> expected
"""
