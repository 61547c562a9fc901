"""Jobs that save their output: stage-one counts, text exports, the ranked
report, the per-run layout, the restartable job and corpus ingest.

Every job takes an output folder; by default it gets a new folder under the
shared root (:func:`pairscore.sources.storage.job_dir`). Jobs never delete
anything: a rerun writes new folders, and readers pick the newest complete
one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore import __version__
from pairscore.operators import counts as C
from pairscore.operators import joins as J
from pairscore.operators import ranking as R
from pairscore.operators import records as P
from pairscore.operators import scoring as S
from pairscore.plans import flow, inputs, results
from pairscore.plans.corpus import DECADE_BUCKET_SQL, PARSED_RECORDS_SQL
from pairscore.plans.counting import PAIR_COUNTS_SQL, TAGGED_COUNTS_SQL
from pairscore.plans.ranking import TOP_PAIRS_SQL
from pairscore.sources import stages, storage
from pairscore.sources.tables import table_path

GROUP = flow.GROUP
COUNT_COLUMNS = ["lang", "decade", "tag", "w1", "w2", "cnt"]


def tagged_counts_with_records(rows: DataFrame) -> DataFrame:
    """Tagged counts plus ``records``, the number of input rows behind each count.

    On the group-total rows (tag ``N``) ``records`` is the number of kept
    records of the group, so the volume report needs no second pass.
    """
    g = [F.col(c) for c in GROUP]
    sets = [[*g, F.col("w1"), F.col("w2")], [*g, F.col("w1")], [*g, F.col("w2")], g]
    agg = rows.groupingSets(sets, *g, F.col("w1"), F.col("w2")).agg(
        F.sum("match_count").alias("cnt"), F.count(F.lit(1)).alias("records"), F.grouping_id().alias("_level")
    )
    tag = F.when(F.col("_level") == 0, "C12").when(F.col("_level") == 1, "C1").when(F.col("_level") == 2, "C2").otherwise("N")
    return agg.select(*GROUP, tag.alias("tag"), "w1", "w2", "cnt", "records")


def tagged_from_pairs(pairs: DataFrame, first: DataFrame, second: DataFrame, totals: DataFrame) -> DataFrame:
    """The tagged count table assembled from pair counts and their marginals."""
    none = F.lit(None).cast("string")
    return reduce(
        DataFrame.unionByName,
        [
            pairs.select(*GROUP, F.lit("C12").alias("tag"), "w1", "w2", F.col("c12").alias("cnt")),
            first.select(*GROUP, F.lit("C1").alias("tag"), "w1", none.alias("w2"), F.col("c1").alias("cnt")),
            second.select(*GROUP, F.lit("C2").alias("tag"), none.alias("w1"), "w2", F.col("c2").alias("cnt")),
            totals.select(*GROUP, F.lit("N").alias("tag"), none.alias("w1"), none.alias("w2"), F.col("n").alias("cnt")),
        ],
    )


def volume_report(counts_with_records: DataFrame) -> DataFrame:
    """Per language: kept records, the four count rows each emits, the rows left
    after summing, and their ratio."""
    per_lang = counts_with_records.groupBy("lang").agg(
        F.sum(F.when(F.col("tag") == "N", F.col("records"))).alias("kept_records"),
        F.count(F.lit(1)).alias("aggregated_rows"),
    )
    emitted = F.col("kept_records") * 4
    return per_lang.select(
        "lang",
        "kept_records",
        emitted.alias("emitted_rows"),
        "aggregated_rows",
        (F.col("aggregated_rows") / emitted).alias("ratio"),
    )


def count_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far counting shrinks the data, per language."""
    return volume_report(tagged_counts_with_records(inputs.kept_corpus(spark, data_dir)))


def counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage one: count pairs, first words, second words and group totals, save
    them as tagged text lines in a folder per language, and save the volume
    report in its own folder, never among the counts lines.

    The aggregation runs once into a Parquet table; the text lines, the report
    and the returned rows are all read from it.
    """
    out = out_dir or storage.job_dir(spark, "counts_job")
    counted = results.save(tagged_counts_with_records(inputs.kept_corpus(spark, data_dir)), f"{out}/_counted")
    stages.write_lines_by_lang(counted, stages.tagged_counts_line(), f"{out}/counts")
    volume_report(counted).write.parquet(f"{out}/reports/count_volume")
    return counted.select(*COUNT_COLUMNS)


def write_stage_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the tagged counts as headerless tab-separated lines, one folder per
    language, and return the lines as written."""
    out = out_dir or storage.job_dir(spark, "write_stage_tsv")
    counts = C.tagged_counts(inputs.kept_corpus(spark, data_dir))
    stages.write_lines_by_lang(counts, stages.tagged_counts_line(), f"{out}/counts")
    return stages.read_lines_by_lang(spark, f"{out}/counts").select("line")


def ranked_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = R.TOP_K) -> DataFrame:
    """Write the top pairs as one ordered text file per language and return the
    lines read back with their position in the file."""
    out = out_dir or storage.job_dir(spark, "ranked_report")
    saved = results.save(flow.top_pairs(inputs.kept_corpus(spark, data_dir), k=k), f"{out}/top")
    results.write_ranked_report(saved, f"{out}/report")
    return results.read_ranked_report(f"{out}/report", spark)


_PAIR = "lang string, decade int, w1 string, w2 string, c12 long, c1 long"

# The saved stages in order. A stage without rows has no files to take a schema from.
STAGE_SCHEMAS = {
    "counts": "lang string, decade int, tag string, w1 string, w2 string, cnt long",
    "with_c1": _PAIR,
    "with_c2": f"{_PAIR}, c2 long",
    "scored": f"{_PAIR}, c2 long, n long, llr double",
    "top": "lang string, decade int, rank int, w1 string, w2 string, c12 long, c1 long, c2 long, n long, llr double",
}
STAGE_NAMES = list(STAGE_SCHEMAS)

INGESTED_SCHEMA = "kind string, lang string, key long, value string, w1 string, w2 string, year int, match_count long"


def run_output_layout(
    spark: SparkSession, data_dir: str, base_dir: str | None = None, run_id: str | None = None, k: int = R.TOP_K
) -> DataFrame:
    """Run the flagship job and save all five stages as text lines under
    ``base/LANG/RUN/STAGE``.

    Each stage is saved once and the next one is built from it. Every
    language's stage is a write into its own new folder, so runs may overlap
    and earlier runs stay as they are. Returns the number of rows written per
    language and stage, counted from the written folders of this run.
    """
    base = (base_dir or f"{storage.shared_root(spark)}/pairscore/run_output_layout").rstrip("/")
    run = run_id or storage.new_run_id()

    def saved(df: DataFrame, name: str) -> DataFrame:
        return storage.save_table(df, f"run_{name}", partition_by=["lang"])

    pairs = flow.saved_pair_counts(inputs.kept_corpus(spark, data_dir))
    first, second, totals = flow.marginals(pairs)
    with_c1 = saved(J.join_first_word(pairs, first, GROUP), "with_c1")
    with_c2 = saved(J.join_second_word(with_c1, second, GROUP), "with_c2")
    scored = saved(S.with_llr(J.join_decade_total(with_c2, totals, GROUP)), "scored")
    stage_lines = [
        ("counts", saved(tagged_from_pairs(pairs, first, second, totals), "counts"), stages.tagged_counts_line()),
        ("with_c1", with_c1, stages.with_c1_line()),
        ("with_c2", with_c2, stages.with_c2_line()),
        ("scored", scored, stages.scored_line()),
        ("top", saved(flow.ranked(scored, GROUP, k), "top"), stages.scored_line()),
    ]
    written = spark.createDataFrame([], "lang string, stage string")
    for lang in sorted(row["lang"] for row in totals.select("lang").distinct().collect()):
        for name, df, line in stage_lines:
            folder = f"{base}/{lang}/{run}/{name}"
            df.filter(F.col("lang") == lang).select(line.alias("value")).write.text(folder)
            written = written.unionByName(spark.read.text(folder).select(F.lit(lang).alias("lang"), F.lit(name).alias("stage")))
    return written.groupBy("lang", "stage").agg(F.count(F.lit(1)).alias("rows"))


def restartable_top_pairs(spark: SparkSession, data_dir: str, state_dir: str | None = None, k: int = R.TOP_K) -> DataFrame:
    """The flagship job as five saved stages that resume after a stop.

    Stages: tagged counts (partitioned by tag, so each later stage reads only
    the counts it needs), pairs with ``c1``, with ``c2``, scored pairs and the
    top pairs. A stage counts as done only when Spark committed it; a run
    resumes at the first stage without a committed attempt, rebuilds it and
    every later stage, and never reads a partial attempt. Stages lie in a folder
    below ``state_dir`` that is keyed by the input files, ``k`` and the library
    version, so rerunning over unchanged inputs resumes, and changed inputs start
    afresh.
    """
    sources = [table_path(data_dir, "ngram_records"), table_path(data_dir, "stopword_lines")]
    fingerprint = storage.input_fingerprint(spark, sources, k, __version__)
    state = f"{(state_dir or storage.shared_root(spark) + '/pairscore/restartable_top_pairs').rstrip('/')}/{fingerprint}"
    done = [storage.latest_complete(spark, f"{state}/{name}") is not None for name in STAGE_NAMES]
    first_missing = done.index(False) if False in done else len(STAGE_NAMES)
    fresh = set(STAGE_NAMES[first_missing:])

    def stage(name, build, partition_by=None):
        if name in fresh:
            stage_dir = f"{state}/{name}"
            attempt = storage.new_attempt(stage_dir)
            writer = build().write
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(attempt)
        else:
            attempt = storage.latest_complete(spark, f"{state}/{name}")
        return spark.read.schema(STAGE_SCHEMAS[name]).parquet(attempt)

    counts = stage("counts", lambda: C.tagged_counts(inputs.kept_corpus(spark, data_dir)), ["tag"])

    def pairs_of(df: DataFrame) -> DataFrame:
        return df.filter(F.col("tag") == "C12").select(*GROUP, "w1", "w2", F.col("cnt").alias("c12"))

    def with_c1() -> DataFrame:
        pairs = pairs_of(counts)
        firsts = storage.save_table(C.first_word_counts(pairs, GROUP, count="c12"), "first_word_counts")
        return J.join_first_word(pairs, firsts, GROUP)

    c1 = stage("with_c1", with_c1)

    def with_c2() -> DataFrame:
        pairs = pairs_of(counts)
        seconds = storage.save_table(C.second_word_counts(pairs, GROUP, count="c12"), "second_word_counts")
        return J.join_second_word(c1, seconds, GROUP)

    c2 = stage("with_c2", with_c2)

    def scored() -> DataFrame:
        totals = counts.filter(F.col("tag") == "N").select(*GROUP, F.col("cnt").alias("n"))
        return S.with_llr(J.join_decade_total(c2, totals, GROUP))

    sc = stage("scored", scored)
    return stage("top", lambda: flow.ranked(sc, GROUP, k))


def ingest_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert raw corpus records once into a typed table partitioned by language,
    with the records that cannot be parsed saved unchanged in a rejected table.

    One pass parses every record and one write saves both tables, as the
    folders ``kind=typed/lang=…`` and ``kind=rejected/lang=…`` of an attempt
    folder (columns a kind does not use are null there and cost next to
    nothing in Parquet). Every input record lands in exactly one of the two.
    Each run writes a new committed attempt, so a rerun replaces the content
    instead of appending to it; :func:`read_ingested` reads the newest one.
    """
    records = inputs.corpus_records(spark, data_dir)
    sources = [table_path(data_dir, "ngram_records")]
    out = out_dir or f"{storage.shared_root(spark)}/pairscore/ingest_corpus/{storage.input_fingerprint(spark, sources)}"
    parsed = P.with_parsed(records)
    typed = F.col("parsed").isNotNull()
    both = parsed.select(
        F.when(typed, F.lit("typed")).otherwise(F.lit("rejected")).alias("kind"),
        "lang",
        "key",
        F.when(~typed, F.col("value")).alias("value"),
        F.col("parsed.w1").alias("w1"),
        F.col("parsed.w2").alias("w2"),
        F.col("parsed.year").alias("year"),
        F.col("parsed.match_count").alias("match_count"),
    )
    both.write.partitionBy("kind", "lang").parquet(storage.new_attempt(out))
    return read_ingested(spark, out, "typed")


def read_ingested(spark: SparkSession, out_dir: str, table: str = "typed") -> DataFrame:
    """The newest complete ``typed`` or ``rejected`` table of an ingest folder."""
    done = storage.latest_complete(spark, out_dir)
    if done is None:
        raise FileNotFoundError(f"no complete ingest under {out_dir}")
    df = spark.read.schema(INGESTED_SCHEMA).parquet(done).filter(F.col("kind") == table)
    if table == "typed":
        return df.select(*P.PARSED_COLUMNS)
    return df.select("lang", "key", "value")


# What the saving jobs return, stated as DuckDB SQL.

COUNTS_JOB_SQL = TAGGED_COUNTS_SQL

COUNT_VOLUME_REPORT_SQL = f"""
WITH kept AS (SELECT lang, count(*) AS kept_records FROM ({DECADE_BUCKET_SQL}) GROUP BY lang),
agg AS (SELECT lang, count(*) AS aggregated_rows FROM ({TAGGED_COUNTS_SQL}) GROUP BY lang)
SELECT lang, kept_records, 4 * kept_records AS emitted_rows, aggregated_rows,
       aggregated_rows / (4 * kept_records) AS ratio
FROM kept JOIN agg USING (lang)
"""

WRITE_STAGE_TSV_SQL = f"""
SELECT concat_ws(chr(9), lang, CAST(decade AS VARCHAR), tag, w1, w2, CAST(cnt AS VARCHAR)) AS line
FROM ({TAGGED_COUNTS_SQL})
"""

RANKED_REPORT_SQL = f"""
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY decade, rank) AS INTEGER) AS line_no,
       decade, rank, w1, w2, llr
FROM ({TOP_PAIRS_SQL})
"""

RUN_OUTPUT_LAYOUT_SQL = f"""
SELECT lang, 'counts' AS stage, count(*) AS rows FROM ({TAGGED_COUNTS_SQL}) GROUP BY lang
UNION ALL SELECT lang, 'with_c1', count(*) FROM ({PAIR_COUNTS_SQL}) GROUP BY lang
UNION ALL SELECT lang, 'with_c2', count(*) FROM ({PAIR_COUNTS_SQL}) GROUP BY lang
UNION ALL SELECT lang, 'scored', count(*) FROM ({PAIR_COUNTS_SQL}) GROUP BY lang
UNION ALL SELECT lang, 'top', count(*) FROM ({TOP_PAIRS_SQL}) GROUP BY lang
"""

RESTARTABLE_TOP_PAIRS_SQL = TOP_PAIRS_SQL

INGEST_CORPUS_SQL = PARSED_RECORDS_SQL
