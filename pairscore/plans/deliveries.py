"""A corpus table that grows by deliveries.

The table is a folder with one sub-folder per delivery: the corpus as first
ingested (see :func:`pairscore.plans.outputs.ingest_corpus`) and every later
delivery of yearly counts. A delivery is written in one go, its usable rows to
``kind=typed`` and all others, unchanged, to ``kind=rejected``. It belongs to the
table once Spark has committed it. So a stopped run adds nothing, and a delivery
that is already there is not added again, even if two runs wrote it at a time:
readers take its first committed copy only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import counts as C
from pairscore.operators import ranking as R
from pairscore.operators import records as P
from pairscore.operators import scoring as S
from pairscore.plans import flow, inputs, outputs
from pairscore.plans.corpus import DECADE_BUCKET_SQL
from pairscore.plans.ranking import TOP_PAIRS_SQL, TYPED_KEPT_SQL, scored_pairs_sql, top_rows_sql
from pairscore.sources import storage
from pairscore.sources.stopwords import stopword_table
from pairscore.sources.tables import table_path

GROUP = flow.GROUP
DELIVERED_SCHEMA = f"{outputs.INGESTED_SCHEMA}, volume_count long"


def deliveries(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder of every delivery of the table, in the order of their commits."""
    first = []
    for name in storage.list_dirs(spark, table_dir):
        copies = storage.complete_attempts(spark, f"{table_dir}/{name}")
        if copies:
            first.append((copies[0], name))
    return {name: f"{table_dir}/{name}/{copy}" for copy, name in sorted(first)}


def add_delivery(spark: SparkSession, table_dir: str, name: str, bigrams: DataFrame) -> bool:
    """Add yearly pair counts to the table as delivery ``name``; False if it is there already."""
    if name in deliveries(spark, table_dir):
        return False
    typed = F.coalesce(P.is_valid(), F.lit(False))
    rows = bigrams.select(F.when(typed, "typed").otherwise("rejected").alias("kind"), *bigrams.columns)
    rows.write.partitionBy("kind", "lang").parquet(storage.new_attempt(f"{table_dir}/{name}"))
    return True


def read_deliveries(spark: SparkSession, folders: list[str], kind: str = "typed") -> DataFrame:
    """The ``typed`` or ``rejected`` rows of some deliveries."""
    read = spark.read.schema(DELIVERED_SCHEMA)
    empty = spark.createDataFrame([], DELIVERED_SCHEMA)
    rows = reduce(DataFrame.unionByName, [read.parquet(folder) for folder in folders], empty)
    return rows.filter(F.col("kind") == kind).drop("kind")


def ranking_after(spark: SparkSession, table_dir: str, name: str, stop_lines: DataFrame, k: int = R.TOP_K) -> DataFrame:
    """The top pairs of the table up to delivery ``name``, each with its
    ``previous_rank``: the one it had before that delivery, if any.

    The rows before the delivery are counted once. Its own counts are added to
    them, so both rankings come from one reading of the table.
    """
    folders = deliveries(spark, table_dir)
    names = list(folders)
    stop = stopword_table(stop_lines)

    def counted(part: list[str]) -> DataFrame:
        rows = read_deliveries(spark, [folders[n] for n in part]).select(*P.PARSED_COLUMNS)
        return C.pair_counts(P.decade_bucket(P.stopword_filter(rows, stop)))

    before = storage.save_table(counted(names[: names.index(name)]), "pair_counts")
    both = before.unionByName(counted([name]))
    after = storage.save_table(C.pair_counts(both, count="c12"), "pair_counts")
    old, new = (flow.ranked(S.with_llr(flow.with_marginals(pairs)), k=k) for pairs in (before, after))
    old = storage.save_table(old.select(*GROUP, "w1", "w2", F.col("rank").alias("previous_rank")), "previous_ranks")
    return new.join(old, [*GROUP, "w1", "w2"], "left").select(*new.columns, "previous_rank")


def add_corpus_delivery(spark: SparkSession, data_dir: str, table_dir: str | None = None, k: int = R.TOP_K) -> DataFrame:
    """Add the folder's ``yearly_bigrams`` to the ingested corpus, and rank again.

    Deliveries are known by a digest of their files, so a rerun finds them in the
    table and returns the same rows.
    """
    corpus = storage.input_fingerprint(spark, [table_path(data_dir, "ngram_records")])
    delivery = storage.input_fingerprint(spark, [table_path(data_dir, "yearly_bigrams")])
    table = table_dir or f"{storage.shared_root(spark)}/pairscore/corpus_table/{corpus}"
    if corpus not in deliveries(spark, table):
        outputs.ingest_corpus(spark, data_dir, out_dir=f"{table}/{corpus}")
    add_delivery(spark, table, delivery, inputs.yearly_bigrams(spark, data_dir))
    return ranking_after(spark, table, delivery, inputs.stop_lines(spark, data_dir), k)


# What the job returns, stated as DuckDB SQL.

_KEPT = "SELECT lang, decade, w1, w2, match_count FROM ({0})"

ADD_CORPUS_DELIVERY_SQL = f"""
WITH old AS ({TOP_PAIRS_SQL}),
new AS ({top_rows_sql(scored_pairs_sql(f"{_KEPT.format(DECADE_BUCKET_SQL)} UNION ALL {_KEPT.format(TYPED_KEPT_SQL)}"))})
SELECT new.*, old.rank AS previous_rank FROM new
LEFT JOIN old ON old.lang = new.lang AND old.decade = new.decade AND old.w1 = new.w1 AND old.w2 = new.w2
"""
