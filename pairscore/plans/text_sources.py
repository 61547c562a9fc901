"""Jobs that compare word pairs across the sources of plain-text documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import concordance
from pairscore.operators import ranking as R
from pairscore.operators import records as P
from pairscore.plans import flow, inputs
from pairscore.plans.corpus import TEXT_TO_BIGRAMS_SQL
from pairscore.plans.ranking import DOCUMENT_STOPWORDS, scored_pairs_sql, top_rows_sql, without_document_stopwords
from pairscore.sources import storage

GROUP = ["lang", "source"]


def _sourced(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.documents(spark, data_dir).filter(F.col("source").isNotNull())


def top_pairs_by_source(spark: SparkSession, data_dir: str, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` most strongly associated pairs of the documents of each language and source."""
    pairs = P.text_to_bigrams(_sourced(spark, data_dir), keep=("source",))
    return flow.top_text_pairs(without_document_stopwords(pairs), group=GROUP, k=k)


def pair_concordance(spark: SparkSession, data_dir: str, width: int = 5, k: int = R.TOP_K) -> DataFrame:
    """Every place where a top pair of a document's source occurs in it, with up
    to ``width`` words on both sides."""
    top = storage.save_table(top_pairs_by_source(spark, data_dir, k).select(*GROUP, "w1", "w2", "rank"), "top_pairs_by_source")
    return concordance.occurrences(_sourced(spark, data_dir), top, GROUP, width)


# What the jobs return, stated as DuckDB SQL.

_WORDS = ", ".join(f"'{word}'" for word in DOCUMENT_STOPWORDS)

TOP_PAIRS_BY_SOURCE_SQL = top_rows_sql(
    scored_pairs_sql(
        f"SELECT lang, source, w1, w2, match_count FROM ({TEXT_TO_BIGRAMS_SQL}) JOIN (SELECT doc_id, source FROM documents) USING (doc_id) "
        f"WHERE source IS NOT NULL AND w1 NOT IN ({_WORDS}) AND w2 NOT IN ({_WORDS})",
        group="lang, source",
    ),
    group="lang, source",
)

PAIR_CONCORDANCE_SQL = rf"""
WITH top AS ({TOP_PAIRS_BY_SOURCE_SQL}),
tok AS (SELECT doc_id, source, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS t FROM documents)
SELECT b.doc_id, b.position, b.lang, source, rank, array_to_string(t[greatest(b.position - 5, 1):b.position - 1], ' ') AS before,
       b.w1, b.w2, array_to_string(t[b.position + 2:b.position + 6], ' ') AS after
FROM ({TEXT_TO_BIGRAMS_SQL}) b JOIN tok USING (doc_id) JOIN top USING (lang, source, w1, w2)
"""
