"""Explicit schemas of the input tables and a reader for a folder of Parquet tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Tables are always read with their declared schema, never inferred, so a
changed or damaged file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Raw corpus records: one record per n-gram and year, key and value untyped.
NGRAM_RECORDS = StructType(
    [
        StructField("lang", StringType()),
        StructField("key", LongType()),
        StructField("value", StringType()),
    ]
)

# Yearly pair counts exported with a schema.
YEARLY_BIGRAMS = StructType(
    [
        StructField("lang", StringType()),
        StructField("w1", StringType()),
        StructField("w2", StringType()),
        StructField("year", IntegerType()),
        StructField("match_count", LongType()),
        StructField("volume_count", LongType()),
    ]
)

# Stop-list files, one row per line.
STOPWORD_LINES = StructType(
    [
        StructField("lang", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# Saved text output of earlier runs: path LANG/RUN/STAGE/FILE and one line.
STAGE_LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("line", StringType()),
    ]
)

# Plain-text documents.
DOCUMENTS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)

SCHEMAS = {
    "ngram_records": NGRAM_RECORDS,
    "yearly_bigrams": YEARLY_BIGRAMS,
    "stopword_lines": STOPWORD_LINES,
    "stage_lines": STAGE_LINES,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
