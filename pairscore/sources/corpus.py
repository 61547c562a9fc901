"""Corpus record sources.

A corpus is a set of records of an integer key and a text value, one set of
files per language. Records are kept exactly as stored: empty values, tabs,
odd white space and very long tokens all pass through unchanged, because
deciding what a record means is the parser's job, not the reader's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pairscore.sources import storage
from pairscore.sources.tables import NGRAM_RECORDS, read_table

INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
TEXT = "org.apache.hadoop.io.Text"
SEQUENCE_FILES = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
ANY_DEPTH = "mapreduce.input.fileinputformat.input.dir.recursive"


def read_corpus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus records ``(lang, key, value)`` from a folder of Parquet tables."""
    return read_table(spark, data_dir, "ngram_records")


def read_sequence_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Read SequenceFile corpora (integer key, Text value), one path per language:
    a file, or a folder with files at any depth.

    The key class is taken from each file's header, so LongWritable and
    IntWritable keys both read as 64-bit integers, also side by side.

    Spark SQL has no SequenceFile data source, so records come in through the
    Hadoop input format and are given the fixed schema ``(lang, key, value)``
    at once. Decoding passes rows through Python, so this is an ingest step:
    convert a corpus once to a Parquet table (see ``ingest_corpus``) and let
    every later job read the columnar copy.

    A language whose path does not exist raises before any job starts.
    """
    if not files:
        raise ValueError("no corpus files given")
    missing = [f"{lang}: {path}" for lang, path in files.items() if not storage.exists(spark, path)]
    if missing:
        raise FileNotFoundError("corpus missing for " + ", ".join(missing))
    sc = spark.sparkContext
    parts = []
    for lang, path in files.items():
        rdd = sc.newAPIHadoopFile(path, SEQUENCE_FILES, LONG_WRITABLE, TEXT, conf={ANY_DEPTH: "true"})
        rows = rdd.map(lambda kv, lang=lang: (lang, int(kv[0]), kv[1]))
        parts.append(spark.createDataFrame(rows, NGRAM_RECORDS))
    return reduce(DataFrame.unionByName, parts)
