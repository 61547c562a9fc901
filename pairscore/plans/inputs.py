"""Inputs of the data-folder jobs.

A data folder holds the job's tables as Parquet (``ngram_records``,
``stopword_lines``, ``yearly_bigrams``, ``stage_lines``, ``documents``); see
:mod:`pairscore.sources.tables` for their schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.plans import flow
from pairscore.sources.tables import read_table


def corpus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus records, read as the files are split."""
    return read_table(spark, data_dir, "ngram_records")


def stop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stopword_lines")


def yearly_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yearly_bigrams")


def stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_lines")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def kept_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed corpus rows without stop-word pairs, with their decade."""
    return flow.kept_rows(corpus_records(spark, data_dir), stop_lines(spark, data_dir))
