"""Tables of a data folder that the corpus operators read, with their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"
BENCHMARK = "item_id long, text string"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text documents; ``doc_id`` is unique."""
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages; ``page_id`` is unique."""
    return spark.read.schema(PAGES).parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test questions that must not occur in training text."""
    return spark.read.schema(BENCHMARK).parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
