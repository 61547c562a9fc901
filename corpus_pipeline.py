"""From raw documents to a training mix, in five saved stages.

Quality rules drop bad documents, one of each group of near duplicates stays,
passages that repeat across documents are cut, documents that hold benchmark
questions go, and the rest is mixed to the sources' target weights. Each stage
takes and returns documents; the last returns the mix: output shards with the
pieces of documents they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.llm import decontamination, inputs, mixing, near_duplicates, passages, quality
from pairscore.sources.storage import save_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.first_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return passages.without_repeated_passages(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, inputs.benchmark(spark, data_dir))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark leaks", no_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each is saved before the next."""
    docs = inputs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
