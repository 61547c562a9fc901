"""Approximate jobs over a data folder, for vocabularies too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.operators import sketches as SK
from pairscore.plans import flow, inputs


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct first words, second words and pairs per language and decade."""
    return SK.approx_vocabulary(inputs.kept_corpus(spark, data_dir))


def approx_llr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pair scores per language and decade."""
    return SK.approx_score_quantiles(flow.scored_pairs(inputs.kept_corpus(spark, data_dir)))


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 pairs per language and decade from sketched pair counts."""
    return SK.approx_top_pairs(inputs.kept_corpus(spark, data_dir))
