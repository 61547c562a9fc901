"""Saving results and the ranked text report.

A job that must both write its result and hand it back saves it once as
Parquet and returns the saved table, so the result is computed once and the
caller reads the small saved copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairscore.functions.text import field, tab_fields, to_double, to_int
from pairscore.sources.stages import scored_line


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the saved table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_ranked_report(top: DataFrame, path: str) -> None:
    """Write the ranked pairs as one ordered text file per language.

    Lines are ``lang⇥decade⇥w1⇥w2⇥llr``, decades ascending and each decade
    best first. The input is a top-k result (at most k rows per group), so one
    task per language is bounded by k times the number of decades.
    """
    lines = top.select("lang", "decade", "rank", scored_line().alias("value"))
    ordered = lines.repartition("lang").sortWithinPartitions("lang", "decade", "rank")
    ordered.select("value", "lang").write.partitionBy("lang").text(path)


def read_ranked_report(top_path: str, spark) -> DataFrame:
    """Read a ranked report back as ``(lang, line_no, decade, rank, w1, w2, llr)``.

    ``line_no`` is the 1-based position of the line in its language's file and
    ``rank`` the position within its decade, both taken from the file order.
    """
    raw = spark.read.schema("value string, lang string").text(top_path)
    raw = raw.withColumn("_order", F.monotonically_increasing_id())
    f = tab_fields(F.col("value"))
    typed = raw.select(
        "lang",
        "_order",
        to_int(field(f, 2)).alias("decade"),
        field(f, 3).alias("w1"),
        field(f, 4).alias("w2"),
        to_double(field(f, 5)).alias("llr"),
    )
    by_file = Window.partitionBy("lang").orderBy("_order")
    by_decade = Window.partitionBy("lang", "decade").orderBy("_order")
    return typed.select(
        "lang",
        F.row_number().over(by_file).cast("int").alias("line_no"),
        "decade",
        F.row_number().over(by_decade).cast("int").alias("rank"),
        "w1",
        "w2",
        "llr",
    )
