"""Stop lists: one word per line, one list per language.

A list file may hold comment lines starting with ``#`` (also after leading
blanks), empty lines, repeated words and words padded with blanks or tabs.
Cleaning keeps each word exactly as written otherwise: case, quotes,
punctuation and digits are ordinary entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.text import strip_control


def stopword_table(lines: DataFrame) -> DataFrame:
    """Clean stop-list lines ``(lang, line)`` into distinct ``(lang, word)`` rows."""
    words = lines.select("lang", strip_control(F.col("line")).alias("word"))
    return words.filter((F.col("word") != "") & ~F.col("word").startswith("#")).distinct()


def read_stopword_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Read one stop-list text file per language into ``(lang, line)`` rows.

    A missing file raises when the read is declared, before any job runs.
    """
    if not files:
        raise ValueError("no stop-list files given")
    parts = [
        spark.read.text(path).select(F.lit(lang).alias("lang"), F.col("value").alias("line"))
        for lang, path in files.items()
    ]
    return reduce(DataFrame.unionByName, parts)
