"""Checks saved counts against themselves before a job restarts from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.sources.storage import save_table

KEY = ["lang", "decade", "tag", "w1", "w2"]


def faulty_counts(counts: DataFrame) -> DataFrame:
    """Counts of a tagged table that are missing, repeated or wrong.

    The pair counts say what every first word, second word and group should add
    up to. Saved and expected counts are put under one another and summed by key,
    which finds those that only one side has. One row per faulty key: the number
    of saved ``lines``, their sum ``saved`` and the ``expected`` count, which a
    pair itself doesn't have: it is faulty when it is saved more than once.
    """
    saved = save_table(counts.groupBy(*KEY).agg(F.count("*").alias("lines"), F.sum("cnt").alias("saved")), "saved_counts")
    pairs = saved.filter(F.col("tag") == "C12").withColumn("expected", F.col("saved"))
    none = F.lit(None)
    sides = saved.select(*KEY, "lines", "saved", none.cast("long").alias("expected"))
    for tag, words in (("C1", ["w1"]), ("C2", ["w2"]), ("N", [])):
        sums = pairs.groupBy("lang", "decade", *words).agg(F.sum("expected").alias("expected"))
        columns = [F.col(w) if w in words else none.cast("string").alias(w) for w in ("w1", "w2")]
        sides = sides.unionByName(
            sums.select("lang", "decade", F.lit(tag).alias("tag"), *columns, F.lit(0).alias("lines"), none.cast("long").alias("saved"), "expected")
        )
    both = sides.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ("lines", "saved", "expected")])
    pair = F.col("tag") == "C12"
    expected = F.when(~pair, F.coalesce("expected", F.lit(0)))
    agrees = (F.col("lines") == 1) & (pair | (F.col("saved") == F.col("expected")))
    return both.withColumn("expected", expected).filter(~agrees | F.col("saved").isNull())
