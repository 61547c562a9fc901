"""Top-k selection within groups.

Order: score rounded to 6 decimals descending, then the words ascending by
Unicode code point (Spark compares strings by their UTF-8 bytes, which is the
same order). Rank counts from 1; a group with fewer rows keeps all of them and
ties at the cut never add rows.

``row_number() <= k`` over a window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle (for k up to
``spark.sql.optimizer.windowGroupLimitThreshold``), so each task ships at most
k rows per group: a hot group never funnels all its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairscore.functions.scores import rank_score

TOP_K = 100


def top_k(df: DataFrame, group: list[str], k: int = TOP_K, score: str = "llr", tiebreak: tuple[str, ...] = ("w1", "w2")) -> DataFrame:
    """The ``k`` best rows of each group with a ``rank`` column."""
    order = [rank_score(F.col(score)).desc(), *[F.col(c).asc() for c in tiebreak]]
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k)
