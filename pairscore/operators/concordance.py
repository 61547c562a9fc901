"""Word pairs in their context: every place where given pairs occur in a text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions.text import text_tokens
from pairscore.operators import joins as J

# Words that are looked at together. A text is cut into stretches of so many
# pairs, each with the words around it, so that a row never carries a long text.
STRETCH = 64


def occurrences(documents: DataFrame, pairs: DataFrame, group: list[str], width: int = 5) -> DataFrame:
    """One row for every place in the documents where one of the ``pairs`` of the
    document's ``group`` stands, with up to ``width`` words ``before`` and ``after``.

    ``pairs`` is a saved table with the columns of ``group`` and ``w1, w2``; its others
    are kept. Documents stay where they are: the table is sent to them unless it is
    very large, and context is put together for those that match.
    """
    tokens = documents.select("doc_id", *group, text_tokens(F.col("text")).alias("t")).filter(F.size("t") > 1)
    starts = F.sequence(F.lit(0), F.size("t") - 2, F.lit(STRETCH))

    def stretch(start):
        first = F.greatest(start - width, F.lit(0))
        last = F.least(start + STRETCH, F.size("t") - 1)
        words = F.slice("t", first + 1, last - first + width + 1)
        return F.struct(start.alias("start"), first.alias("first"), last.alias("last"), words.alias("words"))

    stretches = tokens.select("doc_id", *group, F.inline(F.transform(starts, stretch)))
    places = stretches.select("doc_id", *group, "first", "words", F.explode(F.sequence("start", F.col("last") - 1)).alias("i"))
    at = F.col("i") - F.col("first")
    found = places.withColumns({"w1": F.get("words", at), "w2": F.get("words", at + 1)}).join(J.sent(pairs), [*group, "w1", "w2"])
    begin = F.greatest(at - width, F.lit(0))
    return found.select(
        "doc_id",
        (F.col("i") + 1).cast("int").alias("position"),
        *group,
        *[c for c in pairs.columns if c not in (*group, "w1", "w2")],
        F.array_join(F.slice("words", begin + 1, at - begin), " ").alias("before"),
        "w1",
        "w2",
        F.array_join(F.slice("words", at + 3, F.lit(width)), " ").alias("after"),
    )
