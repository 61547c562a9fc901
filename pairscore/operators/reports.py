"""Reports on the corpus and on what parsing and the stop lists do to it.

Each report is one or two aggregations over rows that carry flags, so the
corpus is read once and only small per-language or per-decade rows reach the
final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.operators import records as P
from pairscore.sources import storage

GROUP = ["lang", "decade"]


def parse_quality(records: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per language: records read, distinct records, parsed, rejected, kept after
    stop words, and the kept occurrences.

    Exact repeats are collapsed first (one shuffle on the record, with
    map-side partial counts), so each distinct record is parsed once and its
    copies are counted by weight.
    """
    copies = records.groupBy("lang", "key", "value").agg(F.count(F.lit(1)).alias("copies"))
    parsed = P.with_parsed(copies).select("lang", "copies", "parsed")
    rows = parsed.select(
        "lang",
        "copies",
        F.col("parsed").isNotNull().alias("is_parsed"),
        F.col("parsed.w1").alias("w1"),
        F.col("parsed.w2").alias("w2"),
        F.col("parsed.match_count").alias("match_count"),
    )
    flagged = P.stopword_flags(rows, stopwords)
    kept = F.col("is_parsed") & F.col("kept")
    per_lang = flagged.groupBy("lang").agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.when(F.col("is_parsed"), F.col("copies")).otherwise(0)).alias("parsed"),
        F.sum(F.when(kept, F.col("copies")).otherwise(0)).alias("kept"),
        F.sum(F.when(kept, F.col("copies") * F.col("match_count")).otherwise(0)).alias("kept_match_count"),
    )
    return per_lang.select(
        "lang",
        "records",
        "distinct_records",
        "parsed",
        (F.col("records") - F.col("parsed")).alias("rejected"),
        "kept",
        "kept_match_count",
    )


def stopword_hits(parsed: DataFrame, stopwords: DataFrame) -> DataFrame:
    """For each stop word: the parsed records it removes and their occurrences.

    A record is counted once per distinct stop word it contains, so a record
    with the same word twice counts once and one with two different stop
    words counts for both. Words that remove nothing get zeros.
    """
    stop = stopwords.select("lang", "word")
    words = parsed.select("lang", "match_count", F.explode(F.array_distinct(F.array("w1", "w2"))).alias("word"))
    hits = words.join(stop, ["lang", "word"], "inner").groupBy("lang", "word").agg(
        F.count(F.lit(1)).alias("records"), F.sum("match_count").alias("match_count")
    )
    return (
        stopwords.select("lang", "word")
        .join(hits, ["lang", "word"], "left")
        .select("lang", "word", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("match_count", F.lit(0)).cast("bigint").alias("match_count"))
    )


def stopword_share(parsed: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per language and decade: parsed occurrences, kept occurrences, and the
    share the stop lists remove."""
    flagged = P.stopword_flags(parsed.select("lang", "w1", "w2", "year", "match_count"), stopwords)
    per_group = flagged.groupBy("lang", P.decade_of(F.col("year")).alias("decade")).agg(
        F.sum("match_count").alias("parsed_match_count"),
        F.sum(F.when(F.col("kept"), F.col("match_count")).otherwise(0)).alias("kept_match_count"),
    )
    return per_group.select(
        *GROUP,
        "parsed_match_count",
        "kept_match_count",
        (F.lit(1.0) - F.col("kept_match_count") / F.col("parsed_match_count")).alias("removed_share"),
    )


def corpus_profile(kept: DataFrame) -> DataFrame:
    """Per language and decade: records, distinct pairs, distinct first and second
    words, and total occurrences.

    Exact distinct counts come from the pair counts (one row per distinct
    pair, saved once since three aggregations read them), then one
    aggregation per word position; no aggregate ever holds a whole group's
    vocabulary in one task.
    """
    pairs = storage.save_table(
        kept.groupBy(*GROUP, "w1", "w2").agg(F.count(F.lit(1)).alias("records"), F.sum("match_count").alias("n")),
        "profile_pairs",
    )
    per_group = pairs.groupBy(*GROUP).agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("distinct_pairs"), F.sum("n").alias("n")
    )
    firsts = pairs.select(*GROUP, "w1").distinct().groupBy(*GROUP).agg(F.count(F.lit(1)).alias("first_words"))
    seconds = pairs.select(*GROUP, "w2").distinct().groupBy(*GROUP).agg(F.count(F.lit(1)).alias("second_words"))
    return per_group.join(firsts, GROUP).join(seconds, GROUP).select(
        *GROUP, "records", "distinct_pairs", "first_words", "second_words", "n"
    )


def vocabulary_turnover(kept: DataFrame) -> DataFrame:
    """Per language and decade whose previous decade also has kept pairs: the
    distinct words of the decade's kept pairs (either position), how many of
    them are new since the previous decade, and how many of the previous
    decade's words are gone."""
    words = kept.select("lang", "decade", F.explode(F.array("w1", "w2")).alias("word")).distinct()
    words = storage.save_table(words, "decade_words")
    previous = words.select("lang", (F.col("decade") + 10).alias("decade"), "word")
    groups = words.select("lang", "decade").distinct()
    both = groups.join(previous.select("lang", "decade").distinct(), ["lang", "decade"])
    new = words.join(previous, ["lang", "decade", "word"], "left_anti").groupBy("lang", "decade").agg(F.count(F.lit(1)).alias("new_words"))
    lost = previous.join(words, ["lang", "decade", "word"], "left_anti").groupBy("lang", "decade").agg(F.count(F.lit(1)).alias("lost_words"))
    sizes = words.groupBy("lang", "decade").agg(F.count(F.lit(1)).alias("words"))
    return (
        both.join(sizes, ["lang", "decade"])
        .join(new, ["lang", "decade"], "left")
        .join(lost, ["lang", "decade"], "left")
        .select(
            "lang",
            "decade",
            "words",
            F.coalesce("new_words", F.lit(0).cast("bigint")).alias("new_words"),
            F.coalesce("lost_words", F.lit(0).cast("bigint")).alias("lost_words"),
        )
    )
