"""Quality rules whose thresholds follow the corpus.

Fixed cutoffs fit one language or site and misjudge the next. Here every
document gets a few measures (share of symbols, share of repeated lines and
words, mean word length), and each language and source gets its own limits: a
document is an outlier when a measure lies far outside the middle half of its
group. The quantiles come from KLL sketches, which are small, merge in any
order and so cover every document in one pass with map-side combining. The
quartiles of a group are blended with those of its language, whose sketch is the
merge of its groups' sketches: the more documents a group has, the more its own
count.

Edge cases: a null or empty text has no words and fails; a null language or
source is a group of its own; an empty table gives an empty result. Other
columns of the input are ignored here and kept by :func:`keep_good`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm import texts
from pairscore.llm.inputs import documents
from pairscore.sources.storage import save_table

#: Words a document needs, and the share of its words that may lie in repeated
#: three-word windows.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Limits lie this many interquartile ranges outside the quartiles.
FENCE = 3.0
#: The language's quartiles weigh as much as this many documents of the group.
LANGUAGE_WEIGHT = 200
#: Measures with the least width that the range between quartiles counts as,
#: so that a group in which nearly all documents are equal keeps small deviations.
MEASURES = {"symbol_share": 0.02, "dup_line_share": 0.2, "repeat_share": 0.1, "word_length": 1.0}

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_STATS = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _repeated_words(words: texts.Words) -> np.ndarray:
    """Per document: words that lie in three-word windows found twice or more."""
    covered = np.zeros(len(words) + 3, dtype=bool)
    runs = texts.windows(words.hashes(), 3)
    if len(runs):
        whole = np.flatnonzero(texts.whole_windows(words, 3)[: len(runs)])
        keys = texts.mix(runs[whole] + words.document()[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(keys), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        at = whole[again]
        for shift in range(3):
            covered[at + shift] = True
    return texts.per_document(covered[: len(words)], words.first)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[list[int], list[int]]:
    """Per document: lines with a word, and those equal to an earlier line."""
    raw, filled, repeated = data.tobytes(), [], []
    for start, stop in zip(offsets[:-1], offsets[1:]):
        lines = [line for line in raw[start:stop].split(b"\n") if line.strip()]
        filled.append(len(lines))
        repeated.append(len(lines) - len(set(lines)))
    return filled, repeated


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([(n, pa.string() if n in ("lang", "source") else pa.int64()) for n in (c.split()[0] for c in _STATS.split(", "))])
    for batch in texts.chunks(batches):
        data, offsets = texts.text_bytes(batch.column("text"))
        words = texts.Words(data, offsets)
        lines, dup_lines = _lines(data, offsets)
        yield texts.record_batch(
            kinds,
            doc_id=batch.column("doc_id"),
            lang=batch.column("lang"),
            source=batch.column("source"),
            n_words=words.counts,
            word_chars=texts.per_document(words.inside & ((data & 0xC0) != 0x80), offsets),
            n_symbols=texts.per_document(_SYMBOL[data], offsets),
            n_lines=lines,
            n_dup_lines=dup_lines,
            n_repeat_words=_repeated_words(words),
        )


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: words, characters in words, symbols, lines
    with a word, lines equal to an earlier one, and words in repeated windows."""
    return docs.select("doc_id", "text", "lang", "source").mapInArrow(_measure, _STATS)


def _shares(stats: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return stats.withColumns(
        {
            "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / n,
            "word_length": F.col("word_chars") / n,
        }
    )


def thresholds(shares: DataFrame, fence: float = FENCE, language_weight: float = LANGUAGE_WEIGHT) -> DataFrame:
    """The lowest and highest accepted value of every measure per language and source."""
    sketches = shares.groupBy("lang", "source").agg(
        F.count("*").alias("n_docs"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    by_lang = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES]
    )
    both = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    own = F.col("n_docs") / (F.col("n_docs") + F.lit(language_weight))

    def quartile(measure: str, q: float) -> Column:
        group, lang = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for name in (measure, f"lang_{measure}"))
        return own * group + (1 - own) * lang

    limits = []
    for measure, least in MEASURES.items():
        low, high = quartile(measure, 0.25), quartile(measure, 0.75)
        width = F.greatest(high - low, F.lit(least)) * fence
        limits += [(low - width).alias(f"low_{measure}"), (high + width).alias(f"high_{measure}")]
    return both.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), *limits)


def _within() -> Column:
    """Whether no measure is an outlier; only word length has a lower limit, as
    fewer symbols or repeats are never worse."""
    verdict = F.col("word_length") >= F.col("low_word_length")
    for measure in MEASURES:
        verdict &= F.col(measure) <= F.col(f"high_{measure}")
    return verdict


def judge(docs: DataFrame, fence: float = FENCE, language_weight: float = LANGUAGE_WEIGHT) -> DataFrame:
    """One row per document with its counts, ``base_failed`` (too short, or
    mostly repeated windows) and ``kept``.

    Limits are drawn from documents that pass the fixed base rules, so junk
    does not widen them.
    """
    saved = save_table(measures(docs), "quality-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    shares = _shares(saved).withColumn("base_failed", failed)
    limits = thresholds(shares.where(~F.col("base_failed")), fence, language_weight)
    joined = shares.join(
        limits, F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source")), "left"
    )
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(_within(), F.lit(False)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    kept = judge(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    return judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
