"""How words are used: pairs typical of a decade, words whose company changes, words
that keep the same company, set expressions, and how evenly pairs are spread.

Inputs are counted pairs. Everything is keyed by a pair or a word and summed in
each task first, so a word in very many pairs reaches a shuffle as a few rows.
Only :func:`similar_words` compares words with each other. It does so in blocks of
a fixed number of words, as a partner that a third of all words share would
otherwise make a row for every two of them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairscore.functions import scores
from pairscore.operators import ranking as R
from pairscore.sources.storage import save_table

STEP = 10

# Words that one task compares with as many others.
BLOCK_WORDS = 2048

# The pandas function below runs in executor Python workers; shipping this
# module by value lets it run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinctive_pairs(pairs: DataFrame, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` pairs of each decade that are used most above the decade's share
    of the language, scored against all decades of that language.

    ``pairs`` holds ``c12`` per language and decade. A pair has at most one row per
    decade, so summing it over the decades in a window makes no large group.
    """
    sizes = save_table(pairs.groupBy("lang", "decade").agg(F.sum("c12").alias("n")), "decade_totals")
    sizes = sizes.withColumn("all_pairs", F.sum("n").over(Window.partitionBy("lang")))
    everywhere = F.sum("c12").over(Window.partitionBy("lang", "w1", "w2"))
    counted = pairs.withColumn("total", everywhere).join(sizes, ["lang", "decade"])
    c = [F.col(name) for name in ("c12", "total", "n", "all_pairs")]
    # With a single decade there is nothing to compare it with.
    above = (c[0] > scores.expected_cells(*c[1:])[0]) & (c[2] < c[3])
    scored = counted.filter(above).withColumn("llr", scores.llr(*c))
    return R.top_k(scored, ["lang", "decade"], k).select("lang", "decade", "rank", "w1", "w2", "c12", "total", "n", "llr")


def usage_shift(attracted: DataFrame) -> DataFrame:
    """For each word, how like its company in a decade is to that in the decade before.

    ``attracted`` holds the pairs seen more often than chance with ``c12, c1, c2``
    and ``n``. A pair is an entry in the profile of its first word and in that of
    its second, weighted by the logarithm of observed over expected. Both decades'
    weights of a pair meet first; then the entries are summed per word.
    """
    d = {name: F.col(name).cast("double") for name in ("c12", "c1", "c2", "n")}
    pair = ["lang", "decade", "w1", "w2"]
    weighted = attracted.select(*pair, F.log(d["c12"] * d["n"] / (d["c1"] * d["c2"])).alias("weight"))
    weighted = save_table(weighted, "pair_weights")
    before = weighted.select("lang", (F.col("decade") + STEP).alias("decade"), "w1", "w2", F.col("weight").alias("old"))
    entries = weighted.join(before, pair, "left").select("lang", "decade", F.explode(F.array("w1", "w2")).alias("word"), "weight", "old")
    profiles = entries.groupBy("lang", "decade", "word").agg(
        F.count("*").alias("partners"),
        F.count("old").alias("shared"),
        F.sum(F.col("weight") * F.col("weight")).alias("square"),
        F.coalesce(F.sum(F.col("weight") * F.col("old")), F.lit(0.0)).alias("product"),
    )
    profiles = save_table(profiles, "word_profiles")
    previous = profiles.select(
        "lang", (F.col("decade") + STEP).alias("decade"), "word",
        F.col("partners").alias("previous_partners"), F.col("square").alias("previous_square"),
    )
    lengths = F.sqrt("square") * F.sqrt("previous_square")
    return profiles.join(previous, ["lang", "decade", "word"]).select(
        "lang", "decade", "word", "partners", "previous_partners", "shared",
        F.when(lengths > 0, F.col("product") / lengths).otherwise(0.0).alias("similarity"),
    )


def _llr(shared: np.ndarray, a: np.ndarray, b: np.ndarray, v: int) -> np.ndarray:
    """The score of :func:`pairscore.functions.scores.llr`, for arrays."""
    total = np.zeros(len(shared))
    for observed, row, column in (
        (shared, a, b), (a - shared, a, v - b), (b - shared, v - a, b), (v - a - b + shared, v - a, v - b),
    ):
        expected = row.astype(float) * column / v
        some = (observed > 0) & (expected > 0)
        total[some] += observed[some] * np.log(observed[some] / expected[some])
    return 2 * total


def _most_similar(entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Compares the words of two blocks, or of one with itself, and keeps for every
    word its ``k`` best in the other block."""
    words, word = np.unique(entries["word"].to_numpy(dtype=object), return_inverse=True)
    partner = pd.factorize(entries["partner"])[0]
    second = entries["block"].to_numpy() != entries["block"].min()
    sizes, v = np.bincount(word), int(entries["v"].iloc[0])
    in_second = np.zeros(len(words), dtype=bool)
    in_second[word[second]] = True
    place = np.where(in_second, np.cumsum(in_second), np.cumsum(~in_second)) - 1
    rows = np.flatnonzero(~in_second)
    columns = np.flatnonzero(in_second) if in_second.any() else rows
    shared = np.zeros((len(rows), len(columns)), dtype=np.int32)
    order = np.lexsort([second, partner])
    for group in np.split(order, np.flatnonzero(np.diff(partner[order])) + 1):
        at = place[word[group]]
        left = at[~second[group]]
        right = at[second[group]] if in_second.any() else left
        if len(left) and len(right):
            shared[np.ix_(left, right)] += 1
    if not in_second.any():
        np.fill_diagonal(shared, 0)
    i, j = np.nonzero(shared)
    common, i, j = shared[i, j].astype(np.int64), rows[i], columns[j]
    alike = common > sizes[i] * sizes[j] / v
    common, i, j = common[alike], i[alike], j[alike]
    score = np.round(_llr(common, sizes[i], sizes[j], v), 6)
    best = []
    for one, other in ((i, j), (j, i)) if in_second.any() else ((i, j),):
        order = np.lexsort([other, -score, one])  # words are numbered in the order of their text
        first = np.flatnonzero(np.diff(one[order], prepend=-1))
        rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
        kept = order[rank < k]
        best.append(pd.DataFrame({"word": words[one[kept]], "similar_word": words[other[kept]], "shared": common[kept], "a": sizes[one[kept]], "b": sizes[other[kept]]}))
    return pd.concat(best).assign(lang=entries["lang"].iloc[0], v=v)


def similar_words(links: DataFrame, k: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For every word, the ``k`` words of its language whose partners agree most with its own.

    ``links`` holds ``lang, word, partner``, each once. Words are dealt into blocks,
    and every two blocks are compared in a task of their own, which counts common
    partners in a table of fixed size. A frequent partner adds to many cells of that
    table, not rows to a shuffle.
    """
    links = save_table(links, "word_partners")
    langs = links.groupBy("lang").agg(F.countDistinct("partner").alias("v"), F.countDistinct("word").alias("n_words"))
    langs = save_table(langs.select("lang", "v", F.ceil(F.col("n_words") / block_words).cast("int").alias("blocks")), "word_blocks")
    block = F.pmod(F.hash("word"), F.col("blocks"))
    dealt = links.join(langs, "lang").withColumn("block", block)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    both = dealt.groupBy("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = both.applyInPandas(
        lambda entries: _most_similar(entries, k), "word string, similar_word string, shared long, a long, b long, lang string, v long"
    )
    scored = found.withColumn("score", scores.llr(*[F.col(c) for c in ("shared", "a", "b", "v")]))
    return R.top_k(scored, ["lang", "word"], k, score="score", tiebreak=("similar_word",)).select(
        "lang", "word", "rank", "similar_word", "shared", "score"
    )


def fixed_expressions(pairs: DataFrame, similar: DataFrame, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` pairs of each language whose first word can least be swapped for a similar one.

    ``pairs`` holds ``lang, w1, w2, c12, c1`` and ``similar`` the few words most like
    each word; both are saved tables. A pair is scored by how much more often its
    first word precedes the second than the similar words do. Each pair looks up
    those words' counts with the same second word, so no join key is a single word
    with all of its pairs on both sides.
    """
    first = pairs.select("lang", F.col("w1").alias("word"), "c1").distinct()
    of_similar = first.select("lang", F.col("word").alias("similar_word"), F.col("c1").alias("other_c1"))
    substitutes = similar.join(of_similar, ["lang", "similar_word"]).groupBy("lang", F.col("word").alias("w1")).agg(
        F.collect_list("similar_word").alias("substitutes"), F.sum("other_c1").alias("substitutes_total")
    )
    known = save_table(pairs.select("lang", "w1", "w2", "c12", "c1").join(save_table(substitutes, "substitutes"), ["lang", "w1"]), "swappable_pairs")
    others = pairs.select("lang", F.col("w1").alias("substitute"), "w2", F.col("c12").alias("other"))
    tried = known.select("lang", "w1", "w2", F.explode("substitutes").alias("substitute"))
    swapped = tried.join(others, ["lang", "substitute", "w2"]).groupBy("lang", "w1", "w2").agg(F.sum("other").alias("swapped"))
    both = known.join(swapped, ["lang", "w1", "w2"], "left").withColumn("swapped", F.coalesce("swapped", F.lit(0)))
    c12, c1, more, total = (F.col(c) for c in ("c12", "c1", "swapped", "substitutes_total"))
    scored = both.filter(c12 / c1 > more / total).withColumn("llr", scores.llr(c12, c1, c12 + more, c1 + total))
    return R.top_k(scored, ["lang"], k).select("lang", "rank", "w1", "w2", "c12", "c1", "swapped", "substitutes_total", "llr")


def pair_dispersion(occurrences: DataFrame) -> DataFrame:
    """How unevenly each pair is spread over the documents of its language, from 0
    (like the text as a whole) to nearly 1 (in one short document).

    ``occurrences`` has one row for every place of a pair: ``doc_id, lang, w1, w2``.
    Rows that are already dealt by ``doc_id`` are not moved before they are counted.

    The measure is half the sum, over all documents, of the difference between a
    document's share of the pair and its share of all pairs. Both shares add up to
    1, so that is the sum of the positive differences alone, and only documents that
    hold the pair can have one: no pair meets a document without it.

    If all documents that hold a pair have a greater share of it than of all pairs,
    the sum is 1 less their share of all pairs, which is added up with the counts.
    That holds for every pair but the most common: a language has fewer others than
    its longest document has pairs. Only those are looked up in the documents again.
    """
    pair = ["lang", "w1", "w2"]
    size = F.sum("times").over(Window.partitionBy("lang", "doc_id"))
    in_document = occurrences.groupBy("lang", "doc_id", "w1", "w2").agg(F.count("*").alias("times")).withColumn("size", size)
    totals = in_document.groupBy(*pair).agg(
        F.sum("times").alias("c12"), F.count("*").alias("documents"), F.sum("size").alias("held"), F.max(F.col("size") / F.col("times")).alias("thinnest")
    )
    totals = save_table(totals, "pair_totals")
    langs = save_table(totals.groupBy("lang").agg(F.sum("c12").alias("n")), "language_totals")
    totals = totals.join(langs, "lang")
    common = save_table(totals.filter(F.col("thinnest") * F.col("c12") > F.col("n")).select(*pair, "c12", "n"), "common_pairs")

    # All other pairs of a document become one row, which its size needs.
    places = occurrences.join(common, pair, "left")
    w1, w2 = (F.when(F.col("c12").isNotNull(), F.col(word)).alias(word) for word in ("w1", "w2"))
    places = places.groupBy("lang", "doc_id", w1, w2, "c12", "n").agg(F.count("*").alias("times")).withColumn("size", size)
    above = F.greatest(F.col("times") / F.col("c12") - F.col("size") / F.col("n"), F.lit(0.0))
    spread = save_table(places.filter(F.col("c12").isNotNull()).groupBy(*pair).agg(F.sum(above).alias("above")), "common_dispersion")
    dispersion = F.round(F.coalesce("above", 1 - F.col("held") / F.col("n")), 6)
    return totals.join(spread, pair, "left").select(*pair, "c12", "documents", dispersion.alias("dispersion"))
