"""Association scores, the end-to-end flow on a small corpus, and invariants."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairscore.functions import scores
from pairscore.operators import candidates
from pairscore.operators import counts as C
from pairscore.operators import records as P
from pairscore.plans import flow
from pairscore.plans.outputs import tagged_counts_with_records, volume_report
from pairscore.plans.saved_stages import coverage_of_totals

# (c12, c1, c2, n, exact G², tolerance)
SCORE_CASES = [
    (10, 10, 10, 20, 27.725887222398, 1e-9),
    (0, 10, 10, 20, 27.725887222398, 1e-9),
    (10, 20, 50, 100, 0.0, 1e-9),
    (5, 5, 5, 5, 0.0, 1e-9),
    (49, 50, 50, 100, 119.021613456043, 1e-9),
    (1, 50, 50, 100, 119.021613456043, 1e-9),
    (110, 2552, 221, 31777, 270.721876936233, 1e-9),
    (3000000000, 4000000000, 5000000000, 100000000000, 15761522539.4, 1e-4 * 15761522539.4),
    (2, 300000, 700000, 100000000003, 0.004839390936, 1e-4),
]


def test_llr_values(spark):
    df = spark.createDataFrame([c[:4] for c in SCORE_CASES], "c12 long, c1 long, c2 long, n long")
    got = df.select(scores.llr(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n")).alias("llr")).collect()
    for (c12, c1, c2, n, want, tol), row in zip(SCORE_CASES, got):
        assert row["llr"] == pytest.approx(want, abs=tol), (c12, c1, c2, n)


def test_llr_is_symmetric_and_scales(spark):
    df = spark.createDataFrame([(110, 2552, 221, 31777), (7, 9, 30, 400)], "c12 long, c1 long, c2 long, n long")
    c = {k: F.col(k) for k in ("c12", "c1", "c2", "n")}
    out = df.select(
        scores.llr(c["c12"], c["c1"], c["c2"], c["n"]).alias("a"),
        scores.llr(c["c12"], c["c2"], c["c1"], c["n"]).alias("swapped"),
        scores.llr(c["c12"] * 3, c["c1"] * 3, c["c2"] * 3, c["n"] * 3).alias("tripled"),
    ).collect()
    for r in out:
        assert r["swapped"] == pytest.approx(r["a"], rel=1e-12)
        assert r["tripled"] == pytest.approx(3 * r["a"], rel=1e-9)


H1, H2, HS = "תל", "אביב", "של"

# Made-up yearly pair counts (lang, w1, w2, year, match_count).
CORPUS = [
    ("en", "strong", "tea", 1991, 20),
    ("en", "strong", "tea", 1999, 10),
    ("en", "strong", "coffee", 1995, 5),
    ("en", "black", "tea", 1994, 5),
    ("en", "black", "coffee", 1990, 20),
    ("en", "New", "York", 1993, 40),
    ("en", "the", "tea", 1992, 500),
    ("en", "tea", "of", 1992, 300),
    ("en", "The", "end", 2000, 10),
    ("en", "strong", "tea", 2009, 10),
    ("he", H1, H2, 1995, 7),
    ("he", HS, H2, 1995, 90),
]
STOP = [("en", "the"), ("en", "of"), ("he", HS)]

EXPECTED = [
    ("en", 1990, 1, "New", "York", 40, 40, 40, 100, 134.602333),
    ("en", 1990, 2, "strong", "tea", 30, 35, 35, 100, 65.526567),
    ("en", 1990, 3, "black", "coffee", 20, 25, 25, 100, 50.707404),
    ("en", 1990, 4, "black", "tea", 5, 25, 35, 100, 3.517457),
    ("en", 1990, 5, "strong", "coffee", 5, 35, 25, 100, 3.517457),
    ("en", 2000, 1, "The", "end", 10, 10, 10, 20, 27.725887),
    ("en", 2000, 2, "strong", "tea", 10, 10, 10, 20, 27.725887),
    ("he", 1990, 1, H1, H2, 7, 7, 7, 7, 0.0),
]


@pytest.fixture()
def kept(spark):
    rows = spark.createDataFrame(
        [(lang, i, w1, w2, y, m) for i, (lang, w1, w2, y, m) in enumerate(CORPUS)],
        "lang string, key long, w1 string, w2 string, year int, match_count long",
    )
    stop = spark.createDataFrame(STOP, "lang string, word string")
    return P.decade_bucket(P.stopword_filter(rows, stop))


def _rounded(rows):
    return [tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in r) for r in rows]


def test_small_corpus_end_to_end(kept):
    got = flow.top_pairs(kept).orderBy("lang", "decade", "rank").collect()
    assert _rounded(got) == EXPECTED


def test_ties_at_the_cut_add_no_rows(kept):
    got = flow.top_pairs(kept, k=4).filter("lang = 'en' AND decade = 1990").orderBy("rank").collect()
    assert [(r["w1"], r["w2"]) for r in got] == [("New", "York"), ("strong", "tea"), ("black", "coffee"), ("black", "tea")]


def test_count_levels_agree(kept):
    tagged = C.tagged_counts(kept)
    sums = {r["tag"]: r["s"] for r in tagged.groupBy("tag").agg(F.sum("cnt").alias("s")).collect()}
    assert sums["C12"] == sums["C1"] == sums["C2"] == sums["N"]
    scored = flow.scored_pairs(kept)
    cells = scored.select(
        (F.col("c12") >= 0) & (F.col("c1") - F.col("c12") >= 0) & (F.col("c2") - F.col("c12") >= 0)
        & (F.col("n") - F.col("c1") - F.col("c2") + F.col("c12") >= 0)
    ).collect()
    assert all(r[0] for r in cells)
    assert scored.count() == C.pair_counts(kept).count()


def test_repartitioning_changes_nothing(kept):
    assert sorted(flow.top_pairs(kept).collect()) == sorted(flow.top_pairs(kept.repartition(7)).collect())


def test_volume_report(kept):
    got = {r["lang"]: (r["kept_records"], r["emitted_rows"], r["aggregated_rows"]) for r in volume_report(tagged_counts_with_records(kept)).collect()}
    assert got == {"en": (8, 32, 19), "he": (1, 4, 4)}


def test_coverage_without_a_total(kept):
    pairs = C.pair_counts(kept)
    totals = C.decade_totals(kept).filter(~((F.col("lang") == "en") & (F.col("decade") == 2000)))
    assert totals.count() == 2
    got = coverage_of_totals(pairs, totals).agg(F.sum("pairs_with_total"), F.sum("pairs_without_total")).first()
    assert tuple(got) == (6, 2)


def test_sketched_top_pairs_never_over_count(kept):
    from pairscore.operators.sketches import approx_top_pairs

    exact = {(r["lang"], r["decade"], r["w1"], r["w2"]): r for r in flow.scored_pairs(kept).collect()}
    # Tasks that track two pairs per group lose counts, at most half of the group's pairs.
    narrow = approx_top_pairs(kept, size=2).collect()
    assert {(r["lang"], r["decade"], r["w1"], r["w2"]) for r in narrow} <= set(exact)
    for r in narrow:
        e = exact[(r["lang"], r["decade"], r["w1"], r["w2"])]
        assert (r["c1"], r["c2"], r["n"]) == (e["c1"], e["c2"], e["n"])
        assert e["c12"] - e["n"] / 2 <= r["c12"] <= e["c12"]
    wide = approx_top_pairs(kept).collect()
    assert sorted(wide) == sorted(flow.top_pairs(kept).collect())


@pytest.mark.parametrize("hot_words", [1, 12])
def test_hot_words_get_their_counts_when_joins_are_split(spark, hot_words):
    # Made-up counts: few first words precede many different words.
    rows = [("en", 1990, f"h{j}", f"w{i}", 1 + (i * j) % 5) for j in range(hot_words) for i in range(200 + j)]
    rows += [("en", 1990, f"a{i}", f"w{i % 13}", 2 + i % 3) for i in range(40)]
    first, second = Counter(), Counter()
    for _, _, w1, w2, n in rows:
        first[w1] += n
        second[w2] += n
    kept = spark.createDataFrame(rows, "lang string, decade int, w1 string, w2 string, match_count long")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = flow.scored_pairs(kept).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    expected = [(w1, w2, n, first[w1], second[w2], sum(first.values())) for _, _, w1, w2, n in rows]
    assert sorted((r["w1"], r["w2"], r["c12"], r["c1"], r["c2"], r["n"]) for r in got) == sorted(expected)


def test_only_pairs_that_can_rank_are_scored(spark):
    # "a y" and "b x" are seen once, where chance gives hundreds: they score above "r s".
    rows = [("a", "x", 1000), ("b", "y", 1000), ("a", "y", 1), ("b", "x", 1), ("r", "s", 20), ("t", "u", 20)]
    rows += [(f"P{i}", f"Q{j}", 2) for i in range(40) for j in range(40)]
    kept = spark.createDataFrame([("en", 1990, *row) for row in rows], "lang string, decade int, w1 string, w2 string, match_count long")
    pairs = flow.saved_pair_counts(kept)
    possible = flow.possible_pairs(pairs, flow.marginals(pairs), flow.GROUP, 4)
    assert sorted((r.w1, r.w2) for r in possible.collect()) == sorted(row[:2] for row in rows[:6])
    everything = flow.scored_pairs(kept)
    for k in (5, 2000):
        assert sorted(flow.top_pairs(kept, k=k).collect()) == sorted(flow.ranked(everything, k=k).collect())


@pytest.mark.parametrize("slots", [1, 1 << 15])
def test_text_pairs_that_cannot_rank_are_not_counted(spark, monkeypatch, slots):
    # "a y" and "b x" are seen once, where chance gives hundreds: they score above "r s".
    rows = [("a", "x", 1000), ("b", "y", 1000), ("a", "y", 1), ("b", "x", 1), ("r", "s", 20), ("t", "u", 20)]
    rows += [(f"P{i}", f"Q{j}", 2) for i in range(40) for j in range(40)]
    kept = spark.createDataFrame(
        [("en", 1990, *row) for row in rows] + [("en", 2000, "a", "x", 3), ("en", 2000, "a", "x", 4), ("de", 2000, "a", "z", 1)],
        "lang string, decade int, w1 string, w2 string, match_count long",
    )
    monkeypatch.setattr(candidates, "SLOTS", slots)
    monkeypatch.setattr(candidates, "TRIED", 4)
    saved = []
    monkeypatch.setattr(flow, "saved_pair_counts", lambda *a, save=flow.saved_pair_counts: saved.append(save(*a)) or saved[-1])
    for k in (4, 5, 2000):
        assert sorted(flow.top_text_pairs(kept, k=k).collect()) == sorted(flow.ranked(flow.scored_pairs(kept), k=k).collect())
        if k == 4 and slots > 1:
            assert all(pairs.count() < 100 for pairs in saved[:2])
