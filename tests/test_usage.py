"""Words by their company, on hand-worked profiles, and saved counts that don't add up."""

from __future__ import annotations

import random

import pytest

from pairscore.operators import audit, usage
from pairscore.sources.storage import save_table


def test_usage_shift_weighs_common_partners(spark):
    # With n = 8 these pairs weigh ln 2, ln 4, ln 2 and ln 2.
    rows = [("en", 1990, "a", "x", 1, 2, 2, 8), ("en", 1990, "a", "y", 1, 2, 1, 8), ("en", 2000, "a", "x", 1, 2, 2, 8), ("en", 2000, "x", "a", 1, 2, 2, 8)]
    schema = "lang string, decade int, w1 string, w2 string, c12 long, c1 long, c2 long, n long"
    found = {r.word: tuple(r)[3:] for r in usage.usage_shift(spark.createDataFrame(rows, schema)).collect()}
    # "a": the profiles (1, 2) and (1, 0, 1) share one entry: 1 / (sqrt 5 * sqrt 2). "x": (1) and (1, 1).
    assert found == {"a": (2, 2, 1, pytest.approx(10**-0.5)), "x": (2, 1, 1, pytest.approx(2**-0.5))}
    # Ten times the counts of one decade give the same.
    scaled = [(*r[:4], *(10 * v for v in r[4:])) if r[1] == 2000 else r for r in rows]
    assert {r.word: tuple(r)[3:] for r in usage.usage_shift(spark.createDataFrame(scaled, schema)).collect()} == found


def test_similar_words_share_partners(spark):
    links = [("en", word, partner) for word, partners in (("a", "pqr"), ("b", "pq"), ("c", "r"), ("d", "s")) for partner in partners]
    links += [("he", "a", "p")]
    found = usage.similar_words(spark.createDataFrame(links, "lang string, word string, partner string")).collect()
    assert sorted((r.word, r.rank, r.similar_word, r.shared, round(r.score, 6)) for r in found) == [
        ("a", 1, "b", 2, 1.726092), ("a", 2, "c", 1, 0.679596), ("b", 1, "a", 2, 1.726092), ("c", 1, "a", 1, 0.679596),
    ]


def test_blocks_do_not_change_similar_words(spark):
    draws = random.Random(2)
    links = {("en", f"w{draws.randrange(60)}", f"p{int(draws.paretovariate(0.6)) % 90}") for _ in range(700)}
    # One partner that all words have.
    links |= {("en", f"w{k}", "p") for k in range(60)}
    table = spark.createDataFrame(sorted(links), "lang string, word string, partner string")
    one = sorted(map(tuple, usage.similar_words(table, k=4).collect()))
    assert one and sorted(map(tuple, usage.similar_words(table, k=4, block_words=7).collect())) == one


def test_counts_that_do_not_add_up(spark):
    rows = [
        ("C12", "a", "x", 3), ("C12", "a", "y", 4), ("C12", "b", "y", 1), ("C12", "b", "y", 1),
        ("C1", "a", None, 7), ("C1", "b", None, 3), ("C1", "c", None, 5), ("C2", None, "x", 3), ("C2", None, "x", 3), ("N", None, None, 9),
    ]
    counts = spark.createDataFrame([("en", 1990, *row) for row in rows], "lang string, decade int, tag string, w1 string, w2 string, cnt long")
    assert sorted((tuple(r)[2:] for r in audit.faulty_counts(counts).collect()), key=repr) == sorted([
        ("C12", "b", "y", 2, 2, None),  # saved twice
        ("C1", "b", None, 1, 3, 2),  # pairs say 2
        ("C1", "c", None, 1, 5, 0),  # no such pair
        ("C2", None, "x", 2, 6, 3),  # saved twice
        ("C2", None, "y", 0, None, 6),  # missing
    ], key=repr)


def test_fixed_expressions_resist_swapping(spark):
    pairs = [("en", "red", "herring", 8, 10), ("en", "red", "car", 2, 10), ("en", "blue", "car", 9, 10), ("en", "blue", "herring", 1, 10), ("en", "old", "car", 5, 5)]
    similar = [("en", "red", "blue"), ("en", "blue", "red")]
    found = usage.fixed_expressions(
        spark.createDataFrame(pairs, "lang string, w1 string, w2 string, c12 long, c1 long"),
        spark.createDataFrame(similar, "lang string, word string, similar_word string"),
    ).collect()
    # Both have the same table, 8 and 1 or 9 and 2 of 10 each; "old" has no similar word.
    assert [tuple(r)[1:8] for r in found] == [(1, "blue", "car", 9, 10, 2, 10), (2, "red", "herring", 8, 10, 1, 10)]
    assert [round(r.llr, 6) for r in found] == [11.015845, 11.015845]


def test_pair_dispersion_compares_shares(spark):
    # Document 1 has 3 of 4 pairs, document 2 has 1; "he" stands alone.
    rows = [(1, "en", "a", "b"), (1, "en", "a", "b"), (1, "en", "c", "d"), (2, "en", "a", "b"), (3, "he", "a", "b")]
    found = usage.pair_dispersion(spark.createDataFrame(rows, "doc_id long, lang string, w1 string, w2 string")).collect()
    # "a b" has 2/3 and 1/3 against 3/4 and 1/4; "c d" is in document 1 only.
    assert sorted(map(tuple, found)) == [("en", "a", "b", 3, 2, 0.083333), ("en", "c", "d", 1, 1, 0.25), ("he", "a", "b", 1, 1, 0.0)]


def test_pair_dispersion_keeps_no_row_per_document(spark, monkeypatch):
    # Forty documents with the same 30 pairs; a pair of its own in each; "a b" more often in one.
    rows = [(doc, "en", f"w{i}", "x") for doc in range(40) for i in range(30)]
    rows += [(doc, "en", "only", f"d{doc}") for doc in range(40)] + [(0, "en", "a", "b")] * 9 + [(1, "en", "a", "b")]
    saved = {}

    def save(df, name):
        saved[name] = save_table(df, name)
        return saved[name]

    monkeypatch.setattr(usage, "save_table", save)
    found = {(r.w1, r.w2): tuple(r)[3:] for r in usage.pair_dispersion(spark.createDataFrame(rows, "doc_id long, lang string, w1 string, w2 string")).collect()}
    assert len(found) == 71 and max(table.count() for table in saved.values()) == 71
    # Of all 1250 pairs, document 0 holds 40, document 1 holds 32 and each other 31.
    assert found["a", "b"] == (10, 2, round(1 - 72 / 1250, 6)) and found["only", "d5"] == (1, 1, round(1 - 31 / 1250, 6))
    assert found["w3", "x"] == (40, 40, round(38 * (1 / 40 - 31 / 1250), 6))
