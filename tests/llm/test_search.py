"""Lexical search against scoring every document, on documents with odd ones."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pairscore.llm import search, texts

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
ITEMS = [(1, "w1 w2, W3 w700"), (2, "é w5-w6"), (3, None), (4, "?!"), (5, "unknown"), (6, "w1"), (6, "w9 w1"), (None, "w4")]


def _terms(text: str | None) -> list[str]:
    # Only A to Z change case.
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _documents() -> list[tuple]:
    """Documents made up for this test: frequent and rare words, copies and odd texts."""
    draws = random.Random(5)
    words = [f"w{k}" for k in range(800)]
    weights = [1 / (k + 1) for k in range(800)]
    rows = [(k, " ".join(draws.choices(words, weights, k=draws.randrange(1, 300)))) for k in range(500)]
    odd = [None, "", " - ", "É é W5", "w2 " * 70_000, "w1", "w1", rows[0][1]]
    return [*rows, *((1000 + k, text) for k, text in enumerate(odd))]


def _ranked(rows: list[tuple], best: int) -> set[tuple]:
    counts = {doc: Counter(_terms(text)) for doc, text in rows if _terms(text)}
    n_terms = sum(sum(c.values()) for c in counts.values())
    asked: dict = {}
    for item, text in ITEMS:
        asked.setdefault(item, set()).update(_terms(text))
    expected = set()
    for item, terms in asked.items():
        scores: Counter = Counter()
        for term in terms:
            df = sum(term in c for c in counts.values())
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df + 1)))
            for doc, c in counts.items():
                damping = 10 + 90 * sum(c.values()) * len(counts) // n_terms
                scores[doc] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * damping))
        order = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:best]
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(order, 1)}
    return expected


@pytest.mark.parametrize("at_once", [10_000, 2])
def test_search_finds_the_best_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(texts.chunks, "__defaults__", ("text", 20_000))  # many shards
    rows = _documents()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, score long").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = search.search(search.index(docs), items, at_once=at_once).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _ranked(rows, 10)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert search.search(search.index(none), some).count() == 0
    assert search.search(search.index(some), none).count() == 0
