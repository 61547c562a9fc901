"""Jobs over a corpus small enough to work out every row by hand."""

from __future__ import annotations

import os

import pytest

from pairscore.operators import trends as T
from pairscore.plans import corpus, ranking, reports, trends, usage
from pairscore.sources.tables import NGRAM_RECORDS, STOPWORD_LINES

# Made-up yearly counts. In the 1990s, 100 pairs are left without the stop word, in the 2000s 20.
COUNTS = [
    ("strong tea", 1991, 20), ("strong tea", 1999, 10), ("strong coffee", 1995, 5), ("black tea", 1994, 5), ("black coffee", 1990, 20),
    ("New York", 1993, 40), ("the tea", 1992, 500), ("The end", 2000, 10), ("strong tea", 2009, 10),
]
RECORDS = [("en", key, f"{pair}\t{year}\t{count}\t1\t1") for key, (pair, year, count) in enumerate(COUNTS)]
BROKEN = ("en", 20, "no numbers")

SCORES = {
    (1990, "New York"): 134.602333, (1990, "strong tea"): 65.526567, (1990, "black coffee"): 50.707404,
    (1990, "black tea"): 3.517457, (1990, "strong coffee"): 3.517457, (2000, "The end"): 27.725887, (2000, "strong tea"): 27.725887,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("small"))
    spark.createDataFrame([*RECORDS, BROKEN, BROKEN], NGRAM_RECORDS).write.parquet(os.path.join(path, "ngram_records.parquet"))
    spark.createDataFrame([("en", 1, "the"), ("en", 2, "of")], STOPWORD_LINES).write.parquet(os.path.join(path, "stopword_lines.parquet"))
    return path


def _scored(keep=lambda decade, pair: True) -> list[tuple]:
    return [(decade, pair, score) for (decade, pair), score in SCORES.items() if keep(decade, pair)]


EXPECTED = {
    corpus.dedupe_corpus_records: [*RECORDS, BROKEN],
    # 11 records, one of them repeated; two can't be read and one holds a stop word.
    reports.parse_quality_report: [("en", 11, 10, 9, 2, 8, 120)],
    reports.stopword_hits: [("en", "of", 0, 0), ("en", "the", 1, 500)],
    reports.stopword_share_report: [("en", 1990, 600, 100, 0.833333), ("en", 2000, 20, 20, 0.0)],
    reports.corpus_profile: [("en", 1990, 6, 5, 3, 3, 100), ("en", 2000, 2, 2, 2, 2, 20)],
    # "The" and "end" are new; "New", "York", "black" and "coffee" are gone.
    reports.vocabulary_turnover: [("en", 2000, 4, 2, 4)],
    trends.emerging_pairs: [("en", 2000, 1, "The", "end", 27.725887)],
    trends.rank_changes: [("en", 2000, "strong", "tea", 2, 2, 0)],
    trends.pair_score_history: [
        ("en", *pair.split(), decade, score, rank)
        for (decade, pair, score), rank in zip(_scored(), (1, 2, 3, 4, 5, 1, 2))
    ],
    trends.pair_year_series: [("en", *pair.split(), year, year // 10 * 10, count) for pair, year, count in COUNTS if pair != "the tea"],
    trends.strong_pair_clusters: [
        *[("en", 1990, word, "New", 2) for word in ("New", "York")],
        *[("en", 1990, word, "black", 4) for word in ("black", "coffee", "strong", "tea")],
        *[("en", 2000, word, "The", 2) for word in ("The", "end")],
        *[("en", 2000, word, "strong", 2) for word in ("strong", "tea")],
    ],
    # Expected by chance: 40 * 40 / 100, 35 * 35 / 100, 25 * 25 / 100 and 10 * 10 / 20.
    ranking.top_attracted_pairs: [
        ("en", 1990, 1, "New", "York", 40, 16.0, 134.602333), ("en", 1990, 2, "strong", "tea", 30, 12.25, 65.526567),
        ("en", 1990, 3, "black", "coffee", 20, 6.25, 50.707404), ("en", 2000, 1, "The", "end", 10, 5.0, 27.725887),
        ("en", 2000, 2, "strong", "tea", 10, 5.0, 27.725887),
    ],
    ranking.significant_pairs: [("en", decade, *pair.split(), score) for decade, pair, score in _scored() if score > 10],
    ranking.top_partners_per_word: [
        ("en", 1990, "New", 1, "York", 40, 134.602333), ("en", 1990, "black", 1, "coffee", 20, 50.707404),
        ("en", 1990, "black", 2, "tea", 5, 3.517457), ("en", 1990, "strong", 1, "tea", 30, 65.526567),
        ("en", 1990, "strong", 2, "coffee", 5, 3.517457), ("en", 2000, "The", 1, "end", 10, 27.725887),
        ("en", 2000, "strong", 1, "tea", 10, 27.725887),
    ],
    ranking.top_pairs_whole_span: [
        ("en", 1, "New", "York", 40, 40, 40, 120, 152.7634), ("en", 2, "strong", "tea", 40, 45, 45, 120, 90.640785),
        ("en", 3, "The", "end", 10, 10, 10, 120, 68.840636), ("en", 4, "black", "coffee", 20, 25, 25, 120, 58.621007),
        ("en", 5, "black", "tea", 5, 25, 45, 120, 4.435453), ("en", 6, "strong", "coffee", 5, 45, 25, 120, 4.435453),
    ],
    # "strong tea" has 30 of its 40 uses in a decade with five sixths of all pairs: less than its share.
    usage.distinctive_pairs: [
        ("en", 1990, 1, "New", "York", 40, 40, 100, 18.161067), ("en", 1990, 2, "black", "coffee", 20, 20, 100, 8.054205),
        ("en", 1990, 3, "black", "tea", 5, 5, 100, 1.866201), ("en", 1990, 4, "strong", "coffee", 5, 5, 100, 1.866201),
        ("en", 2000, 1, "The", "end", 10, 10, 20, 41.114749), ("en", 2000, 2, "strong", "tea", 10, 40, 20, 2.864653),
    ],
    # Only "strong" and "tea" have company in both decades, and it is the same.
    usage.word_usage_shift: [("en", 2000, "strong", 1, 1, 1, 1.0), ("en", 2000, "tea", 1, 1, 1, 1.0)],
}


def _rounded(rows) -> list[tuple]:
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(spark, folder, job):
    assert _rounded(job(spark, folder).collect()) == _rounded(EXPECTED[job])


def test_min_count_drops_rare_pairs_but_counts_them(spark, folder):
    found = ranking.top_pairs_min_count(spark, folder, min_count=20).collect()
    assert _rounded(found) == [
        ("en", 1990, 1, "New", "York", 40, 40, 40, 100, 134.602333), ("en", 1990, 2, "strong", "tea", 30, 35, 35, 100, 65.526567),
        ("en", 1990, 3, "black", "coffee", 20, 25, 25, 100, 50.707404),
    ]


def test_score_trend_is_the_slope_per_year(spark):
    rows = [("en", "a", "b", 1990, 10.0), ("en", "a", "b", 2000, 20.0), ("en", "a", "b", 2010, 60.0), ("en", "a", "c", 1990, 1.0)]
    found = T.score_trend(spark.createDataFrame(rows, "lang string, w1 string, w2 string, decade int, llr double"))
    assert _rounded(found.collect()) == [("en", "a", "b", 3, 1990, 2010, 2.5)]
