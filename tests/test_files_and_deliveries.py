"""Corpora from files, corpora that grow, and pairs traced back to their texts."""

from __future__ import annotations

import os

import pytest

from pairscore.operators import records as P
from pairscore.plans import counting, deliveries, outputs, ranking, saved_stages, sketches, text_sources
from pairscore.sources import storage
from pairscore.sources.corpus import INT_WRITABLE, LONG_WRITABLE, TEXT
from pairscore.sources.stages import read_stage_text
from pairscore.sources.tables import DOCUMENTS, NGRAM_RECORDS, STOPWORD_LINES, YEARLY_BIGRAMS

TOP = [("en", 1990, 1, "black", "tea", 30, 30, 30, 40), ("en", 1990, 2, "green", "tree", 10, 10, 10, 40)]


def _sequence_file(spark, path: str, key_class: str, rows: list[tuple]) -> None:
    output = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
    spark.sparkContext.parallelize(rows, 1).saveAsNewAPIHadoopFile(path, output, keyClass=key_class, valueClass=TEXT)


def test_top_pairs_from_files(spark, tmp_path):
    corpus, stop = str(tmp_path / "corpus"), tmp_path / "stop.txt"
    _sequence_file(spark, f"{corpus}/a", INT_WRITABLE, [(1, "black tea\t1994\t30"), (1990, "the tea\t1994\t9")])
    _sequence_file(spark, f"{corpus}/b", LONG_WRITABLE, [(3_000_000_000, "green tree\t1999\t10")])
    stop.write_text("# articles\n the\n", encoding="utf-8")
    found = ranking.top_pairs_from_files(spark, {"en": corpus}, {"en": str(stop)}, out_dir=str(tmp_path / "out"))
    assert sorted(tuple(r)[:9] for r in found.collect()) == TOP
    report = tmp_path / "out" / "report" / "lang=en"
    lines = [line.split("\t")[2:4] for f in os.listdir(report) if f.startswith("part") for line in (report / f).read_text().splitlines()]
    assert lines == [["black", "tea"], ["green", "tree"]]


def test_missing_files_raise(spark, tmp_path):
    stop = tmp_path / "stop.txt"
    stop.write_text("", encoding="utf-8")
    _sequence_file(spark, str(tmp_path / "en"), INT_WRITABLE, [(1, "black tea\t1994\t30")])
    files, lists = {"en": str(tmp_path / "en")}, {"en": str(stop)}
    for corpus, stop_lists in ((files, {}), ({}, lists), (files, {"en": "no-such-list"}), ({"en": "no-such-corpus"}, lists)):
        with pytest.raises(Exception):
            ranking.top_pairs_from_files(spark, corpus, stop_lists)


@pytest.fixture
def growing(spark, tmp_path) -> str:
    folder = str(tmp_path / "data")
    records = [("en", 1, "black tea\t1994\t30"), ("en", 2, "green tree\t1999\t10"), ("en", 3, "unreadable")]
    delivered = [
        ("en", "green", "tree", 1991, 50, None), ("en", "old", "oak", 1992, 5, 1), ("en", "the", "oak", 1992, 500, 1),
        ("en", None, "oak", 1992, 5, 1), ("en", "old", "oak", 2100, 5, None), ("en", "old", "oak", 1992, 0, 1),
    ]
    for name, rows, schema in (
        ("ngram_records", records, NGRAM_RECORDS), ("yearly_bigrams", delivered, YEARLY_BIGRAMS), ("stopword_lines", [("en", 1, "the")], STOPWORD_LINES),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_a_delivery_is_added_once(spark, growing, tmp_path):
    table = str(tmp_path / "table")
    expected = [
        ("en", 1990, 1, "green", "tree", 60, 60, 60, 95, 2), ("en", 1990, 2, "black", "tea", 30, 30, 30, 95, 1),
        ("en", 1990, 3, "old", "oak", 5, 5, 5, 95, None),
    ]
    for _ in range(2):
        found = deliveries.add_corpus_delivery(spark, growing, table).drop("llr").collect()
        assert sorted(map(tuple, found), key=repr) == expected
    folders = deliveries.deliveries(spark, table)
    assert len(folders) == 2
    rejected = deliveries.read_deliveries(spark, list(folders.values()), "rejected")
    assert rejected.count() == 4 and rejected.filter("w2 = 'oak'").count() == 3
    # A later delivery without a usable row changes no rank.
    deliveries.add_delivery(spark, table, "empty", spark.createDataFrame([("en", "a", None, 1990, 1, 1)], YEARLY_BIGRAMS))
    again = deliveries.ranking_after(spark, table, "empty", spark.createDataFrame([("en", 1, "the")], STOPWORD_LINES)).collect()
    assert len(again) == 3 and all(r["rank"] == r["previous_rank"] for r in again)


def test_a_stopped_delivery_adds_nothing(spark, growing, tmp_path):
    table = str(tmp_path / "table")
    stopped = storage.new_attempt(f"{table}/late")
    spark.range(1).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert deliveries.deliveries(spark, table) == {}
    bigrams = spark.read.parquet(f"{growing}/yearly_bigrams.parquet")
    assert deliveries.add_delivery(spark, table, "late", bigrams)
    assert not deliveries.add_delivery(spark, table, "late", bigrams)
    assert deliveries.read_deliveries(spark, list(deliveries.deliveries(spark, table).values())).count() == 3


def test_concordance_shows_every_occurrence(spark, tmp_path):
    long = " ".join(["x"] * 150)
    docs = [(1, "one go go go on the end", "en", "s", 1), (2, "go go", "en", None, 1), (3, None, "en", "s", 1), (4, "", "en", "s", 1), (5, long, "en", "t", 1)]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    found = text_sources.pair_concordance(spark, str(tmp_path), width=2).collect()
    assert sorted((r.position, r.before, r.w1, r.w2, r.after) for r in found if r.doc_id == 1) == [
        (1, "", "one", "go", "go go"), (2, "one", "go", "go", "go on"), (3, "one go", "go", "go", "on the"), (4, "go go", "go", "on", "the end"),
    ]
    repeated = sorted((r.position, r.before, r.after) for r in found if r.doc_id == 5)
    assert repeated == [(k, " ".join("x" * min(k - 1, 2)), " ".join("x" * min(149 - k, 2))) for k in range(1, 150)]
    assert {r.doc_id for r in found} == {1, 5}
    counts = {(r.source, r.w1, r.w2): r.c12 for r in text_sources.top_pairs_by_source(spark, str(tmp_path)).collect()}
    assert sum(counts.values()) == len(found) and counts["s", "go", "go"] == 2


def test_saved_counts_of_a_run_add_up(spark, small_dir, tmp_path):
    outputs.run_output_layout(spark, small_dir, base_dir=str(tmp_path), run_id="run-a")
    assert saved_stages.audit_saved_counts(spark, small_dir, lines=read_stage_text(spark, str(tmp_path))).count() == 0


def test_frequent_pairs_hold_their_bound(spark, small_dir):
    from pairscore.operators.sketches import frequent_pairs
    from pairscore.plans import inputs

    size = 50
    totals = {(r.lang, r.decade): r.n for r in counting.decade_totals(spark, small_dir).collect()}
    kept = inputs.kept_corpus(spark, small_dir).coalesce(1)
    found = {tuple(r)[:4]: r.c12 for r in frequent_pairs(kept, size).collect()}
    assert len(found) <= size * len(totals)
    for r in counting.pair_counts(spark, small_dir).collect():
        assert 0 <= r.c12 - found.get(tuple(r)[:4], 0) <= totals[r.lang, r.decade] / size
    columns = ["lang", "decade", "rank", "w1", "w2", "c12"]
    exact = ranking.top_pairs(spark, small_dir).select(columns).collect()
    assert sorted(sketches.approx_top_pairs(spark, small_dir).select(columns).collect()) == sorted(exact)


def test_record_ends_and_long_runs_of_blanks(spark):
    # Made-up values with odd ends.
    blanks = " " * 1_000_000
    values = {
        f"strong tea\t1994\t5{blanks}": 5, f"{blanks}strong{blanks}tea\t1994\t5": 5, f"strong tea 1994{blanks}x": None, "strong tea\t1994\t5\n": 5,
        "strong tea\t1994\t5\u2028": None, "strong tea\t1994\t5" + "\t1" * 10_000: 5, "strong tea\t1994\t5\x00": 5,
    }
    rows = spark.createDataFrame([("en", k, value) for k, value in enumerate(values)], NGRAM_RECORDS)
    found = {r.key: r.match_count for r in P.parse_records(rows).collect()}
    assert found == {k: count for k, count in enumerate(values.values()) if count}
