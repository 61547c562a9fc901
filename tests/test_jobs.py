"""Saving jobs: resuming, run layout, ingest reruns, language choice, sketches and streams."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pairscore.plans import corpus, counting, outputs, ranking, reports, sketches
from pairscore.sources import storage
from pairscore.sources.tables import read_table
from pairscore.streaming import jobs as streaming


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restartable_resumes_after_a_stop(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    first = _sorted(outputs.restartable_top_pairs(spark, small_dir, state_dir=state))
    assert first == _sorted(ranking.top_pairs(spark, small_dir, out_dir=str(tmp_path / "plain")))
    # A stop during the fourth stage leaves a partial attempt (no commit marker)
    # that is newer than the committed one; the next run must not read it.
    (inputs,) = os.listdir(state)
    partial = storage.new_attempt(f"{state}/{inputs}/scored")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "w") as handle:
        handle.write("partial")
    again = _sorted(outputs.restartable_top_pairs(spark, small_dir, state_dir=state))
    assert again == first


def test_restartable_rebuilds_from_the_first_missing_stage(spark, small_dir, tmp_path):
    state = tmp_path / "state"
    outputs.restartable_top_pairs(spark, small_dir, state_dir=str(state))
    resumed = tmp_path / "resumed"
    (inputs,) = os.listdir(state)
    # Keep the first two stages only, as if the job stopped after them.
    for name in ("counts", "with_c1"):
        shutil.copytree(state / inputs / name, resumed / inputs / name)
    result = _sorted(outputs.restartable_top_pairs(spark, small_dir, state_dir=str(resumed)))
    assert result == _sorted(outputs.restartable_top_pairs(spark, small_dir, state_dir=str(state)))
    for name in outputs.STAGE_NAMES:
        assert storage.latest_complete(spark, str(resumed / inputs / name)) is not None


def test_restartable_starts_afresh_when_its_input_changed(spark, small_dir, tmp_path):
    folder, state = tmp_path / "data", str(tmp_path / "state")
    folder.mkdir()
    lines = spark.createDataFrame([("en", 1, "the")], "lang string, line_no int, line string")
    lines.write.parquet(str(folder / "stopword_lines.parquet"))
    records = spark.createDataFrame([("en", 1, "red wine\t1994\t3\t1")], "lang string, key long, value string")
    records.write.parquet(str(folder / "ngram_records.parquet"))
    assert [r.c12 for r in outputs.restartable_top_pairs(spark, str(folder), state_dir=state).select("c12").collect()] == [3]
    records.write.mode("append").parquet(str(folder / "ngram_records.parquet"))
    assert [r.c12 for r in outputs.restartable_top_pairs(spark, str(folder), state_dir=state).select("c12").collect()] == [6]


def test_run_layout_keeps_runs_apart(spark, small_dir, tmp_path):
    base = str(tmp_path / "runs")
    first = _sorted(outputs.run_output_layout(spark, small_dir, base_dir=base, run_id="run-a"))
    second = _sorted(outputs.run_output_layout(spark, small_dir, base_dir=base, run_id="run-b"))
    assert first == second
    for lang in ("en", "he"):
        runs = sorted(os.listdir(os.path.join(base, lang)))
        assert runs == ["run-a", "run-b"]
        stages = sorted(os.listdir(os.path.join(base, lang, "run-a")))
        assert stages == ["counts", "scored", "top", "with_c1", "with_c2"]


def test_ingest_rerun_replaces(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = outputs.ingest_corpus(spark, small_dir, out_dir=out)
    n = first.count()
    again = outputs.ingest_corpus(spark, small_dir, out_dir=out)
    assert again.count() == n
    rejected = outputs.read_ingested(spark, out, "rejected").count()
    assert n + rejected == read_table(spark, small_dir, "ngram_records").count()


def test_counts_job_keeps_the_report_apart(spark, small_dir, tmp_path):
    out = tmp_path / "counts_job"
    rows = outputs.counts_job(spark, small_dir, out_dir=str(out))
    assert _sorted(rows) == _sorted(counting.tagged_counts(spark, small_dir))
    langs = sorted(p for p in os.listdir(out / "counts") if p.startswith("lang="))
    assert langs == ["lang=en", "lang=he"]
    assert (out / "reports" / "count_volume" / "_SUCCESS").exists()


def test_ranked_report_files_are_ordered(spark, small_dir, tmp_path):
    out = tmp_path / "report"
    rows = outputs.ranked_report(spark, small_dir, out_dir=str(out)).collect()
    for lang in ("en", "he"):
        files = [f for f in os.listdir(out / "report" / f"lang={lang}") if f.startswith("part-")]
        assert len(files) == 1
        mine = sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["line_no"])
        keys = [(r["decade"], r["rank"]) for r in mine]
        assert keys == sorted(keys)


def test_multilang_checks_its_languages(spark, small_dir, tmp_path):
    only_he = ranking.top_pairs_multilang(spark, small_dir, langs=("he",), out_dir=str(tmp_path / "he"))
    both = ranking.top_pairs(spark, small_dir, out_dir=str(tmp_path / "both"))
    assert _sorted(only_he) == _sorted(both.filter(F.col("lang") == "he"))
    with pytest.raises(ValueError):
        ranking.top_pairs_multilang(spark, small_dir, langs=("he", "xx"), out_dir=str(tmp_path / "xx"))


def test_sketches_stay_within_their_bounds(spark, small_dir):
    exact = {(r["lang"], r["decade"]): r for r in reports.corpus_profile(spark, small_dir).collect()}
    for r in sketches.approx_vocabulary_size(spark, small_dir).collect():
        e = exact[(r["lang"], r["decade"])]
        assert abs(r["est_first_words"] - e["first_words"]) <= 0.05 * e["first_words"]
        assert abs(r["est_second_words"] - e["second_words"]) <= 0.05 * e["second_words"]
        assert abs(r["est_pairs"] - e["distinct_pairs"]) <= 0.05 * e["distinct_pairs"]
    scores = {}
    for r in counting.llr_score(spark, small_dir).collect():
        scores.setdefault((r["lang"], r["decade"]), []).append(r["llr"])
    for r in sketches.approx_llr_quantiles(spark, small_dir).collect():
        values = sorted(scores[(r["lang"], r["decade"])])
        m = len(values)
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            target = math.ceil(q * m)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * m


def test_sketched_top_pairs_overlap_the_exact_ones(spark, small_dir):
    approx = sketches.approx_top_pairs(spark, small_dir)
    scored = counting.llr_score(spark, small_dir).select("lang", "decade", "w1", "w2")
    assert approx.select("lang", "decade", "w1", "w2").subtract(scored).count() == 0
    exact = ranking.top_pairs(spark, small_dir).select("lang", "decade", "w1", "w2")
    shared = approx.select("lang", "decade", "w1", "w2").intersect(exact).count()
    assert shared >= 0.9 * exact.count()


def _split_corpus(spark, small_dir, folder, parts):
    """A data folder whose corpus table is ``parts`` files, for streaming in steps."""
    records = read_table(spark, small_dir, "ngram_records").orderBy("lang", "key", "value")
    table = os.path.join(folder, "ngram_records.parquet")
    records.repartition(parts).write.parquet(table)
    read_table(spark, small_dir, "stopword_lines").write.parquet(os.path.join(folder, "stopword_lines.parquet"))
    return sorted(f for f in os.listdir(table) if f.startswith("part-"))


def test_streams_match_batch_for_any_batching(spark, small_dir, tmp_path):
    folder = str(tmp_path / "data")
    _split_corpus(spark, small_dir, folder, 4)
    batch_counts = _sorted(counting.tagged_counts(spark, folder))
    batch_top = _sorted(ranking.top_pairs(spark, folder, out_dir=str(tmp_path / "top")))
    batch_quality = _sorted(reports.parse_quality_report(spark, folder))
    for per_trigger in (1, 3):
        out = tmp_path / f"s{per_trigger}"
        assert _sorted(streaming.streaming_tagged_counts(spark, folder, str(out / "c"), per_trigger)) == batch_counts
        assert _sorted(streaming.streaming_top_pairs(spark, folder, str(out / "t"), per_trigger)) == batch_top
        assert _sorted(streaming.streaming_parse_quality(spark, folder, str(out / "q"), per_trigger)) == batch_quality


def test_stream_restart_counts_each_file_once(spark, small_dir, tmp_path):
    folder = str(tmp_path / "data")
    table = os.path.join(folder, "ngram_records.parquet")
    parts = _split_corpus(spark, small_dir, folder, 4)
    held = tmp_path / "held"
    held.mkdir()
    for name in parts[2:]:
        shutil.move(os.path.join(table, name), held / name)
    out = str(tmp_path / "stream")
    streaming.streaming_tagged_counts(spark, folder, out)
    streaming.streaming_ingest_corpus(spark, folder, out + "-ingest")
    for name in parts[2:]:
        shutil.move(held / name, os.path.join(table, name))
    resumed = _sorted(streaming.streaming_tagged_counts(spark, folder, out))
    assert resumed == _sorted(counting.tagged_counts(spark, folder))
    ingested = streaming.streaming_ingest_corpus(spark, folder, out + "-ingest")
    assert _sorted(ingested) == _sorted(corpus.parse_records(spark, folder))


def test_stream_snapshots_keep_the_table_exact(spark, small_dir, tmp_path):
    folder = str(tmp_path / "data")
    _split_corpus(spark, small_dir, folder, 5)
    out = str(tmp_path / "snap")
    got = _sorted(streaming.streaming_tagged_counts(spark, folder, out, max_files_per_trigger=1, snapshot_every=2))
    assert got == _sorted(counting.tagged_counts(spark, folder))
    assert os.path.isdir(os.path.join(out, "snapshots"))


def test_restarting_from_a_runs_saved_stages_gives_the_flagship(spark, small_dir, tmp_path):
    from pairscore.plans import saved_stages
    from pairscore.sources.stages import read_stage_text

    base = str(tmp_path / "runs")
    outputs.run_output_layout(spark, small_dir, base_dir=base, run_id="run-a")
    lines = read_stage_text(spark, base)
    flagship = ranking.top_pairs(spark, small_dir, out_dir=str(tmp_path / "top"))
    from_counts = saved_stages.top_pairs_from_counts(spark, small_dir, lines=lines)
    assert _sorted(from_counts) == _sorted(flagship)
    top_only = saved_stages.top_k_job(spark, small_dir, out_dir=str(tmp_path / "k"), lines=lines)
    want = flagship.select("lang", "decade", "rank", "w1", "w2")
    assert _sorted(top_only.select("lang", "decade", "rank", "w1", "w2")) == _sorted(want)
    with_c1 = saved_stages.join_first_word_job(spark, small_dir, out_dir=str(tmp_path / "c1"), lines=lines)
    assert with_c1.count() == counting.pair_counts(spark, small_dir).count()


def test_empty_corpus_gives_empty_results(spark, small_dir, tmp_path):
    from pairscore.sources.tables import NGRAM_RECORDS

    folder = str(tmp_path / "empty")
    spark.createDataFrame([], NGRAM_RECORDS).write.parquet(os.path.join(folder, "ngram_records.parquet"))
    read_table(spark, small_dir, "stopword_lines").write.parquet(os.path.join(folder, "stopword_lines.parquet"))
    assert ranking.top_pairs(spark, folder, out_dir=str(tmp_path / "top")).count() == 0
    assert counting.tagged_counts(spark, folder).count() == 0
    assert reports.parse_quality_report(spark, folder).count() == 0
    assert reports.corpus_profile(spark, folder).count() == 0
    assert sketches.approx_top_pairs(spark, folder).count() == 0
    assert streaming.streaming_top_pairs(spark, folder, str(tmp_path / "stream")).count() == 0


def test_saving_jobs_give_empty_results_without_usable_rows(spark, small_dir, tmp_path):
    from pairscore.plans import saved_stages
    from pairscore.sources.tables import NGRAM_RECORDS, STAGE_LINES

    folder = str(tmp_path / "unusable")
    # Made-up corpus of which no record can be parsed.
    spark.createDataFrame([("en", 1, "no numbers")], NGRAM_RECORDS).write.parquet(os.path.join(folder, "ngram_records.parquet"))
    read_table(spark, small_dir, "stopword_lines").write.parquet(os.path.join(folder, "stopword_lines.parquet"))
    spark.createDataFrame([], STAGE_LINES).write.parquet(os.path.join(folder, "stage_lines.parquet"))
    ingested = str(tmp_path / "ingested")
    assert outputs.ingest_corpus(spark, folder, out_dir=ingested).count() == 0
    assert outputs.read_ingested(spark, ingested, "rejected").collect() == [("en", 1, "no numbers")]
    assert streaming.streaming_ingest_corpus(spark, folder, str(tmp_path / "stream")).count() == 0
    assert outputs.restartable_top_pairs(spark, folder, state_dir=str(tmp_path / "state")).count() == 0
    assert outputs.run_output_layout(spark, folder, base_dir=str(tmp_path / "runs")).count() == 0
    assert saved_stages.top_pairs_from_counts(spark, folder).count() == 0
    assert saved_stages.join_first_word_job(spark, folder, out_dir=str(tmp_path / "c1")).count() == 0


def test_ingest_keeps_a_numeric_language_label_and_needs_no_rejects(spark, tmp_path):
    from pairscore.sources.tables import NGRAM_RECORDS

    folder, out = str(tmp_path / "numeric"), str(tmp_path / "ingested")
    spark.createDataFrame([("1", 7, "strong tea\t1994\t5")], NGRAM_RECORDS).write.parquet(os.path.join(folder, "ngram_records.parquet"))
    assert outputs.ingest_corpus(spark, folder, out_dir=out).collect() == [("1", 7, "strong", "tea", 1994, 5)]
    assert outputs.read_ingested(spark, out, "rejected").count() == 0


def test_a_new_run_leaves_earlier_run_files_untouched(spark, small_dir, tmp_path):
    base = tmp_path / "runs"
    outputs.run_output_layout(spark, small_dir, base_dir=str(base), run_id="run-a")

    def snapshot():
        files = sorted(p for p in base.rglob("*") if p.is_file() and p.parent.parent.name == "run-a")
        return {str(p): p.read_bytes() for p in files}

    before = snapshot()
    outputs.run_output_layout(spark, small_dir, base_dir=str(base), run_id="run-b")
    assert before and snapshot() == before


def test_language_runs_union_to_the_flagship(spark, small_dir, tmp_path):
    he = ranking.top_pairs_multilang(spark, small_dir, langs=("he",), out_dir=str(tmp_path / "he"))
    en = ranking.top_pairs_multilang(spark, small_dir, langs=("en",), out_dir=str(tmp_path / "en"))
    both = ranking.top_pairs(spark, small_dir, out_dir=str(tmp_path / "both"))
    assert _sorted(he.unionByName(en)) == _sorted(both)
