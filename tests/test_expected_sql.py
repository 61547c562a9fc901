"""Every job with expected-result SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

import oracle
from pairscore.plans import corpus, counting, deliveries, outputs, ranking, reports, saved_stages, text_sources, trends, usage
from pairscore.streaming import jobs as streaming

CASES = [
    (corpus.parse_records, corpus.PARSED_RECORDS_SQL),
    (corpus.parse_records_keyed, corpus.PARSED_RECORDS_KEYED_SQL),
    (corpus.rejected_records, corpus.REJECTED_RECORDS_SQL),
    (corpus.dedupe_corpus_records, corpus.DEDUPE_CORPUS_RECORDS_SQL),
    (corpus.valid_records, corpus.VALID_RECORDS_SQL),
    (corpus.stopword_table, corpus.STOPWORD_TABLE_SQL),
    (corpus.stopword_filter, corpus.STOPWORD_FILTER_SQL),
    (corpus.decade_bucket, corpus.DECADE_BUCKET_SQL),
    (corpus.text_to_bigrams, corpus.TEXT_TO_BIGRAMS_SQL),
    (counting.pair_counts, counting.PAIR_COUNTS_SQL),
    (counting.first_word_counts, counting.FIRST_WORD_COUNTS_SQL),
    (counting.second_word_counts, counting.SECOND_WORD_COUNTS_SQL),
    (counting.decade_totals, counting.DECADE_TOTALS_SQL),
    (counting.tagged_counts, counting.TAGGED_COUNTS_SQL),
    (counting.join_first_word, counting.JOIN_FIRST_WORD_SQL),
    (counting.join_second_word, counting.JOIN_SECOND_WORD_SQL),
    (counting.join_decade_total, counting.JOIN_DECADE_TOTAL_SQL),
    (counting.contingency_table, counting.CONTINGENCY_TABLE_SQL),
    (counting.expected_cells, counting.EXPECTED_CELLS_SQL),
    (counting.llr_score, counting.LLR_SCORE_SQL),
    (ranking.top_pairs, ranking.TOP_PAIRS_SQL),
    (ranking.top_pairs_multilang, ranking.TOP_PAIRS_MULTILANG_SQL),
    (ranking.top_pairs_typed, ranking.TOP_PAIRS_TYPED_SQL),
    (ranking.top_pairs_from_documents, ranking.TOP_PAIRS_FROM_DOCUMENTS_SQL),
    (ranking.top_pairs_whole_span, ranking.TOP_PAIRS_WHOLE_SPAN_SQL),
    (ranking.top_pairs_min_count, ranking.TOP_PAIRS_MIN_COUNT_SQL),
    (ranking.top_k_per_decade, ranking.TOP_K_PER_DECADE_SQL),
    (ranking.top_attracted_pairs, ranking.TOP_ATTRACTED_PAIRS_SQL),
    (ranking.significant_pairs, ranking.SIGNIFICANT_PAIRS_SQL),
    (ranking.top_partners_per_word, ranking.TOP_PARTNERS_PER_WORD_SQL),
    (saved_stages.read_tagged_counts, saved_stages.READ_TAGGED_COUNTS_SQL),
    (saved_stages.read_with_c1_lines, saved_stages.READ_WITH_C1_LINES_SQL),
    (saved_stages.read_with_c2_lines, saved_stages.READ_WITH_C2_LINES_SQL),
    (saved_stages.read_scored_lines, saved_stages.READ_SCORED_LINES_SQL),
    (saved_stages.join_first_word_job, saved_stages.JOIN_FIRST_WORD_JOB_SQL),
    (saved_stages.join_second_word_job, saved_stages.JOIN_SECOND_WORD_JOB_SQL),
    (saved_stages.score_job, saved_stages.SCORE_JOB_SQL),
    (saved_stages.top_k_job, saved_stages.TOP_K_JOB_SQL),
    (saved_stages.top_pairs_from_counts, saved_stages.TOP_PAIRS_FROM_COUNTS_SQL),
    (saved_stages.total_coverage_report, saved_stages.TOTAL_COVERAGE_REPORT_SQL),
    (outputs.count_volume_report, outputs.COUNT_VOLUME_REPORT_SQL),
    (outputs.counts_job, outputs.COUNTS_JOB_SQL),
    (outputs.write_stage_tsv, outputs.WRITE_STAGE_TSV_SQL),
    (outputs.ranked_report, outputs.RANKED_REPORT_SQL),
    (outputs.run_output_layout, outputs.RUN_OUTPUT_LAYOUT_SQL),
    (outputs.restartable_top_pairs, outputs.RESTARTABLE_TOP_PAIRS_SQL),
    (outputs.ingest_corpus, outputs.INGEST_CORPUS_SQL),
    (reports.parse_quality_report, reports.PARSE_QUALITY_REPORT_SQL),
    (reports.stopword_hits, reports.STOPWORD_HITS_SQL),
    (reports.stopword_share_report, reports.STOPWORD_SHARE_REPORT_SQL),
    (reports.corpus_profile, reports.CORPUS_PROFILE_SQL),
    (trends.emerging_pairs, trends.EMERGING_PAIRS_SQL),
    (trends.rank_changes, trends.RANK_CHANGES_SQL),
    (trends.pair_score_history, trends.PAIR_SCORE_HISTORY_SQL),
    (trends.strong_pair_clusters, trends.STRONG_PAIR_CLUSTERS_SQL),
    (trends.pair_year_series, trends.PAIR_YEAR_SERIES_SQL),
    (trends.pair_score_trend, trends.PAIR_SCORE_TREND_SQL),
    (reports.vocabulary_turnover, reports.VOCABULARY_TURNOVER_SQL),
    (deliveries.add_corpus_delivery, deliveries.ADD_CORPUS_DELIVERY_SQL),
    (text_sources.top_pairs_by_source, text_sources.TOP_PAIRS_BY_SOURCE_SQL),
    (text_sources.pair_concordance, text_sources.PAIR_CONCORDANCE_SQL),
    (usage.distinctive_pairs, usage.DISTINCTIVE_PAIRS_SQL),
    (usage.word_usage_shift, usage.WORD_USAGE_SHIFT_SQL),
    (usage.similar_words, usage.SIMILAR_WORDS_SQL),
    (usage.fixed_expressions, usage.FIXED_EXPRESSIONS_SQL),
    (usage.pair_dispersion, usage.PAIR_DISPERSION_SQL),
    (saved_stages.audit_saved_counts, saved_stages.AUDIT_SAVED_COUNTS_SQL),
    (streaming.streaming_ingest_corpus, corpus.PARSED_RECORDS_SQL),
    (streaming.streaming_parse_quality, reports.PARSE_QUALITY_REPORT_SQL),
    (streaming.streaming_tagged_counts, counting.TAGGED_COUNTS_SQL),
    (streaming.streaming_top_pairs, ranking.TOP_PAIRS_SQL),
]

# The smallest scale, and a copy with nulls, repeated rows and repeated keys.
SCALES = ["sf0.001", "odd"]


def _folder(data_root: str, scale: str) -> str:
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_expected_sql(spark, data_root, scale, job, sql):
    folder = _folder(data_root, scale)
    ok, detail = oracle.compare(job(spark, folder), sql, folder)
    assert ok, detail
