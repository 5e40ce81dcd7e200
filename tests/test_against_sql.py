"""Test each exact job against its reference SQL on typical, edge-case and empty tables."""

from functools import partial

import pytest

from tests.support import assert_same_table, run_sql, run_concurrently
from topicmill.errors import EmptyCorpus
from topicmill.plans import (
    associations,
    associations_sql,
    classification,
    classification_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    runs,
    runs_sql,
    stoplists,
    stoplists_sql,
    subjects,
    subjects_sql,
    tokens,
    tokens_sql,
)
from topicmill.streaming import ingest as stream_ingest
from topicmill.streaming import ingest_sql as stream_ingest_sql
from topicmill.streaming import scoring, scoring_sql, statistics, statistics_sql

EXACT_JOBS = {
    ingest.scan_delivered_lines: ingest_sql.SCAN_DELIVERED_LINES,
    ingest.assemble_articles: ingest_sql.ASSEMBLE_ARTICLES,
    ingest.article_bodies: ingest_sql.ARTICLE_BODIES,
    ingest.article_sections: ingest_sql.ARTICLE_SECTIONS,
    ingest.coded_records: ingest_sql.CODED_RECORDS,
    ingest.load_corpus: ingest_sql.LOAD_CORPUS,
    ingest.article_layout_audit: ingest_sql.ARTICLE_LAYOUT_AUDIT,
    ingest.coded_file_audit: ingest_sql.CODED_FILE_AUDIT,
    tokens.clean_text: tokens_sql.CLEAN_TEXT,
    tokens.tokenize_text: tokens_sql.TOKENIZE_TEXT,
    tokens.remove_stopwords: tokens_sql.REMOVE_STOPWORDS,
    tokens.token_funnel: tokens_sql.TOKEN_FUNNEL,
    stoplists.stopword_files: stoplists_sql.STOPWORD_FILES,
    stoplists.merged_stopwords: stoplists_sql.MERGED_STOPWORDS,
    stoplists.stopword_impact: stoplists_sql.STOPWORD_IMPACT,
    stoplists.stopword_candidates: stoplists_sql.STOPWORD_CANDIDATES,
    features.term_stats: features_sql.TERM_STATS,
    features.term_df_bounds: features_sql.TERM_DF_BOUNDS,
    features.build_vocabulary: features_sql.BUILD_VOCABULARY,
    features.unlimited_vocabulary: features_sql.UNLIMITED_VOCABULARY,
    features.journal_vocabularies: features_sql.JOURNAL_VOCABULARIES,
    features.count_vectors: features_sql.COUNT_VECTORS,
    features.active_term_counts: features_sql.ACTIVE_TERM_COUNTS,
    features.prepare_article_corpus: features_sql.PREPARE_ARTICLE_CORPUS,
    features.corpus_summary: features_sql.CORPUS_SUMMARY,
    associations.article_keywords: associations_sql.ARTICLE_KEYWORDS,
    associations.term_cooccurrence: associations_sql.TERM_COOCCURRENCE,
    associations.phrase_candidates: associations_sql.PHRASE_CANDIDATES,
    associations.term_trends: associations_sql.TERM_TRENDS,
    associations.code_marker_terms: associations_sql.CODE_MARKER_TERMS,
    runs.requested_run_checks: runs_sql.REQUESTED_RUN_CHECKS,
    subjects.code_guided_em: subjects_sql.CODE_GUIDED_EM,
    subjects.article_code_mixtures: subjects_sql.ARTICLE_CODE_MIXTURES,
    classification.classify_coded_files: classification_sql.CLASSIFY_CODED_FILES,
    classification.naive_bayes_codes: classification_sql.NAIVE_BAYES_CODES,
    classification.code_precision_recall: classification_sql.CODE_PRECISION_RECALL,
    classification.cross_validate_codes: classification_sql.CROSS_VALIDATE_CODES,
    classification.label_articles: classification_sql.LABEL_ARTICLES,
    maintenance.merge_deliveries: maintenance_sql.MERGE_DELIVERIES,
    maintenance.refresh_term_stats: maintenance_sql.REFRESH_TERM_STATS,
    maintenance.vocabulary_drift: maintenance_sql.VOCABULARY_DRIFT,
    stream_ingest.stream_article_bodies: stream_ingest_sql.STREAM_ARTICLE_BODIES,
    stream_ingest.stream_current_articles: stream_ingest_sql.STREAM_CURRENT_ARTICLES,
    statistics.stream_term_stats: statistics_sql.STREAM_TERM_STATS,
    statistics.stream_daily_intake: statistics_sql.STREAM_DAILY_INTAKE,
    scoring.stream_count_vectors: scoring_sql.STREAM_COUNT_VECTORS,
    scoring.stream_code_labels: scoring_sql.STREAM_CODE_LABELS,
}

JOBS_REQUIRING_DOCUMENTS = [
    features.prepare_article_corpus,
    classification.classify_coded_files,
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_concurrently({job: partial(job, spark, data_dir) for job in EXACT_JOBS})


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(results, data_dir, empty_dir, job):
    if data_dir == empty_dir and job in JOBS_REQUIRING_DOCUMENTS:
        with pytest.raises(EmptyCorpus, match="no documents"):
            results[job].result()
    else:
        expected = run_sql(EXACT_JOBS[job], data_dir)
        assert expected.num_rows > 0 or data_dir == empty_dir
        assert_same_table(results[job].result(), expected)
