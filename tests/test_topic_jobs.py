"""Tests for topic-fitting jobs: exact corpus statistics against SQL, and model invariants."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import assert_same_table, to_pandas, run_sql
from topicmill.operators.lda.training import fit_topics
from topicmill.plans import diagnostics, inputs_sql, runs, runs_sql

GLOB_FILTERED_SQL = (
    "(FROM articles WHERE journal GLOB '[A-J]*' AND file_name GLOB '*.txt')"
)
DISTINCT_LINES_SQL = "(SELECT DISTINCT * RENAME (line AS text) FROM article_lines)"


def reference_vocabulary(documents, stop_list, data_dir):
    sql = f"""
        WITH {inputs_sql.STOP_LISTS}, {inputs_sql.ARTICLES}, {inputs_sql.RECORDS},
        {inputs_sql.counts("counted", documents, stop_list)},
        {inputs_sql.vocabulary("terms", "counted", documents)}
        SELECT *, (SELECT count(*) FROM {documents}) AS n_docs FROM terms ORDER BY term_id"""
    return run_sql(sql, data_dir).to_pandas()


def assert_well_formed(rows, k, n_terms):
    assert sorted(set(rows.topic)) == list(range(k))
    for _, topic in rows.sort_values("rank").groupby("topic"):
        assert list(topic["rank"]) == list(range(1, min(10, n_terms) + 1))
        assert topic.term.is_unique and topic.weight.is_monotonic_decreasing
        assert topic.weight.min() > 0 and topic.weight.sum() <= 1 + 1e-9


def test_requested_runs_are_fitted_once_and_rejections_have_reasons(
    spark, awkward_dir, tmp_path, monkeypatch
):
    first_result = runs.requested_run_topics(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    rows = first_result.to_pandas()
    checks = (
        run_sql(runs_sql.REQUESTED_RUN_CHECKS, awkward_dir)
        .to_pandas()
        .set_index("run_id")
    )
    assert set(rows.run_id) == set(checks.index[checks.status == "ok"])
    for run_id, run_rows in rows.groupby("run_id"):
        assert_well_formed(
            run_rows, 3 if run_id == 0 else 2, int(checks.n_terms[run_id])
        )
        sizes = checks.n_docs[run_id], checks.n_terms[run_id]
        assert set(zip(run_rows.n_docs, run_rows.n_terms)) == {sizes}
    assert (rows.avg_log_likelihood.isna() == (rows.algorithm == "online")).all()
    rejected_runs = to_pandas(spark.read.parquet(f"{tmp_path}/refused"))
    assert sorted(rejected_runs.dropna().run_id) == sorted(
        checks.index[checks.status != "ok"]
    )

    (tmp_path / "runs" / "run_id=0" / "_manifest.json").unlink()
    calls, fit_topics = [], runs.fit_topics
    monkeypatch.setattr(
        runs, "fit_topics", lambda *args: calls.append(args) or fit_topics(*args)
    )
    assert_same_table(
        runs.requested_run_topics(spark, awkward_dir, str(tmp_path)), first_result
    )
    assert len(calls) == 1


def test_no_requested_runs_returns_empty_result(spark, empty_dir):
    assert runs.requested_run_topics(spark, empty_dir).isEmpty()


def test_some_topics_are_stable_across_seeds(spark, small_dir):
    rows = to_pandas(diagnostics.topic_stability(spark, small_dir, n_refits=2))
    assert sorted(rows.topic) == list(range(20))
    assert ((0 < rows.min_cosine) & (rows.min_cosine < rows.mean_cosine)).all()
    assert 0.8 < rows.min_cosine.max() < 1


def test_cosine_similarities_match_fitted_weights(spark, awkward_dir, monkeypatch):
    weights = {}

    def fit_and_record_weights(corpus, lda):
        fit = fit_topics(corpus, lda)
        weights[lda.algorithm] = fit.model.term_weights.values
        return fit

    monkeypatch.setattr(diagnostics, "fit_topics", fit_and_record_weights)
    rows = to_pandas(diagnostics.match_em_online_topics(spark, awkward_dir))
    em, online = (
        w / np.linalg.norm(w, axis=0) for w in (weights["em"], weights["online"])
    )
    assert np.allclose(rows.cosine, (em.T @ online)[rows.em_topic, rows.online_topic])
