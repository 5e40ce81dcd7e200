"""Tests that recompute the document-topic mixture reports from each job's output tables."""

import numpy as np
import pandas as pd
import pytest

from tests.support import JobResults, to_pandas, run_sql
from topicmill.plans import features_sql, mixtures


@pytest.fixture(scope="module")
def finished(spark, small_dir, tmp_path_factory):
    jobs = [
        mixtures.document_topic_mixtures,
        mixtures.top_documents_per_topic,
        mixtures.journal_topic_shares,
        mixtures.topic_trends,
        mixtures.topic_code_agreement,
        mixtures.related_abstracts,
        mixtures.score_with_saved_model,
    ]
    return JobResults(spark, small_dir, tmp_path_factory.mktemp("jobs"), jobs)


def read_mixtures(output_dir):
    rows = pd.read_parquet(output_dir / "mixtures")
    rows = rows[rows.n_tokens > 0].reset_index(drop=True)
    return rows, pd.DataFrame(np.stack(rows.shares))


def gain_over_majority_baseline(rows, data_dir):
    labeled = rows.merge(
        run_sql("SELECT doc_id, code FROM abstracts", data_dir).to_pandas().dropna()
    )
    contingency = pd.crosstab(labeled.topic, labeled.code)
    return (
        contingency.max(axis=1).sum() - contingency.sum().max()
    ) / contingency.sum().sum()


def test_dominant_topics_correlate_with_codes(finished, small_dir):
    rows = finished.rows(mixtures.document_topic_mixtures)
    output_dir = finished.folder(mixtures.document_topic_mixtures)
    sizes = run_sql(features_sql.ACTIVE_TERM_COUNTS, small_dir).to_pandas()
    dominant = rows[rows.is_main]
    assert len(rows) == 20 * len(sizes)
    assert sorted(zip(dominant.doc_id, dominant.n_tokens)) == sorted(
        zip(sizes.doc_id, sizes.n_tokens)
    )
    assert np.allclose(rows.groupby("doc_id").share.sum(), 1)
    assert np.allclose(rows[rows.n_tokens == 0].share, 0.05)
    assert set(dominant[dominant.n_tokens == 0].topic) == {0}
    assert gain_over_majority_baseline(dominant, small_dir) >= 0.2
    assert len(pd.read_parquet(output_dir / "topics")) == 200


def test_top_documents(finished):
    rows = finished.rows(mixtures.top_documents_per_topic)
    output_dir = finished.folder(mixtures.top_documents_per_topic)
    documents, shares = read_mixtures(output_dir)
    for topic in range(20):
        expected = [
            doc_id for _, doc_id in sorted(zip(-shares[topic], documents.doc_id))[:10]
        ]
        assert list(rows[rows.topic == topic].sort_values("rank").doc_id) == expected
    assert (
        pd.crosstab(rows.topic, rows.code).max(axis=1).sum() >= 0.55 * rows.code.count()
    )


def test_journal_shares(finished):
    rows = finished.rows(mixtures.journal_topic_shares)
    output_dir = finished.folder(mixtures.journal_topic_shares)
    documents, shares = read_mixtures(output_dir)
    pivoted = rows.pivot(index="journal", columns="topic")
    assert np.allclose(pivoted.mean_share, shares.groupby(documents.journal).mean())
    is_dominant = pd.DataFrame(np.eye(20)[shares.idxmax(axis=1)])
    assert np.array_equal(pivoted.n_main, is_dominant.groupby(documents.journal).sum())
    assert (pivoted.mean_share[pivoted.n_docs[0] >= 5].max(axis=1) > 0.15).mean() > 0.5


def test_topic_trends(finished):
    rows = finished.rows(mixtures.topic_trends)
    output_dir = finished.folder(mixtures.topic_trends)
    documents, shares = read_mixtures(output_dir)
    means = shares.groupby(pd.to_datetime(documents.published).dt.year).mean()
    pivoted = rows.pivot(index="pub_year", columns="topic")
    assert np.allclose(pivoted.mean_share, means)
    assert np.allclose(pivoted.slope, np.polyfit(means.index, means, 1)[0])


def test_agreement_with_codes(finished):
    rows = finished.rows(mixtures.topic_code_agreement)
    output_dir = finished.folder(mixtures.topic_code_agreement)
    documents, shares = read_mixtures(output_dir)
    contingency = pd.crosstab(documents.code, shares.idxmax(axis=1))
    contingency = contingency.reindex(columns=range(20), fill_value=0)
    pivoted = rows.pivot(index="code", columns="topic")
    assert np.array_equal(pivoted.n_docs, contingency)
    assert np.array_equal(pivoted.code_docs[7], contingency.sum(axis=1))
    assert np.allclose(rows.purity, contingency.max().sum() / contingency.sum().sum())


def test_related_abstracts_are_exact_nearest_neighbours(finished, small_dir):
    rows = finished.rows(mixtures.related_abstracts)
    output_dir = finished.folder(mixtures.related_abstracts)
    documents, shares = read_mixtures(output_dir)
    similarities = np.sqrt(shares.values) @ np.sqrt(shares.values).T
    np.fill_diagonal(similarities, -1)
    actual = rows.pivot(index="doc_id", columns="rank").similarity.loc[documents.doc_id]
    assert np.allclose(actual, -np.sort(-similarities)[:, :5], rtol=0, atol=1e-10)
    codes = run_sql("FROM abstracts", small_dir).to_pandas().set_index("doc_id").code
    pairs = rows[["doc_id", "related_id"]].map(codes.get).dropna()
    chance_agreement = (codes.value_counts(normalize=True) ** 2).sum()
    assert (pairs.doc_id == pairs.related_id).mean() >= chance_agreement + 0.2


def test_word_assignments(spark, awkward_dir, tmp_path):
    rows = to_pandas(mixtures.word_topic_assignments(spark, awkward_dir, str(tmp_path)))
    documents, shares = read_mixtures(tmp_path)
    weights = (
        pd.read_parquet(tmp_path / "term_weights")
        .pivot(index="term", columns="topic")
        .weight
    )
    shares.index = documents.doc_id
    scores = shares.loc[rows.doc_id].values * weights.loc[rows.term].values
    assert np.array_equal(rows.topic, scores.argmax(axis=1))
    assert np.allclose(rows.probability, scores.max(axis=1) / scores.sum(axis=1))
    counts = run_sql(features_sql.COUNT_VECTORS, awkward_dir).to_pandas()
    assert sorted(zip(rows.doc_id, rows.n)) == sorted(zip(counts.doc_id, counts.n))


def test_model_trained_on_articles_generalizes_to_abstracts(finished, small_dir):
    rows = finished.rows(mixtures.score_with_saved_model)
    sizes = run_sql(features_sql.ACTIVE_TERM_COUNTS, small_dir).to_pandas()
    lengths = dict(zip(sizes.doc_id, sizes.n_tokens + sizes.n_unknown))
    assert dict(zip(rows.doc_id, rows.n_known + rows.n_unknown)) == lengths
    assert (rows.topic.isna() == (rows.n_known == 0)).all()
    assert rows.share.dropna().between(0.05, 1).all()
    assert gain_over_majority_baseline(rows, small_dir) >= 0.15
