"""Tests for model refresh, emerging topics and topic trees, using SQL and stored job outputs."""

import numpy as np
import pandas as pd
import pytest

from tests import samples
from tests.support import JobResults, to_pandas, run_sql
from topicmill.errors import EmptyCorpus
from topicmill.operators.lda.model import TopicModel
from topicmill.plans import (
    evolution,
    features_sql,
    hierarchy,
    inputs_sql,
    maintenance_sql,
)

JOBS = [evolution.refresh_topic_model, evolution.emerging_topics, hierarchy.topic_tree]
MERGED_DELIVERIES_SQL = (
    f"(SELECT * RENAME (body AS text) FROM ({maintenance_sql.MERGE_DELIVERIES}))"
)


@pytest.fixture(scope="module")
def finished(spark, small_dir, tmp_path_factory):
    return JobResults(spark, small_dir, tmp_path_factory.mktemp("jobs"), JOBS[1:])


def term_counts(relation, data_dir):
    """Return counts per document and term, with `is_known` marking in-vocabulary terms."""
    sql = f"""
        WITH {inputs_sql.ENGLISH}, {inputs_sql.ARTICLES}, chosen AS (FROM {relation}),
        {inputs_sql.counts("counted", "chosen")},
        {inputs_sql.vocabulary("terms", "counted", "chosen")}
        SELECT *, term IN (SELECT term FROM terms) AS is_known FROM counted"""
    return run_sql(sql, data_dir).to_pandas()


def test_refresh_matches_dense_reference(spark, awkward_dir, tmp_path):
    rows = to_pandas(evolution.refresh_topic_model(spark, awkward_dir, str(tmp_path)))
    pivoted = rows.pivot(index="term", columns="topic")
    in_vocab = term_counts(MERGED_DELIVERIES_SQL, awkward_dir).query("is_known")
    counts = in_vocab.pivot(
        index=["journal", "file_name"], columns="term", values="n"
    ).fillna(0)
    scores = pivoted.old_weight.loc[counts.columns].fillna(1).values[None]
    for _ in range(11):
        soft_counts = (
            counts.values[:, :, None] * scores / scores.sum(axis=2, keepdims=True)
        )
        weights = (soft_counts.sum(axis=0) + 0.1) / (soft_counts.sum(axis=0) + 0.1).sum(
            axis=0
        )
        scores = weights[None] * (soft_counts.sum(axis=1) + 2.5)[:, None]
    assert np.allclose(pivoted.new_weight.dropna(), weights, rtol=1e-9, atol=0)
    assert np.allclose(pivoted.old_weight.sum(), 1) and rows.old_weight.isna().any()
    assert set(rows.n_docs) == {
        len(run_sql(f"FROM {MERGED_DELIVERIES_SQL}", awkward_dir))
    }
    assert TopicModel.load(spark, f"{tmp_path}/model").vocabulary.size == len(weights)


def test_refresh_on_empty_corpus_preserves_old_model(spark, tmp_path):
    tables = samples.make_edge_case_tables()
    day = samples.MONDAY
    files = {row[:2] for row in tables["article_lines"]}
    tables["article_deliveries"] = [
        (n, *file, day, day, None) for n, file in enumerate(files)
    ]
    data_dir = samples.write_collection(tmp_path, tables)
    with pytest.raises(EmptyCorpus):
        evolution.refresh_topic_model(spark, data_dir, f"{tmp_path}/output")
    old_model_dir = f"{tmp_path}/output/old_model"
    assert evolution.emerging_topics(spark, data_dir, model_dir=old_model_dir).isEmpty()


def test_emerging_topics_contain_unseen_terms(finished, spark, small_dir):
    rows, output_dir = (
        get(evolution.emerging_topics) for get in (finished.rows, finished.folder)
    )
    delivered_sql = f"(FROM {MERGED_DELIVERIES_SQL} WHERE delivery_id IS NOT NULL)"
    for column, relation in (("old_df", "articles"), ("new_df", delivered_sql)):
        doc_freq = term_counts(relation, small_dir).term.value_counts()
        assert list(rows[column]) == list(doc_freq.reindex(rows.term, fill_value=0))
    assert set(rows.n_docs) == {len(run_sql(f"FROM {delivered_sql}", small_dir))}
    assert rows.topic.value_counts().to_dict() == dict.fromkeys(range(20, 25), 10)
    assert (rows.old_df == 0).groupby(rows.topic).sum().max() >= 4

    weights = (
        pd.read_parquet(output_dir / "term_weights")
        .pivot(index="term", columns="topic")
        .weight
    )
    old_model = TopicModel.load(spark, f"{output_dir}/old_model")
    frozen = weights.loc[old_model.vocabulary.local["term"].to_pylist(), :19]
    assert np.allclose(frozen, old_model.term_weights.values) and np.allclose(
        weights.sum(), [1] * 25
    )
    shares = np.stack(
        pd.read_parquet(output_dir / "mixtures").query("n_tokens > 0").shares
    )
    assert np.allclose(rows.mean_share, shares.mean(axis=0)[rows.topic])


def test_subtopics_use_per_topic_vocabulary_and_improve_purity(finished, small_dir):
    rows, output_dir = (
        get(hierarchy.topic_tree) for get in (finished.rows, finished.folder)
    )
    sizes = run_sql(features_sql.ACTIVE_TERM_COUNTS, small_dir).to_pandas()
    assert sorted(zip(rows.doc_id, rows.n_tokens)) == sorted(
        zip(sizes.doc_id, sizes.n_tokens)
    )
    for level, n_tokens in (("topic", rows.n_tokens), ("subtopic", rows.n_sub_tokens)):
        assert (
            list(rows[level].isna())
            == list(rows[f"{level}_terms"].isna())
            == list(n_tokens == 0)
        )
    topic_docs = (
        rows[(rows.topic == 1) & (rows.n_sub_tokens > 0)]
        .set_index("doc_id")
        .sort_index()
    )
    topic_docs_sql = (
        f"(FROM abstracts WHERE doc_id IN {rows.doc_id[rows.topic == 1].tolist()})"
    )
    token_counts = (
        term_counts(topic_docs_sql, small_dir)
        .query("is_known")
        .groupby("doc_id")
        .n.sum()
    )
    assert list(topic_docs.n_sub_tokens) == list(token_counts)

    tree = pd.read_parquet(output_dir / "tree")
    first_doc = topic_docs.iloc[0]
    level = tree[(tree.parent == 1) & (tree.topic == first_doc.subtopic)]
    assert list(first_doc.subtopic_terms) == list(level.nlargest(10, "weight").term)
    mixtures = pd.read_parquet(output_dir / "mixtures").dropna()
    assert np.array_equal(
        np.stack(mixtures.sub_shares).argmax(axis=1), mixtures.subtopic
    )
    labeled = mixtures.merge(
        run_sql("SELECT doc_id, code FROM abstracts", small_dir).to_pandas()
    )
    topic_purity, subtopic_purity = (
        pd.crosstab(group_keys, labeled.code).max(axis=1).sum() / labeled.code.count()
        for group_keys in ([labeled.topic], [labeled.topic, labeled.subtopic])
    )
    assert subtopic_purity >= topic_purity + 0.1


def test_topic_with_empty_vocabulary_has_no_subtopics(spark, tmp_path):
    abstracts = [
        row for row in samples.make_edge_case_tables()["abstracts"] if row[1] == "sea"
    ] * 3
    abstracts = [(n, *row[1:]) for n, row in enumerate(abstracts)]
    abstracts += [(-n, None, None, None, "lonely " * 50) for n in range(1, 7)]
    data_dir = samples.write_collection(tmp_path, {"abstracts": abstracts})
    rows = to_pandas(hierarchy.topic_tree(spark, data_dir, n_topics=2, n_subtopics=2))
    assert len(rows) == len(abstracts) and rows.topic.notna().all()
    assert list(rows.subtopic.isna()) == list(rows.doc_id < 0)


@pytest.mark.parametrize("job", JOBS)
def test_empty_corpus_raises(spark, empty_dir, job):
    with pytest.raises(EmptyCorpus):
        job(spark, empty_dir)
