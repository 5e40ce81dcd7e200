"""Test held-out accuracy of classifiers with no reference SQL, and naive Bayes edge cases."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, array_position, col, cos, sin, when

from tests import samples
from tests.support import assert_same_table, to_pandas, run_sql
from topicmill.operators import bounded, vocabulary
from topicmill.operators.codes import code_array
from topicmill.operators.logistic import train_logistic
from topicmill.operators.naive_bayes import NaiveBayesClassifier, train_naive_bayes
from topicmill.operators.terms import with_terms
from topicmill.operators.vectors import count_vectors, vectorizer
from topicmill.plans import classification, classification_sql, inputs
from topicmill.streaming import scoring, scoring_sql


def accuracy(codes, predicted):
    return (codes == predicted)[codes.notna()].mean()


def test_naive_bayes_matches_mllib(spark, awkward_dir):
    train_df = inputs.read_abstracts(spark, awkward_dir, "code").dropna()
    model = train_naive_bayes(train_df)
    label = array_position(code_array(model.code_sizes), col("code")) - 1
    features_df = (
        vectorizer(model.vocabulary)
        .transform(with_terms(train_df))
        .withColumn("label", label)
    )
    mllib_predictions = NaiveBayes().fit(features_df).transform(features_df).collect()
    actual = {row.doc_id: row.probability for row in model.classify(train_df).collect()}
    assert actual == pytest.approx(
        {row.doc_id: max(row.probability) for row in mllib_predictions}
    )


def test_unknown_terms_fall_back_to_priors_with_ties_broken_by_smallest_code(spark):
    rows = [(1, "b", "wave"), (2, "B", "tide")]
    documents = spark.createDataFrame(rows, "doc_id INT, code STRING, text STRING")
    predictions = (
        train_naive_bayes(documents).classify(documents.drop("code")).orderBy("doc_id")
    )
    assert predictions.collect() == [(1, "B", 0.5, 0), (2, "B", 0.5, 0)]


def test_predictions_match_after_reload_without_broadcast(
    spark, awkward_dir, tmp_path, monkeypatch
):
    abstracts = inputs.read_abstracts(spark, awkward_dir, "code")
    expected = train_naive_bayes(abstracts, extra_stopwords=["wave"]).classify(
        abstracts
    )
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_TERMS", 3)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    train_naive_bayes(abstracts, extra_stopwords=["wave"]).save(str(tmp_path))
    assert_same_table(
        NaiveBayesClassifier.load(spark, str(tmp_path)).classify(abstracts), expected
    )


def test_stored_accuracy_matches_predictions(spark, small_dir, tmp_path):
    result = to_pandas(
        classification.classify_coded_files(spark, small_dir, str(tmp_path))
    )
    metrics = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert metrics.accuracy == pytest.approx(accuracy(result.code, result.predicted))


def test_logistic_regression_accuracy_is_comparable_to_naive_bayes(spark, small_dir):
    result = to_pandas(classification.logistic_codes(spark, small_dir))
    baseline = run_sql(classification_sql.NAIVE_BAYES_CODES, small_dir).to_pandas()
    predictions = result[result.is_predicted].set_index("doc_id").sort_index()
    assert list(predictions.index) == sorted(baseline.doc_id)
    assert np.allclose(result.groupby("doc_id").probability.sum(), 1)
    assert np.array_equal(
        result.groupby("doc_id").probability.max(), predictions.probability
    )
    assert (
        accuracy(predictions.code, predictions.candidate)
        >= accuracy(baseline.code, baseline.predicted) - 0.1
    )


def test_topic_features_outperform_majority_class_baseline(spark, small_dir):
    result = to_pandas(classification.topic_feature_codes(spark, small_dir))
    assert (result.doc_id % 5 == 0).all() and np.allclose(
        np.stack(result.shares).sum(axis=1), 1
    )
    baseline_accuracy = result.code.value_counts(normalize=True).max()
    assert accuracy(result.code, result.predicted) >= baseline_accuracy + 0.15


@pytest.mark.parametrize(
    "job", [classification.logistic_codes, classification.topic_feature_codes]
)
def test_held_out_codes_do_not_leak(spark, tmp_path, job):
    relabelled = [
        (doc_id, "ONLY" if doc_id % 5 else code, *rest)
        for doc_id, code, *rest in samples.make_edge_case_tables()["abstracts"]
    ]
    result = to_pandas(
        job(spark, samples.write_collection(tmp_path, {"abstracts": relabelled}))
    )
    assert set(result.get("candidate", result.get("predicted"))) == {"ONLY"}


def test_logistic_regression_without_terms_or_training_documents(
    spark, tmp_path, empty_dir
):
    abstracts = [(n, code, None, None, "the") for n, code in enumerate("xAABA")]
    data_dir = samples.write_collection(tmp_path, {"abstracts": abstracts})
    result = to_pandas(classification.logistic_codes(spark, data_dir)).sort_values(
        "candidate"
    )
    assert list(result.probability) == pytest.approx([0.75, 0.25], abs=0.02)
    assert classification.logistic_codes(spark, empty_dir).isEmpty()


def test_filter_pushdown_does_not_pass_null_texts_to_mllib(spark, awkward_dir):
    assert (
        classification.logistic_codes(spark, awkward_dir).where("is_predicted").count()
        > 0
    )
    tokenized = with_terms(inputs.read_abstracts(spark, awkward_dir))
    vectors = count_vectors(
        tokenized, inputs.build_article_vocabulary(spark, awkward_dir)
    )
    assert vectors.where("get(term_ids, 0) IS NOT NULL").count() > 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (classification.classify_coded_files, classification_sql.CLASSIFY_CODED_FILES),
        (classification.label_articles, classification_sql.LABEL_ARTICLES),
        (scoring.stream_code_labels, scoring_sql.STREAM_CODE_LABELS),
    ],
    ids=["records", "articles", "stream"],
)
def test_handles_high_cardinality_codes_from_malformed_lines(spark, tmp_path, job, sql):
    rng = random.Random(2)
    tables = samples.make_edge_case_tables()
    malformed_lines = [
        "code text",
        *(f"word{n} {samples.make_topic_text(rng, 'SEA', 3)}" for n in range(1500)),
    ]
    tables["coded_lines"] += [
        ("strays.csv", n, line) for n, line in enumerate(malformed_lines, 1)
    ]
    data_dir = samples.write_collection(tmp_path, tables)
    assert_same_table(job(spark, data_dir), run_sql(sql, data_dir))


def test_logistic_regression_converges_or_logs_warning(spark, caplog):
    features = array_to_vector(array(sin("id"), cos("id")))
    code = when(sin(col("id") + 1) > 0, "A").otherwise("B")
    train_df = spark.range(200).select(code.alias("code"), features.alias("features"))
    *_, previous_loss, final_loss = train_logistic(
        train_df
    ).model.summary.objectiveHistory
    assert (
        final_loss == pytest.approx(previous_loss, rel=1e-3)
        and "converge" not in caplog.text
    )
    train_logistic(train_df, max_iterations=2)
    assert "did not converge" in caplog.text
