"""Train subject code classifiers on labeled documents and predict codes for other documents."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod, sqrt, transform

from topicmill.operators.coded import LINE_KEYS
from topicmill.operators.codes import (
    accuracy,
    code_array,
    confusion_counts,
    precision_recall,
)
from topicmill.operators.corpus import prepare_corpus, require_terms
from topicmill.operators.entities import EntityModel, with_entity_terms
from topicmill.operators.lda.training import fit_topics
from topicmill.operators.logistic import train_logistic, with_tf_idf
from topicmill.operators.naive_bayes import (
    NaiveBayesClassifier,
    cross_validate,
    train_naive_bayes,
    train_on_terms,
)
from topicmill.operators.terms import term_stats, with_terms
from topicmill.operators.vocabulary import build_vocabulary
from topicmill.plans import inputs
from topicmill.settings import COMPACT_VOCABULARY, WELL_SEPARATED_LDA, VocabularyLimits
from topicmill.sources.files import Paths
from topicmill.sources.scratch import cached, materialize, resolve_output_folder
from topicmill.sources.sinks import write_table

FOLDS = 5


@dataclass(frozen=True)
class ClassificationReport:
    """The saved output of a run: predictions and a single-row holdout accuracy table."""

    predictions: DataFrame
    accuracy: DataFrame


def is_training(split_col: str) -> Column:
    """Return a predicate for labeled documents outside the holdout split on ``split_col``."""
    return col("code").isNotNull() & ~inputs.is_held_out(split_col)


def classify_files(
    spark: SparkSession,
    paths: Paths,
    output_dir: str | None = None,
    *,
    limits: VocabularyLimits = COMPACT_VOCABULARY,
    stopword_paths: Paths | None = None,
    extra_stopwords: Iterable[str] = (),
    entity_model_dir: str | None = None,
) -> ClassificationReport:
    """Run ``classify_records`` on space-delimited files with a code and quoted text per line."""
    entity_model = (
        EntityModel.load(spark, entity_model_dir) if entity_model_dir else None
    )
    records = inputs.read_file_documents(spark, paths, inputs.CODED).rows
    stopwords = inputs.scan_stopwords(spark, stopword_paths, extra_stopwords)
    output_path = resolve_output_folder(spark, output_dir, "classify")
    return classify_records(records, output_path, limits, stopwords, entity_model)


def classify_records(
    records: DataFrame,
    output_path: str,
    limits: VocabularyLimits,
    extra_stopwords: frozenset[str],
    entity_model: EntityModel | None = None,
) -> ClassificationReport:
    """Train on 80% of the labeled records, then predict the holdout and unlabeled records."""

    def extract_features(df: DataFrame) -> DataFrame:
        tokenized = with_terms(df, extra_stopwords)
        if entity_model is None:
            return tokenized
        return with_entity_terms(tokenized, entity_model.tag(df, LINE_KEYS), LINE_KEYS)

    is_train = is_training("line_no")
    with cached(records):
        classifier = train_on_terms(
            extract_features(records.where(is_train)), limits, extra_stopwords
        )
        require_terms(classifier.vocabulary, classifier.n_train)
        classifier.save(f"{output_path}/classifier")
        predictions = classifier.predict(extract_features(records.where(~is_train)))
        return write_predictions(predictions, classifier, output_path)


def write_predictions(
    predictions: DataFrame, classifier: NaiveBayesClassifier, output_path: str
) -> ClassificationReport:
    """Write the ``predictions`` and ``accuracy`` tables, overwriting any previous output."""
    sizes = {"n_train": classifier.n_train, "vocab_size": classifier.vocabulary.size}
    size_cols = {name: lit(size).cast("bigint") for name, size in sizes.items()}
    saved_predictions = write_table(
        predictions.withColumns(size_cols), output_path, "predictions"
    )
    metrics = accuracy(confusion_counts(saved_predictions)).withColumns(size_cols)
    return ClassificationReport(
        saved_predictions, write_table(metrics, output_path, "accuracy")
    )


def classify_coded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict codes for the holdout and unlabeled records in the collection's delimited files.

    ``classify_files`` runs the same job on plain files, with configurable settings.
    """
    report = classify_records(
        inputs.read_coded_texts(spark, data_dir),
        resolve_output_folder(spark, output_dir, "classify"),
        COMPACT_VOCABULARY,
        inputs.extra_stopwords(spark, data_dir),
    )
    return report.predictions.drop("probability", "n_known")


def naive_bayes_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict codes for the holdout and unlabeled abstracts using naive Bayes on term counts."""
    abstracts = inputs.read_abstracts(spark, data_dir, "code")
    is_train = is_training("doc_id")
    stopwords = inputs.extra_stopwords(spark, data_dir)
    classifier = train_naive_bayes(abstracts.where(is_train), extra_stopwords=stopwords)
    return classifier.classify(abstracts.where(~is_train)).drop("n_known")


def code_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``naive_bayes_codes``: per-code precision, recall and F1, plus overall accuracy."""
    confusion = materialize(
        confusion_counts(naive_bayes_codes(spark, data_dir)), "confusion"
    )
    overall_accuracy = accuracy(confusion).first().accuracy
    return precision_recall(confusion).withColumn(
        "accuracy", lit(overall_accuracy).cast("double")
    )


def cross_validate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate naive Bayes on five folds of labeled abstracts; return confusion counts by fold."""
    labeled = inputs.read_abstracts(spark, data_dir, "code").where(
        col("code").isNotNull()
    )
    with_folds = labeled.withColumn("fold", pmod("doc_id", lit(FOLDS)).cast("int"))
    with cached(
        with_terms(with_folds, inputs.extra_stopwords(spark, data_dir))
    ) as tokenized:
        predictions = cross_validate(tokenized, FOLDS, COMPACT_VOCABULARY)
        return materialize(confusion_counts(predictions, "fold"), "confusion")


def logistic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-code logistic regression probabilities for the holdout and unlabeled abstracts."""
    abstracts = inputs.read_abstracts(spark, data_dir, "code")
    is_train = is_training("doc_id")
    stopwords = inputs.extra_stopwords(spark, data_dir)
    with cached(with_terms(abstracts.where(is_train), stopwords)) as tokenized:
        n_docs = tokenized.count()
        vocabulary = build_vocabulary(term_stats(tokenized), n_docs, COMPACT_VOCABULARY)
        classifier = train_logistic(with_tf_idf(tokenized, vocabulary, n_docs))
    test_features = with_tf_idf(
        with_terms(abstracts.where(~is_train), stopwords), vocabulary, n_docs
    )
    candidates = arrays_zip(
        code_array(classifier.codes).alias("candidate"),
        col("probabilities").alias("probability"),
    )
    is_predicted = (col("candidate") == col("predicted")).alias("is_predicted")
    return (
        classifier.predict(test_features)
        .select("doc_id", "code", "predicted", inline(candidates))
        .select("doc_id", "candidate", "code", "probability", is_predicted)
    )


def topic_feature_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict codes for the holdout abstracts using only their 20 topic proportions as features."""
    abstracts = inputs.read_abstracts(spark, data_dir, "code")
    is_holdout = inputs.is_held_out("doc_id")
    corpus = prepare_corpus(abstracts, inputs.DOC_KEYS, learn_from=~is_holdout)
    model = fit_topics(corpus.where(~is_holdout), WELL_SEPARATED_LDA).model

    def extract_features(condition: Column) -> DataFrame:
        mixtures = model.infer(corpus.vectors.where(condition))
        return mixtures.withColumn(
            "features", array_to_vector(transform("shares", sqrt))
        )

    predictions = train_logistic(extract_features(is_training("doc_id"))).predict(
        extract_features(is_holdout)
    )
    return predictions.select("doc_id", "code", "shares", "predicted")


def save_record_classifier(
    spark: SparkSession, data_dir: str, classifier_dir: str
) -> NaiveBayesClassifier:
    """Train a classifier on all labeled records in the delimited files and save it."""
    stopwords = inputs.extra_stopwords(spark, data_dir)
    classifier = train_naive_bayes(
        inputs.read_coded_texts(spark, data_dir), extra_stopwords=stopwords
    )
    classifier.save(classifier_dir)
    return classifier


def label_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a ``classifier`` trained on the delimited files and its ``labels`` for all articles."""
    output_path = resolve_output_folder(spark, output_dir, "label_articles")
    classifier = save_record_classifier(spark, data_dir, f"{output_path}/classifier")
    return write_table(
        classifier.classify(inputs.read_articles(spark, data_dir)),
        output_path,
        "labels",
    )
