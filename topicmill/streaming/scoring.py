"""Apply a frozen vocabulary, topic model or classifier to the article stream.

The first run builds and saves the artifact. Every run, including the first, loads the saved copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicmill.functions.arrays import argmax
from topicmill.operators.deliveries import delivered_documents
from topicmill.operators.lda.model import TopicModel
from topicmill.operators.naive_bayes import NaiveBayesClassifier
from topicmill.operators.terms import with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.operators.vocabulary import Vocabulary
from topicmill.plans.classification import save_record_classifier
from topicmill.plans.inputs import build_article_vocabulary
from topicmill.plans.mixtures import save_article_model
from topicmill.sources.filesystem import is_complete
from topicmill.sources.scratch import resolve_output_folder
from topicmill.streaming.batches import append_available, read_delivery_stream


def stream_count_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming body's count vector over the article vocabulary to ``vectors``."""
    folder = resolve_output_folder(spark, output_dir, "stream_count_vectors")
    vocabulary_path = f"{folder}/vocabulary"
    if not is_complete(spark, vocabulary_path):
        build_article_vocabulary(spark, data_dir).save(vocabulary_path)
    vocabulary = Vocabulary.load(spark, vocabulary_path)

    def vectorize(batch_df: DataFrame) -> DataFrame:
        vectors_df = count_vectors(
            with_terms(delivered_documents(batch_df)), vocabulary
        )
        return vectors_df.select("delivery_id", "term_ids", "counts", "n_unknown")

    return append_available(
        read_delivery_stream(spark, data_dir), folder, "vectors", vectorize
    )


def stream_topic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming body's topic mixture under the article model to ``scores``."""
    folder = resolve_output_folder(spark, output_dir, "stream_topic_scores")
    model_path = f"{folder}/model"
    if not is_complete(spark, model_path):
        save_article_model(spark, data_dir, model_path)
    model = TopicModel.load(spark, model_path)

    def score(batch_df: DataFrame) -> DataFrame:
        scored_df = model.transform(delivered_documents(batch_df))
        n_known = col("n_tokens").alias("n_known")
        topic = argmax("shares").alias("topic")
        return scored_df.select("delivery_id", n_known, "shares", topic)

    return append_available(
        read_delivery_stream(spark, data_dir), folder, "scores", score
    )


def stream_code_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each body's code to ``labels``, using a classifier trained on the delimited files."""
    folder = resolve_output_folder(spark, output_dir, "stream_code_labels")
    classifier_path = f"{folder}/classifier"
    if not is_complete(spark, classifier_path):
        save_record_classifier(spark, data_dir, classifier_path)
    classifier = NaiveBayesClassifier.load(spark, classifier_path)

    def classify(batch_df: DataFrame) -> DataFrame:
        return classifier.classify(delivered_documents(batch_df))

    return append_available(
        read_delivery_stream(spark, data_dir), folder, "labels", classify
    )
