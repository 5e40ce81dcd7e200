"""Jobs that update a topic model as the document collection changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, posexplode

from topicmill.functions.text import keep_words
from topicmill.operators.articles import FILE_KEYS
from topicmill.operators.corpus import Corpus, prepare_corpus
from topicmill.operators.lda.em import term_probabilities
from topicmill.operators.lda.matrix import TermMatrix
from topicmill.operators.lda.model import TopicModel
from topicmill.operators.lda.transfer import add_topics, refresh_topics
from topicmill.operators.terms import count_terms, term_stats, with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.operators.vocabulary import Vocabulary, build_vocabulary
from topicmill.plans import inputs
from topicmill.plans.maintenance import merge_deliveries
from topicmill.plans.mixtures import save_article_model
from topicmill.settings import (
    TOPIC_VOCABULARY,
    LdaSettings,
    OnlineSchedule,
    VocabularyLimits,
)
from topicmill.sources.scratch import cached, resolve_output_folder
from topicmill.sources.sinks import write_tables

ADDITIONAL_TOPIC_SETTINGS = LdaSettings(
    k=5,
    doc_concentration=1.1,
    topic_concentration=1.01,
    schedule=OnlineSchedule(tolerance=0.05),
)


def _load_or_train_base_model(
    spark: SparkSession, data_dir: str, output_path: str, model_dir: str | None
) -> TopicModel:
    if model_dir is None:
        model_dir = f"{output_path}/old_model"
        save_article_model(spark, data_dir, model_dir)
    return TopicModel.load(spark, model_dir)


def refresh_topic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Merge deliveries, then refresh a saved model on the updated collection and vocabulary.

    Topic IDs are preserved. The base model is loaded from ``model_dir``, or trained on the initial
    load and saved as ``old_model``. It is never modified; the new model is saved as ``model``.
    Return each term's old and new probability per topic, null if not in that model's vocabulary.
    """
    output_path = resolve_output_folder(spark, output_dir, "refresh_topic_model")
    base_model = _load_or_train_base_model(spark, data_dir, output_path, model_dir)
    documents = merge_deliveries(spark, data_dir, output_path).selectExpr(
        *FILE_KEYS, "body AS text"
    )
    corpus = prepare_corpus(
        documents, FILE_KEYS, extra_stopwords=base_model.extra_stopwords
    )
    new_model = refresh_topics(base_model, corpus)
    new_model.save(f"{output_path}/model")

    def export_weights(
        model: TopicModel, matrix: TermMatrix, weight_col: str
    ) -> DataFrame:
        return model.export(matrix).select(
            "topic", "term", col("weight").alias(weight_col)
        )

    old_weights = export_weights(base_model, base_model.term_weights, "old_weight")
    new_weights = export_weights(
        new_model,
        term_probabilities(new_model.term_counts, new_model.settings.term_prior),
        "new_weight",
    )
    comparison = old_weights.join(new_weights, ["topic", "term"], "full")
    return comparison.withColumn("n_docs", lit(corpus.n_docs).cast("bigint"))


def emerging_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top terms of five topics in the delivered articles that the base model lacks.

    The base model is resolved as in ``refresh_topic_model`` and stays frozen. ``old_df`` and ``new_df``
    are document frequencies in the initial and delivered articles; ``mean_share`` is the topic's mean
    share in the latter. Also writes all topics' ``term_weights`` and the delivered articles' ``mixtures``.
    """
    output_path = resolve_output_folder(spark, output_dir, "emerging_topics")
    base_model = _load_or_train_base_model(spark, data_dir, output_path, model_dir)
    delivered = merge_deliveries(spark, data_dir, output_path).where(
        col("delivery_id").isNotNull()
    )
    documents = delivered.selectExpr(*FILE_KEYS, "body AS text")
    corpus = _build_merged_vocabulary_corpus(
        with_terms(documents, base_model.extra_stopwords), base_model.vocabulary
    )
    model, mixtures = add_topics(base_model, corpus, ADDITIONAL_TOPIC_SETTINGS)
    tables = {"term_weights": model.export(model.term_weights), "mixtures": mixtures}
    mixtures = write_tables(tables, output_path)["mixtures"].where(col("n_tokens") > 0)
    shares_by_topic = mixtures.select(
        posexplode("shares").alias("topic", "share")
    ).groupBy("topic")

    is_new_topic = (col("topic") >= base_model.settings.k) & lit(corpus.n_docs > 0)
    top_terms = model.describe_topics().where(is_new_topic)
    filtered_terms = keep_words("terms", {row.term for row in top_terms.collect()})
    articles = with_terms(inputs.read_articles(spark, data_dir)).withColumn(
        "terms", filtered_terms
    )
    return (
        top_terms.join(
            term_stats(articles).selectExpr("term", "df AS old_df"), "term", "left"
        )
        .join(corpus.vocabulary.lookup("term", col("df").alias("new_df")), "term")
        .join(shares_by_topic.agg(avg("share").alias("mean_share")), "topic", "left")
        .fillna(0, ["old_df", "mean_share"])
        .select(*top_terms.columns, "old_df", "new_df", "mean_share")
        .withColumn("n_docs", lit(corpus.n_docs).cast("bigint"))
    )


def _build_merged_vocabulary_corpus(
    tokenized: DataFrame, base_vocab: Vocabulary
) -> Corpus:
    """Vectorize the documents over the union of their own vocabulary and ``base_vocab``."""
    with cached(tokenized):
        stats, n_docs = count_terms(tokenized)
        new_vocab = build_vocabulary(stats, n_docs, TOPIC_VOCABULARY)
        terms = (
            new_vocab.table.select("term")
            .union(base_vocab.table.select("term"))
            .distinct()
        )
        no_limits = VocabularyLimits(
            base_vocab.size + new_vocab.size, min_df=0, max_df=n_docs + 1
        )
        merged_vocab = build_vocabulary(
            terms.join(stats, "term", "left").fillna(0), n_docs, no_limits
        )
        return Corpus(
            count_vectors(tokenized, merged_vocab), FILE_KEYS, merged_vocab, n_docs
        ).store()
