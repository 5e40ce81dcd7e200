"""Build a hierarchy of topics and subtopics for browsing a collection."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from topicmill.functions.arrays import argmax
from topicmill.operators.corpus import Corpus
from topicmill.operators.lda.model import TopicModel
from topicmill.operators.lda.training import fit_topics
from topicmill.operators.terms import count_terms, with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.operators.vocabulary import build_vocabulary
from topicmill.plans import inputs
from topicmill.session import run_concurrently
from topicmill.settings import WELL_SEPARATED_LDA, TOPIC_VOCABULARY
from topicmill.sources.scratch import materialize, resolve_output_folder
from topicmill.sources.sinks import write_tables

# With few topics, each covers several themes, so the prior should not push documents towards one.
SPARSE_MIXTURE_SETTINGS = replace(WELL_SEPARATED_LDA, doc_concentration=1.0)


def topic_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_topics: int = 4,
    n_subtopics: int = 5,
) -> DataFrame:
    """Assign each abstract to a top-level topic and a subtopic, both labeled with their top terms.

    Subtopics are fitted on each topic's own documents and vocabulary; a topic with an empty
    vocabulary is not split. The ``tree`` table holds each node's ``parent`` (null at the top level)
    and term weights, and ``mixtures`` holds each document's ``shares`` and ``sub_shares``.
    """
    tokenized = materialize(with_terms(inputs.read_abstracts(spark, data_dir)), "terms")
    parent_model = fit_topics(
        _corpus(tokenized).store(), replace(SPARSE_MIXTURE_SETTINGS, k=n_topics)
    ).model
    # Keep the terms alongside the vectors to avoid joining them back to the mixtures.
    vectors = count_vectors(
        tokenized.withColumn("all_terms", col("terms")), parent_model.vocabulary
    )
    assignments = _with_dominant_topic(parent_model.infer(vectors), parent_model)
    topic_struct = struct("n_tokens", "shares", "topic", "topic_terms")
    assignments = assignments.select(
        "doc_id", topic_struct.alias("broad"), col("all_terms").alias("terms")
    )
    assignments = materialize(assignments, "placed")

    def fit_subtopics(topic: int) -> tuple[DataFrame, DataFrame] | None:
        corpus = _corpus(assignments.where(col("broad.topic") == topic))
        if corpus.vocabulary.size == 0:
            return None
        corpus = corpus.store()
        model = fit_topics(
            corpus, replace(SPARSE_MIXTURE_SETTINGS, k=n_subtopics)
        ).model
        mixtures = _with_dominant_topic(model.infer(corpus.vectors), model)
        return _build_topic_nodes(model, topic), mixtures.select(
            "doc_id", "broad", topic_struct.alias("narrow")
        )

    splits = {
        topic: result
        for topic, result in enumerate(
            run_concurrently(spark, fit_subtopics, range(n_topics))
        )
        if result
    }
    unsplit_docs = assignments.where(
        ~coalesce("broad.topic", lit(-1)).isin(list(splits))
    ).select(
        "doc_id",
        "broad",
        lit(None).cast(assignments.schema["broad"].dataType).alias("narrow"),
    )
    tree = reduce(
        DataFrame.union,
        (nodes for nodes, _ in splits.values()),
        _build_topic_nodes(parent_model, None),
    )
    mixtures = reduce(
        DataFrame.union, (docs for _, docs in splits.values()), unsplit_docs
    ).selectExpr(
        "doc_id",
        "broad.topic",
        "narrow.topic AS subtopic",
        "broad.n_tokens",
        "ifnull(narrow.n_tokens, 0) AS n_sub_tokens",
        "broad.topic_terms",
        "narrow.topic_terms AS subtopic_terms",
        "broad.shares",
        "narrow.shares AS sub_shares",
    )
    output_path = resolve_output_folder(spark, output_dir, "topic_tree")
    saved_tables = write_tables({"tree": tree, "mixtures": mixtures}, output_path)
    return saved_tables["mixtures"].drop("shares", "sub_shares")


def _corpus(tokenized: DataFrame) -> Corpus:
    stats, n_docs = count_terms(tokenized, TOPIC_VOCABULARY.min_df)
    vocabulary = build_vocabulary(stats, n_docs, TOPIC_VOCABULARY)
    return Corpus(
        count_vectors(tokenized, vocabulary), inputs.DOC_KEYS, vocabulary, n_docs
    )


def _with_dominant_topic(mixtures: DataFrame, model: TopicModel) -> DataFrame:
    """Add the dominant ``topic`` and its ``topic_terms``, null if no token is in the vocabulary."""
    terms_by_topic = lit([row.terms for row in sorted(model.top_terms().collect())])
    topic = when(col("n_tokens") > 0, argmax("shares"))
    return mixtures.withColumns(
        {"topic": topic, "topic_terms": get(terms_by_topic, topic)}
    )


def _build_topic_nodes(model: TopicModel, parent: int | None) -> DataFrame:
    term_weights = model.export(model.term_weights)
    return term_weights.select(
        lit(parent).cast("int").alias("parent"), "topic", "term", "weight"
    )
