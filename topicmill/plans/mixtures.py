"""Per-document topic mixtures and the reports derived from them.

Jobs that fit a model write the ``mixtures`` (one array of ``shares`` per document) and ``topics``
(the model's top terms) tables, then compute their results from those tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    regr_slope,
    sequence,
    when,
    year,
)

from topicmill.functions.arrays import argmax, array_sum, unrolled_array
from topicmill.operators.corpus import Corpus
from topicmill.operators.lda.model import TopicModel
from topicmill.operators.lda.training import fit_topics
from topicmill.operators.neighbours import find_nearest_mixtures
from topicmill.operators.ranking import top_per_group
from topicmill.operators.vectors import explode_vectors
from topicmill.plans import inputs
from topicmill.settings import WELL_SEPARATED_LDA
from topicmill.sources.files import Paths
from topicmill.sources.scratch import resolve_output_folder
from topicmill.sources.sinks import write_table

DOCUMENTS_PER_TOPIC = 10
RELATED_PER_DOCUMENT = 5


def fit_mixtures(
    corpus: Corpus, folder: str, keep_vectors: bool = False
) -> tuple[TopicModel, DataFrame]:
    """Fit well-separated topics, write topics and mixtures, and return the model and mixtures."""
    model = fit_topics(corpus, WELL_SEPARATED_LDA).model
    write_table(model.describe_topics(), folder, "topics")
    return model, write_table(
        model.infer(corpus.vectors, keep_vectors), folder, "mixtures"
    )


def _fit_abstract_mixtures(
    spark: SparkSession, data_dir: str, output_dir: str | None, *columns: str
) -> DataFrame:
    corpus = inputs.build_abstract_corpus(spark, data_dir, *columns)
    return fit_mixtures(corpus, resolve_output_folder(spark, output_dir, "mixtures"))[1]


def _has_terms() -> Column:
    return col("n_tokens") > 0


def _explode_by_topic(mixtures: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document and topic with ``columns`` and ``topic, share, is_main``."""
    shares = posexplode("shares").alias("topic", "share")
    doc_topics = mixtures.withColumn("main", argmax("shares")).select(
        *columns, "main", shares
    )
    return doc_topics.withColumn("is_main", col("topic") == col("main")).drop("main")


def document_topic_mixtures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each abstract's distribution over twenty topics, flagging its dominant topic."""
    doc_topics = _explode_by_topic(
        _fit_abstract_mixtures(spark, data_dir, output_dir), "doc_id", "n_tokens"
    )
    return doc_topics.select("doc_id", "topic", "n_tokens", "share", "is_main")


def top_documents_per_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each topic's top ten abstracts by share, to help label the topic."""
    mixtures = _fit_abstract_mixtures(spark, data_dir, output_dir, "code").where(
        _has_terms()
    )
    doc_topics = _explode_by_topic(mixtures, "doc_id", "code", "n_tokens")
    top_docs = top_per_group(
        doc_topics, ["topic"], [desc("share"), "doc_id"], DOCUMENTS_PER_TOPIC
    )
    return top_docs.select("topic", "rank", "doc_id", "code", "n_tokens", "share")


def journal_topic_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean share of each topic across each journal's articles."""
    folder = resolve_output_folder(spark, output_dir, "mixtures")
    _, mixtures = fit_mixtures(inputs.build_article_corpus(spark, data_dir), folder)
    return (
        _explode_by_topic(mixtures.where(_has_terms()), "journal")
        .groupBy("journal", "topic")
        .agg(
            count("*").alias("n_docs"),
            avg("share").alias("mean_share"),
            count_if("is_main").alias("n_main"),
        )
    )


def topic_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each topic's yearly mean share of the abstracts and its linear trend slope."""
    mixtures = _fit_abstract_mixtures(spark, data_dir, output_dir, "published")
    dated_mixtures = mixtures.where(_has_terms() & col("published").isNotNull())
    slope = regr_slope("mean_share", "pub_year").over(Window.partitionBy("topic"))
    return (
        _explode_by_topic(
            dated_mixtures.withColumn("pub_year", year("published")), "pub_year"
        )
        .groupBy("pub_year", "topic")
        .agg(count("*").alias("n_docs"), avg("share").alias("mean_share"))
        .withColumn("slope", slope)
    )


def topic_code_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the coded abstracts by code and dominant topic.

    ``purity`` is the fraction whose code is the most frequent one for their dominant topic.
    """
    mixtures = _fit_abstract_mixtures(spark, data_dir, output_dir, "code")
    counts = (
        mixtures.where(_has_terms() & col("code").isNotNull())
        .groupBy("code", argmax("shares").alias("main"))
        .agg(count("*").alias("n"))
    )
    topic_counts = counts.groupBy("main").agg(
        F.max("n").alias("agreeing"), F.sum("n").alias("n")
    )
    purity = topic_counts.agg(F.sum("agreeing") / F.sum("n")).first()[0]
    topic_ids = explode(sequence(lit(0), lit(WELL_SEPARATED_LDA.k - 1)))
    n_in_topic = when(col("main") == col("topic"), col("n")).otherwise(0)
    return (
        counts.withColumn("topic", topic_ids)
        .groupBy("code", "topic")
        .agg(F.sum("n").alias("code_docs"), F.sum(n_in_topic).alias("n_docs"))
        .withColumn("purity", lit(purity).cast("double"))
    )


def related_abstracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each abstract's five nearest neighbours by topic mixture."""
    mixtures = _fit_abstract_mixtures(spark, data_dir, output_dir).where(_has_terms())
    return find_nearest_mixtures(mixtures, WELL_SEPARATED_LDA.k, RELATED_PER_DOCUMENT)


def word_topic_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each term in each abstract to its most probable topic.

    The full model weights are written to the ``term_weights`` table.
    """
    folder = resolve_output_folder(spark, output_dir, "mixtures")
    model, mixtures = fit_mixtures(
        inputs.build_abstract_corpus(spark, data_dir), folder, True
    )
    write_table(model.export(model.term_weights), folder, "term_weights")
    return (
        explode_vectors(mixtures, ["doc_id", "shares"])
        .join(model.weight_lookup(), "term_id")
        .withColumn(
            "odds", unrolled_array("shares[{i}] * weights[{i}]", model.settings.k)
        )
        .select(
            "doc_id",
            "term",
            "n",
            argmax("odds").alias("topic"),
            (array_max("odds") / array_sum("odds")).alias("probability"),
        )
    )


def save_article_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit well-separated topics to the articles and save the model for scoring."""
    fit_topics(
        inputs.build_article_corpus(spark, data_dir), WELL_SEPARATED_LDA
    ).model.save(model_dir)


def score_documents(documents: DataFrame, model_dir: str) -> DataFrame:
    """Score documents with a saved model, replacing ``text`` with ``n_known, n_unknown, shares``.

    ``topic`` and ``share`` describe the dominant topic; both are null if the document has no
    in-vocabulary terms.
    """
    scored = TopicModel.load(documents.sparkSession, model_dir).transform(documents)
    dominant_topic_exprs = {"topic": argmax("shares"), "share": array_max("shares")}
    nullable_exprs = {
        name: when(_has_terms(), expr) for name, expr in dominant_topic_exprs.items()
    }
    return scored.withColumns(nullable_exprs).withColumnRenamed("n_tokens", "n_known")


def score_files(
    spark: SparkSession,
    paths: Paths,
    model_dir: str,
    output_dir: str | None = None,
    route: str = inputs.ARTICLES,
) -> DataFrame:
    """Score documents from text files with a saved model and write the ``scores`` table."""
    scores = score_documents(
        inputs.read_file_documents(spark, paths, route).rows, model_dir
    )
    return write_table(
        scores, resolve_output_folder(spark, output_dir, "scores"), "scores"
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an article model to ``model`` and reload it to predict each abstract's dominant topic."""
    model_dir = f"{resolve_output_folder(spark, output_dir, 'saved_model')}/model"
    save_article_model(spark, data_dir, model_dir)
    scores = score_documents(inputs.read_abstracts(spark, data_dir), model_dir)
    return scores.select("doc_id", "n_known", "n_unknown", "topic", "share")
