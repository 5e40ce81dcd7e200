"""Term statistics, vocabularies and count vectors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from topicmill.operators import terms, vocabulary
from topicmill.operators.articles import FILE_KEYS
from topicmill.operators.ranking import assign_dense_ids, assign_ids_and_coverage
from topicmill.operators.terms import count_terms, with_terms
from topicmill.operators.vectors import count_active_terms, explode_vectors
from topicmill.plans import inputs
from topicmill.settings import COMPACT_VOCABULARY, TOPIC_VOCABULARY
from topicmill.sources.scratch import resolve_output_folder


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term frequency (``tf``) and document frequency (``df``) per term in the abstracts."""
    return terms.term_stats(with_terms(inputs.read_abstracts(spark, data_dir)))


def term_df_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that appear in at least 2 and at most 90% of the coded texts."""
    tokenized = with_terms(
        inputs.read_coded_texts(spark, data_dir),
        inputs.extra_stopwords(spark, data_dir),
    )
    stats, n_docs = count_terms(tokenized, COMPACT_VOCABULARY.min_df)
    return vocabulary.filter_terms_by_df(stats, n_docs, COMPACT_VOCABULARY)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abstracts' 10,000 most frequent terms within the default bounds, with IDs from 0."""
    abstracts = inputs.read_abstracts(spark, data_dir)
    stats = terms.term_stats(with_terms(abstracts))
    return vocabulary.build_vocabulary(stats, abstracts.count(), TOPIC_VOCABULARY).table


def unlimited_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all article terms within ``max_df``, with IDs and cumulative token coverage."""
    stats, n_docs = count_terms(with_terms(inputs.read_articles(spark, data_dir)))
    eligible_terms = vocabulary.filter_terms_by_df(
        stats, n_docs, replace(TOPIC_VOCABULARY, min_df=1)
    )
    return assign_ids_and_coverage(
        eligible_terms, vocabulary.frequency_order(), "term_id", weight="tf"
    )


def journal_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate vocabulary of up to 2,000 terms from each journal's articles."""
    articles = with_terms(inputs.read_articles(spark, data_dir))
    return vocabulary.build_group_vocabularies(
        articles, ["journal"], COMPACT_VOCABULARY
    )


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abstracts' document-term matrix, with one row per nonzero count."""
    return explode_vectors(
        inputs.build_abstract_corpus(spark, data_dir).vectors, ["doc_id"]
    )


def active_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each abstract's nonzero terms and its in-vocabulary and out-of-vocabulary tokens."""
    vectors = inputs.build_abstract_corpus(spark, data_dir).vectors
    n_nonzero = count_active_terms().alias("n_nonzero")
    return vectors.select("doc_id", n_nonzero, "n_tokens", "n_unknown")


def prepare_article_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the article ``vocabulary`` and ``vectors`` with document IDs, for ``Corpus.load``."""
    corpus = inputs.build_article_corpus(spark, data_dir).require_terms()
    indexed_corpus = replace(
        corpus, vectors=assign_dense_ids(corpus.vectors, FILE_KEYS, "doc_id")
    )
    saved_corpus = indexed_corpus.store(
        resolve_output_folder(spark, output_dir, "prepare_article_corpus")
    )
    vocab_size = lit(saved_corpus.vocabulary.size).cast("bigint").alias("vocab_size")
    return saved_corpus.vectors.select(
        "doc_id", *FILE_KEYS, "term_ids", "counts", vocab_size
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article corpus size statistics per journal and overall (null ``journal``)."""
    corpus = inputs.build_article_corpus(spark, data_dir)
    agg_exprs = [
        count("*").alias("n_docs"),
        count_if(col("n_tokens") == 0).alias("n_zero_docs"),
        F.sum(count_active_terms()).alias("n_nonzero"),
        F.sum("n_tokens").alias("n_tokens"),
    ]
    vocab_sizes = (
        corpus.vectors.select("journal", explode("term_ids").alias("term_id"))
        .groupBy("journal")
        .agg(count_distinct("term_id").alias("vocab_size"))
    )
    journal_stats = (
        corpus.vectors.groupBy("journal")
        .agg(*agg_exprs)
        .join(vocab_sizes, "journal", "left")
    )
    total = corpus.vectors.agg(*agg_exprs).withColumn(
        "vocab_size", lit(corpus.vocabulary.size)
    )
    return (
        journal_stats.unionByName(total, allowMissingColumns=True)
        .fillna(0)
        .select(
            "journal", "n_docs", "n_zero_docs", "vocab_size", "n_nonzero", "n_tokens"
        )
    )
