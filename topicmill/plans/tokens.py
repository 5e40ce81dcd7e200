"""Text preprocessing jobs that expose each stage, from raw text to terms, for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from topicmill.functions import text
from topicmill.operators.stopwords import english_stopwords
from topicmill.operators.terms import term_stats, with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.operators.vocabulary import build_vocabulary
from topicmill.plans import inputs
from topicmill.settings import TOPIC_VOCABULARY
from topicmill.sources.scratch import cached, materialize


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation, four-digit sequences and one- or two-letter words from each abstract."""
    abstracts_df = inputs.read_abstracts(spark, data_dir)
    return abstracts_df.select("doc_id", text.clean_text("text").alias("cleaned"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each abstract into cleaned, lowercase tokens."""
    return inputs.read_abstracts(spark, data_dir).select(
        "doc_id", text.tokenize("text").alias("tokens")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each abstract; ``custom_terms`` also excludes custom ones."""
    custom_terms = text.remove_stopwords(
        "terms", inputs.extra_stopwords(spark, data_dir)
    )
    return with_terms(inputs.read_abstracts(spark, data_dir)).withColumn(
        "custom_terms", custom_terms
    )


def token_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per journal after cleaning, stop-word removal and vocabulary filtering."""
    tokenized_df = (
        inputs.read_articles(spark, data_dir)
        .withColumns(
            {"n_words": text.word_count("text"), "terms": text.tokenize("text")}
        )
        .withColumn("n_cleaned", size("terms"))
        .withColumn("terms", text.remove_stopwords("terms", english_stopwords()))
        .drop("text")
    )
    with cached(tokenized_df):
        n_docs = tokenized_df.count()
        vocabulary = build_vocabulary(
            term_stats(tokenized_df), n_docs, TOPIC_VOCABULARY
        )
        funnel_df = (
            count_vectors(tokenized_df, vocabulary)
            .groupBy("journal")
            .agg(
                count("*").alias("n_docs"),
                F.sum("n_words").alias("n_words"),
                F.sum("n_cleaned").alias("n_tokens"),
                F.sum(col("n_tokens") + col("n_unknown")).alias("n_terms"),
                F.sum("n_tokens").alias("n_kept"),
            )
        )
        return materialize(funnel_df, "funnel")
