"""Jobs that incrementally update the stored collection and detect stale models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, try_divide, when

from topicmill.functions.dates import utc_date, week_start
from topicmill.operators import collection
from topicmill.operators.deliveries import delivered_documents
from topicmill.operators.terms import (
    count_terms,
    is_term,
    split_term_and_document_counts,
    term_and_document_counts,
    with_terms,
)
from topicmill.operators.vocabulary import build_vocabulary
from topicmill.plans import inputs
from topicmill.session import run_concurrently
from topicmill.settings import TOPIC_VOCABULARY
from topicmill.sources.keyed_table import FIRST_VERSION
from topicmill.sources.scratch import materialize, resolve_output_folder
from topicmill.sources.tables import read_table


def merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the articles into the ``collection`` table and merge all deliveries into it.

    Each file's latest version is upserted, or the file is deleted if that version has no body.
    Rerunning on the same folder applies only new deliveries.
    """
    files_table = collection.collection_table(
        spark, resolve_output_folder(spark, output_dir, "collection")
    )
    collection.load_collection(files_table, inputs.read_articles(spark, data_dir))
    collection.apply_deliveries(
        files_table, read_table(spark, data_dir, "article_deliveries")
    )
    return collection.read_current_files(files_table)


def refresh_term_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each term's counts and vocabulary ID at the initial load and after all deliveries.

    The ``term_stats`` table is fully computed once, then updated incrementally from changed files.
    """
    folder = resolve_output_folder(spark, output_dir, "collection")
    files_table = collection.collection_table(spark, folder)
    stats_table = collection.statistics_table(spark, folder)
    collection.load_collection(files_table, inputs.read_articles(spark, data_dir))
    collection.apply_deliveries(
        files_table, read_table(spark, data_dir, "article_deliveries")
    )
    collection.update_statistics(stats_table, files_table)

    old_stats = stats_table.read(FIRST_VERSION).toDF("term", "old_tf", "old_df")
    new_stats = stats_table.read().toDF("term", "new_tf", "new_df")
    joined_stats = materialize(
        old_stats.join(new_stats, "term", "full").fillna(0), "term_stats"
    )

    def build_term_ids(prefix: str) -> DataFrame:
        counts = joined_stats.select("term", f"{prefix}_tf", f"{prefix}_df").toDF(
            "term", "tf", "df"
        )
        vocabulary = build_vocabulary(
            *split_term_and_document_counts(counts), TOPIC_VOCABULARY
        )
        return vocabulary.lookup("term", col("term_id").alias(f"{prefix}_term_id"))

    old_ids, new_ids = run_concurrently(spark, build_term_ids, ["old", "new"])
    terms = joined_stats.where(is_term())
    return terms.join(old_ids, "term", "left").join(new_ids, "term", "left")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-vocabulary rate and new terms in deliveries, by week received."""
    article_stats, n_articles = count_terms(
        with_terms(inputs.read_articles(spark, data_dir))
    )
    vocabulary = build_vocabulary(article_stats, n_articles, TOPIC_VOCABULARY)
    week = week_start(utc_date("received_at")).alias("week_start")
    tokenized = with_terms(
        delivered_documents(inputs.read_deliveries(spark, data_dir), week)
    )
    weekly_counts = (
        term_and_document_counts(tokenized, ["week_start"])
        .join(vocabulary.lookup("term", "term_id"), "term", "left")
        .join(
            article_stats.select("term", lit(True).alias("in_articles")), "term", "left"
        )
        .withColumn("first_week", F.min("week_start").over(Window.partitionBy("term")))
    )
    is_oov = is_term() & col("term_id").isNull()
    is_new = is_term() & col("in_articles").isNull()
    doc_freq_sort_key = struct(-col("df"), "term")
    weekly_metrics = weekly_counts.groupBy("week_start").agg(
        F.sum(when(~is_term(), col("df"))).alias("n_docs"),
        F.sum(when(is_term(), col("tf")).otherwise(0)).alias("n_terms"),
        F.sum(when(is_oov, col("tf")).otherwise(0)).alias("n_unknown"),
        count_if(is_new & (col("week_start") == col("first_week"))).alias(
            "n_new_terms"
        ),
        F.min(when(is_new, doc_freq_sort_key))["term"].alias("top_new_term"),
    )
    oov_rate = try_divide("n_unknown", "n_terms").alias("unknown_share")
    base_columns = ["week_start", "n_docs", "n_terms", "n_unknown"]
    return weekly_metrics.select(*base_columns, oov_rate, "n_new_terms", "top_new_term")
