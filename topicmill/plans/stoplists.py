"""Jobs that read, evaluate and extend the custom stop-word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from topicmill.functions.text import keep_words, split_raw_tokens
from topicmill.operators import stopwords
from topicmill.operators.terms import count_terms_by, term_stats, with_terms
from topicmill.plans import inputs
from topicmill.sources.scratch import materialize, resolve_output_folder
from topicmill.sources.sinks import write_table
from topicmill.sources.tables import read_table

# A candidate must occur in at least 1 in N documents and 1 in N journals, respectively.
DOCUMENTS_PER_CANDIDATE_USE = 10
JOURNALS_PER_CANDIDATE_USE = 2


def stopword_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per stop-word file, without normalizing.

    ``inputs.scan_stopwords`` parses plain-text files with the same rule.
    """
    words_df = stopwords.parse_stopwords(read_table(spark, data_dir, "stopword_lines"))
    return words_df.groupBy("file_name", "word").agg(count("*").alias("n"))


def merged_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the English and custom stop words into one lowercase list."""
    return stopwords.merge_stopwords(read_table(spark, data_dir, "stopword_lines"))


def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each custom stop word in the articles and flag redundant or unused ones."""
    lines_df = read_table(spark, data_dir, "stopword_lines")
    tokens_df = inputs.read_articles(spark, data_dir).select(
        split_raw_tokens("text").alias("terms")
    )
    matched_df = tokens_df.select(
        keep_words("terms", stopwords.collect_stopwords(lines_df)).alias("terms")
    )
    effect = (
        when(stopwords.is_english("word"), "redundant")
        .when(col("tf") == 0, "unused")
        .otherwise("removes")
    )
    return (
        stopwords.normalize_stopwords(lines_df)
        .join(term_stats(matched_df).withColumnRenamed("term", "word"), "word", "left")
        .fillna(0, ["tf", "df"])
        .select("file_name", "word", "tf", "df", effect.alias("effect"))
    )


def stopword_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return terms that are common across journals but not yet on any stop-word list.

    Also writes them as text to ``stopwords``, which a later run can use as a stop-word path.
    """
    articles_df = with_terms(
        inputs.read_articles(spark, data_dir), inputs.extra_stopwords(spark, data_dir)
    )
    stats_df, journals_df = count_terms_by(articles_df, ["journal"])
    n_docs, n_journals = journals_df.agg(F.sum("n_docs"), count("*")).first()
    candidates_df = (
        stats_df.groupBy("term")
        .agg(
            F.sum("tf").alias("tf"),
            F.sum("df").alias("df"),
            count("*").alias("n_journals"),
        )
        .where(DOCUMENTS_PER_CANDIDATE_USE * col("df") >= n_docs)
        .where(JOURNALS_PER_CANDIDATE_USE * col("n_journals") >= n_journals)
        .withColumn("doc_share", col("df") / n_docs)
    )
    candidates_df = materialize(candidates_df, "candidates")
    folder = resolve_output_folder(spark, output_dir, "stopword_candidates")
    lines_df = candidates_df.select(
        stopwords.format_stopword_line(col("term")).alias("value")
    )
    write_table(lines_df, folder, "stopwords", "text")
    return candidates_df
