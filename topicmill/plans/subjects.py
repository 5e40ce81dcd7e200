"""Topic models guided by the subject codes that indexers assigned to the abstracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from topicmill.operators.articles import FILE_KEYS
from topicmill.operators.bounded import create_local_df
from topicmill.operators.codes import code_array, distinct_codes
from topicmill.operators.lda.guided import fit_from_codes, infer_code_mixtures
from topicmill.operators.terms import with_terms
from topicmill.operators.vectors import count_vectors
from topicmill.plans import inputs

ITERATIONS = 10


def code_guided_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run EM initialized from the known codes and return each term's expected count per code."""
    corpus = inputs.build_abstract_corpus(spark, data_dir, "code")
    codes = distinct_codes(corpus.vectors)
    if not codes:
        return create_local_df(
            spark, [], "code STRING, term STRING, expected_count DOUBLE"
        )
    weights_df = fit_from_codes(corpus, codes, ITERATIONS).cells()
    return weights_df.join(
        corpus.vocabulary.lookup("term_id", "term"), "term_id"
    ).select(
        code_array(codes)[col("topic")].alias("code"),
        "term",
        col("weight").alias("expected_count"),
    )


def article_code_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each unlabeled article's mixture over the subject codes of the abstracts."""
    corpus = inputs.build_abstract_corpus(spark, data_dir, "code")
    codes = distinct_codes(corpus.vectors)
    if not codes:
        schema = "journal STRING, file_name STRING, code STRING, n_tokens BIGINT, share DOUBLE"
        return create_local_df(spark, [], schema)
    vectors_df = count_vectors(
        with_terms(inputs.read_articles(spark, data_dir)), corpus.vocabulary
    )
    code_shares = arrays_zip(
        code_array(codes).alias("code"), col("shares").alias("share")
    )
    return (
        infer_code_mixtures(corpus, codes, vectors_df, ITERATIONS)
        .select(*FILE_KEYS, "n_tokens", inline(code_shares))
        .select(*FILE_KEYS, "code", "n_tokens", "share")
    )
