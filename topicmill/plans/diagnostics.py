"""Jobs for tuning topic model hyperparameters and evaluating topic quality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    avg,
    coalesce,
    col,
    desc,
    exp,
    lit,
    log,
    row_number,
    size,
)

from topicmill.operators.bounded import create_local_df
from topicmill.operators.corpus import Corpus, prepare_corpus
from topicmill.operators.lda.em import EmTrainer
from topicmill.operators.lda.evaluation import coherence, perplexity, topic_cosines
from topicmill.operators.lda.model import TOP_TERMS, TopicModel
from topicmill.operators.lda.training import fit_topics
from topicmill.operators.ranking import top_per_group
from topicmill.operators.vectors import explode_vectors
from topicmill.plans import inputs
from topicmill.session import run_concurrently
from topicmill.settings import DEFAULT_EM, WELL_SEPARATED_LDA, LdaSettings
from topicmill.sources.scratch import cached


def em_likelihood_trace(
    spark: SparkSession, data_dir: str, iterations: Sequence[int] = (10, 20, 30, 40, 50)
) -> DataFrame:
    """Return an EM fit's training log-likelihood at ``iterations``, with a one-topic baseline."""
    corpus = inputs.build_abstract_corpus(spark, data_dir).require_terms()
    trainer = EmTrainer.from_random_start(corpus, DEFAULT_EM)
    baseline_log_likelihood = corpus.one_topic_log_likelihood() / corpus.n_docs
    rows = []
    for iteration in sorted(iterations):
        trainer.run_to(iteration)
        if iteration < max(iterations):
            trainer.store_documents()
        rows.append(
            {
                "iteration": iteration,
                "n_docs": corpus.n_docs,
                "avg_log_likelihood": trainer.log_likelihood() / corpus.n_docs,
                "one_topic_value": baseline_log_likelihood,
            }
        )
    schema = "iteration INT, n_docs BIGINT, avg_log_likelihood DOUBLE, one_topic_value DOUBLE"
    return create_local_df(spark, rows, schema)


def choose_topic_count(
    spark: SparkSession, data_dir: str, candidates: Sequence[int] = (5, 10, 20, 40)
) -> DataFrame:
    """Fit a model per candidate topic count and flag the one with the lowest holdout perplexity.

    Each holdout mixture is inferred from the same tokens it is evaluated on, which favours more
    topics. Also check for the elbow in the perplexity curve.
    """
    abstracts = inputs.read_abstracts(spark, data_dir)
    is_holdout = inputs.is_held_out("doc_id")
    corpus = prepare_corpus(abstracts, inputs.DOC_KEYS, learn_from=~is_holdout)
    train_corpus = corpus.where(~is_holdout).require_terms()
    test_vectors = corpus.vectors.where(is_holdout)

    def compute_holdout_perplexity(k: int) -> float | None:
        return perplexity(
            fit_topics(train_corpus, replace(WELL_SEPARATED_LDA, k=k)).model,
            test_vectors,
        )

    with cached(train_corpus.vectors):
        scores = dict(
            zip(
                candidates,
                run_concurrently(spark, compute_holdout_perplexity, candidates),
            )
        )
    best_k = min(scores, key=lambda k: (scores[k] or 0, k))
    cross_entropy = F.sum(-col("n") * log(col("tf") / train_corpus.n_tokens)) / F.sum(
        "n"
    )
    baseline = (
        explode_vectors(test_vectors)
        .join(corpus.vocabulary.lookup("term_id", "tf"), "term_id")
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("n_test_tokens"),
            exp(cross_entropy).alias("one_topic_perplexity"),
        )
        .first()
    )
    rows = [
        {"k": k, "perplexity": score, "is_best": k == best_k, **baseline.asDict()}
        for k, score in scores.items()
    ]
    schema = (
        "k INT, n_test_tokens BIGINT, perplexity DOUBLE, one_topic_perplexity DOUBLE, "
        "is_best BOOLEAN"
    )
    return create_local_df(spark, rows, schema)


def prior_sweep(
    spark: SparkSession,
    data_dir: str,
    doc_concentrations: Sequence[float] = (1.1, 3.5),
    topic_concentrations: Sequence[float] = (1.1, 2.0),
) -> DataFrame:
    """Return the mean log-likelihood and dominant topic share for each pair of EM priors."""
    corpus = inputs.build_abstract_corpus(spark, data_dir).require_terms()

    def evaluate_priors(priors: tuple[float, float]) -> dict[str, Any]:
        params = dict(zip(("doc_concentration", "topic_concentration"), priors))
        lda = replace(DEFAULT_EM, **params)
        documents = fit_topics(corpus, lda).trainer.documents(["n_tokens"])
        pseudocount = lda.doc_prior - 1
        top_share = (array_max("topic_counts") + pseudocount) / (
            col("n_tokens") + lda.k * pseudocount
        )
        metrics = documents.agg(
            avg("log_likelihood").alias("avg_log_likelihood"),
            avg(top_share).alias("mean_top_share"),
        )
        return {**params, "n_docs": corpus.n_docs, **metrics.first().asDict()}

    with cached(corpus.vectors):
        rows = run_concurrently(
            spark, evaluate_priors, product(doc_concentrations, topic_concentrations)
        )
    schema = (
        "doc_concentration DOUBLE, topic_concentration DOUBLE, n_docs BIGINT, "
        "avg_log_likelihood DOUBLE, mean_top_share DOUBLE"
    )
    return create_local_df(spark, rows, schema)


def _fit_each(corpus: Corpus, settings: Sequence[LdaSettings]) -> list[TopicModel]:
    with cached(corpus.vectors) as vectors:
        fits = run_concurrently(
            vectors.sparkSession, lambda lda: fit_topics(corpus, lda), settings
        )
    return [fit.model for fit in fits]


def match_em_online_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the abstracts' EM and online topics pairwise and flag each EM topic's best match."""
    corpus = inputs.build_abstract_corpus(spark, data_dir)
    # EM converges more slowly, so use more iterations and a prior that allows sparser mixtures.
    em_settings = replace(DEFAULT_EM, max_iterations=20, doc_concentration=1.1)
    em_model, online_model = _fit_each(corpus, [em_settings, WELL_SEPARATED_LDA])
    similarity_window = Window.partitionBy("em_topic").orderBy(
        desc("cosine"), "online_topic"
    )
    return (
        topic_cosines(em_model, online_model)
        .toDF("em_topic", "online_topic", "cosine")
        .join(em_model.top_terms().toDF("em_topic", "em_terms"), "em_topic")
        .join(
            online_model.top_terms().toDF("online_topic", "online_terms"),
            "online_topic",
        )
        .select(
            "em_topic",
            "online_topic",
            "em_terms",
            "online_terms",
            size(array_intersect("em_terms", "online_terms")).alias("n_shared"),
            "cosine",
            (row_number().over(similarity_window) == 1).alias("is_best"),
        )
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the default article topics by coherence (document co-occurrence of their top terms)."""
    corpus = inputs.build_article_corpus(spark, data_dir)
    model = fit_topics(corpus, DEFAULT_EM).model
    # An unpartitioned window is safe here: there is only one row per topic.
    rank = row_number().over(Window.orderBy(desc("coherence"), "topic"))
    return (
        model.top_terms()
        .join(coherence(model, corpus.vectors), "topic")
        .withColumns({"rank": rank, "n_docs": lit(corpus.n_docs).cast("bigint")})
    )


def topic_stability(spark: SparkSession, data_dir: str, n_refits: int = 3) -> DataFrame:
    """Measure the stability of the abstracts' topics across random seeds.

    Refit the model with different seeds and report, for each topic, the mean and minimum cosine
    similarity to its best match in each refit.
    """
    corpus = inputs.build_abstract_corpus(spark, data_dir)
    seeds = range(WELL_SEPARATED_LDA.seed, WELL_SEPARATED_LDA.seed + n_refits + 1)
    model, *refits = _fit_each(
        corpus, [replace(WELL_SEPARATED_LDA, seed=seed) for seed in seeds]
    )
    similarities = [
        topic_cosines(model, refit).withColumn("refit", lit(refit_id))
        for refit_id, refit in enumerate(refits)
    ]
    stability = (
        reduce(DataFrame.union, similarities)
        .groupBy(col("first_topic").alias("topic"), "refit")
        .agg(F.max("cosine").alias("closest"))
        .groupBy("topic")
        .agg(avg("closest").alias("mean_cosine"), F.min("closest").alias("min_cosine"))
    )
    return model.top_terms().join(stability, "topic")


def distinctive_topic_terms(
    spark: SparkSession, data_dir: str, weight_share: float = 0.6
) -> DataFrame:
    """Return the top ten terms of each article topic, ranked by relevance.

    Ranking by weight alone puts common terms at the top of many topics. ``relevance`` combines
    log weight and log ``lift``, the weight over the term's corpus probability (Sievert and Shirley).
    """
    corpus = inputs.build_article_corpus(spark, data_dir)
    model = fit_topics(corpus, WELL_SEPARATED_LDA).model
    relevance = weight_share * log("weight") + (1 - weight_share) * log("lift")
    scored_terms = (
        model.export(model.term_weights)
        .withColumn("lift", col("weight") * corpus.n_tokens / col("tf"))
        .withColumn("relevance", relevance)
    )
    top_terms = top_per_group(
        scored_terms, ["topic"], [desc("relevance"), "term"], TOP_TERMS
    )
    return top_terms.select("topic", "rank", "term", "weight", "lift", "relevance")
