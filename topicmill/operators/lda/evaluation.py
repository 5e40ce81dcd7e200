"""Quality and similarity metrics for fitted topic models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_list,
    count,
    exp,
    flatten,
    from_json,
    lit,
    ln,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from topicmill.functions.arrays import array_sum, with_pushdown_barrier
from topicmill.operators.bounded import create_local_df
from topicmill.operators.lda.model import TOP_TERMS, TopicModel


def coherence(model: TopicModel, vectors: DataFrame) -> DataFrame:
    """Return ``topic, coherence``, based on top-term co-occurrence (Mimno et al., 2011).

    For each topic, a document is reduced to the subset of top terms it contains. There are at most
    2 ** TOP_TERMS subsets, and their counts give the co-document frequency of every term pair.
    """
    top_terms_pdf = model.term_weights.leaders(TOP_TERMS).toArrow().to_pandas()
    ids_by_topic = top_terms_pdf.sort_values("rank").groupby("topic").term_id.agg(list)
    top_ids = from_json(lit(ids_by_topic.to_json(orient="values")), "ARRAY<ARRAY<INT>>")
    doc_top_ids = with_pushdown_barrier(array_intersect("term_ids", flatten(top_ids)))
    subsets = transform(top_ids, lambda ids: array_intersect(ids, "own_top_ids"))
    subset_counts = (
        vectors.select(doc_top_ids.alias("own_top_ids"))
        .select(posexplode(subsets).alias("topic", "held"))
        .groupBy("topic", "held")
        .agg(count("*").alias("n"))
        .groupBy("topic")
        .agg(collect_list(struct("held", "n")).alias("subsets"))
    )

    def co_doc_freq(term_a: Column, term_b: Column) -> Column:
        def count_matching_docs(subset: Column) -> Column:
            has_both = array_contains(subset.held, term_a) & array_contains(
                subset.held, term_b
            )
            return when(has_both, subset.n).otherwise(0)

        return array_sum(transform("subsets", count_matching_docs))

    def score_term_pairs(term: Column, index: Column) -> Column:
        lower_ranked = F.slice(top_ids[col("topic")], index + 2, TOP_TERMS)
        ratios = transform(
            lower_ranked,
            lambda other: (co_doc_freq(term, other) + 1) / co_doc_freq(term, term),
        )
        return array_sum(transform(ratios, ln))

    score = array_sum(transform(top_ids[col("topic")], score_term_pairs))
    return subset_counts.select("topic", score.alias("coherence"))


def topic_cosines(first_model: TopicModel, second_model: TopicModel) -> DataFrame:
    """Return ``first_topic, second_topic, cosine`` for two models that share a vocabulary."""
    left = first_model.term_weights
    right = second_model.term_weights
    norms = [np.sqrt(matrix.apply(np.square).totals) for matrix in (left, right)]

    def dot_products(topic: int) -> np.ndarray:
        return left.apply(lambda x, y: x[:, [topic]] * y, right).totals

    cosines = np.array([dot_products(topic) for topic in range(left.width)]) / np.outer(
        *norms
    )
    rows = [
        {
            "first_topic": first_topic,
            "second_topic": second_topic,
            "cosine": min(cosine, 1.0),
        }
        for (first_topic, second_topic), cosine in np.ndenumerate(cosines)
    ]
    return create_local_df(
        left.spark, rows, "first_topic INT, second_topic INT, cosine DOUBLE"
    )


def perplexity(model: TopicModel, vectors: DataFrame) -> float | None:
    """Return ``exp`` of the negative log-likelihood per token, or None if there are no tokens."""
    mean_log_likelihood = try_divide(F.sum("log_likelihood"), F.sum("n_tokens"))
    return model.with_log_likelihood(vectors).agg(exp(-mean_log_likelihood)).first()[0]
