"""Sparse count vectors.

A vector table has the parallel arrays ``term_ids`` (ascending) and ``counts``, plus ``n_tokens``
(the sum of the counts) and ``n_unknown`` (the number of out-of-vocabulary tokens).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    get,
    ifnull,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
)

from topicmill.errors import TooManyRows
from topicmill.functions.arrays import array_sum, with_pushdown_barrier
from topicmill.operators.bounded import lookup_join
from topicmill.operators.vocabulary import Vocabulary


def count_vectors(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``terms`` with a count vector, which is empty if no term is in the vocabulary.

    A vocabulary small enough to broadcast is applied map-side; a larger one is joined.
    """
    if vocabulary.local is None or vocabulary.size == 0:
        return count_vectors_by_join(
            documents, vocabulary.table.select("term", "term_id")
        )
    vectorized = vectorizer(vocabulary).transform(documents)
    vectors = vectorized.withColumn(
        "features", with_pushdown_barrier(unwrap_udt("features"))
    ).withColumns(
        {
            "n_terms": size("terms"),
            "term_ids": col("features.indices"),
            "counts": col("features.values").cast("array<bigint>"),
        }
    )
    return _with_totals(vectors.drop("features", "terms"))


def vectorizer(vocabulary: Vocabulary) -> CountVectorizerModel:
    """Build an MLlib stage that maps ``terms`` to ``features`` using this vocabulary's ids."""
    if vocabulary.local is None:
        raise TooManyRows(f"MLlib features cannot have {vocabulary.size} terms")
    # from_vocabulary() would make a JVM call per term. Terms have no spaces, so pass one string.
    jvm = vocabulary.table.sparkSession._jvm
    joined_terms = " ".join(vocabulary.local["term"].to_pylist())
    java_terms = jvm.java.util.regex.Pattern.compile(" ").split(joined_terms)
    model = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
    return model.setInputCol("terms").setOutputCol("features")


def count_vectors_by_join(documents: DataFrame, term_ids: DataFrame) -> DataFrame:
    """Build count vectors by joining a ``term_id`` lookup keyed by ``term`` and any group columns.

    Terms are counted within each document first, so the join has one row per document and term.
    """
    join_keys = [name for name in term_ids.columns if name != "term_id"]
    passthrough_cols = [name for name in documents.columns if name != "terms"]
    # Run-length encode each document's sorted terms: a run's length is that term's count.
    positions = transform("terms", lambda _, position: position + 1)
    run_ends = F.filter(
        positions, lambda end: ~get("terms", end).eqNullSafe(get("terms", end - 1))
    )
    run_length = col("end") - ifnull(get("ends", col("run") - 1), lit(0))
    term_counts = (
        documents.withColumn("terms", with_pushdown_barrier(sort_array("terms")))
        .withColumns({"n_terms": size("terms"), "ends": run_ends})
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .withColumns(
            {"term": get("terms", col("end") - 1), "n": run_length.cast("bigint")}
        )
        .select(*passthrough_cols, "n_terms", "term", "n")
    )
    matched_entry = when(col("term_id").isNotNull(), struct("term_id", "n"))
    vectors = (
        lookup_join(term_counts, term_ids, join_keys, struct(*passthrough_cols), "left")
        .groupBy(*passthrough_cols, "n_terms")
        .agg(sort_array(collect_list(matched_entry)).alias("entries"))
        .withColumns({"term_ids": col("entries.term_id"), "counts": col("entries.n")})
    )
    return _with_totals(vectors.drop("entries"))


def _with_totals(vectors: DataFrame) -> DataFrame:
    with_token_count = vectors.withColumn("n_tokens", array_sum("counts", "bigint"))
    return with_token_count.withColumn(
        "n_unknown", col("n_terms") - col("n_tokens")
    ).drop("n_terms")


def explode_vectors(
    vectors: DataFrame, passthrough_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode vectors to long format: one ``term_id, n`` row per distinct term in each document."""
    return vectors.select(*passthrough_cols, inline(zipped_entries()))


def zipped_entries() -> Column:
    """Zip a vector into one array of ``term_id, n`` structs."""
    return arrays_zip(col("term_ids").alias("term_id"), col("counts").alias("n"))


def count_active_terms() -> Column:
    """Count the distinct vocabulary terms in a vector."""
    return size("term_ids").cast("bigint")
