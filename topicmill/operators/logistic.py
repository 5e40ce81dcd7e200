"""Multinomial logistic regression for predicting codes, using MLlib."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from topicmill.functions.arrays import argmax, with_pushdown_barrier
from topicmill.operators.codes import code_array, distinct_codes
from topicmill.operators.vectors import vectorizer
from topicmill.operators.vocabulary import Vocabulary
from topicmill.sources.scratch import cached, scratch_folder

log = logging.getLogger(__name__)

# Far more iterations than a fit needs to converge. Reaching the limit logs a warning.
MAX_ITERATIONS = 1000
CONVERGENCE_TOLERANCE = 1e-3
# The L2 penalty corresponds to a Gaussian prior with this variance, so it weakens with more data.
PRIOR_VARIANCE = 5.0
_MIN_DOCS_PER_TASK = 2500


@dataclass(frozen=True)
class LogisticClassifier:
    """A logistic regression classifier over ``codes``, which are sorted by code point.

    ``model`` includes the training summary, and ``scorer`` is the same model in a form that can be
    serialized to executors. Both are ``None`` if there are fewer than two codes.
    """

    codes: list[str]
    model: LogisticRegressionModel | None
    scorer: LogisticRegressionModel | None

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with per-code ``probabilities`` and the ``predicted`` code.

        The result is empty if the classifier had no training documents.
        """
        passthrough_cols = [name for name in features_df.columns if name != "features"]
        if self.model is None:
            constant_probabilities = lit([1.0]).alias("probabilities")
            scored_df = features_df.where(lit(bool(self.codes))).select(
                *passthrough_cols, constant_probabilities
            )
        else:
            probs = with_pushdown_barrier(vector_to_array(col("probability")))
            scored_df = self.scorer.transform(features_df).select(
                *passthrough_cols, probs.alias("probabilities")
            )
        return scored_df.withColumn(
            "predicted", code_array(self.codes)[argmax("probabilities")]
        )


def train_logistic(
    features_df: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> LogisticClassifier:
    """Train on rows with a non-null ``code``. Their ``features`` should be L2-normalized."""
    with cached(
        features_df.where(col("code").isNotNull()).select("code", "features")
    ) as train_df:
        codes = distinct_codes(train_df)
        if len(codes) < 2:
            return LogisticClassifier(codes, None, None)
        label = array_position(code_array(codes), col("code")) - 1.0
        n_docs = train_df.count()
        n_tasks = math.ceil(n_docs / _MIN_DOCS_PER_TASK)
        labelled_df = train_df.withColumn("label", label).coalesce(n_tasks)
        estimator = LogisticRegression(
            family="multinomial",
            standardization=False,
            regParam=1 / (PRIOR_VARIANCE * n_docs),
            maxIter=max_iterations,
            tol=CONVERGENCE_TOLERANCE,
        )
        model = estimator.fit(labelled_df)
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "logistic regression did not converge in %d iterations", max_iterations
        )
    scorer = (
        _without_summary(features_df.sparkSession, model) if len(codes) == 2 else model
    )
    return LogisticClassifier(codes, model, scorer)


def _without_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to get a copy without its training summary.

    A binary model's summary references the Spark session, which cannot be serialized to executors.
    """
    folder = scratch_folder(spark)
    model.save(f"{folder.path}/model")
    reloaded = LogisticRegressionModel.load(f"{folder.path}/model")
    folder.remove()
    return reloaded


def with_tf_idf(
    tokenized_df: DataFrame, vocabulary: Vocabulary, n_docs: int
) -> DataFrame:
    """Replace ``terms`` with L2-normalized TF-IDF ``features``."""
    if vocabulary.size == 0:
        return tokenized_df.drop("terms").withColumn(
            "features", array_to_vector(lit([0.0]))
        )
    count_vectorizer = vectorizer(vocabulary).setOutputCol("raw_counts")
    idf = Vectors.dense(np.log((n_docs + 1) / (vocabulary.local["df"].to_numpy() + 1)))
    idf_scaler = ElementwiseProduct(
        scalingVec=idf, inputCol="raw_counts", outputCol="weighted"
    )
    normalizer = Normalizer(inputCol="weighted", outputCol="features")
    features_df = PipelineModel([count_vectorizer, idf_scaler, normalizer]).transform(
        tokenized_df
    )
    return features_df.drop("terms", "raw_counts", "weighted")
