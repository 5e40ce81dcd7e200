"""Multinomial naive Bayes with add-one smoothing of both terms and priors.

Training is a single aggregation of terms by code, which also produces the vocabulary. Each
document is therefore read once, and no vectors are materialized.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    count,
    element_at,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    struct,
    transform,
    unwrap_udt,
    when,
)

from topicmill.functions.arrays import array_sum, with_pushdown_barrier
from topicmill.operators.arrow import to_list_array
from topicmill.operators.bounded import collect_bounded, fits_in_memory, lookup_join
from topicmill.operators.codes import code_array
from topicmill.operators.terms import count_terms_by, drop_missing_text, with_terms
from topicmill.operators.vectors import count_vectors, explode_vectors, vectorizer
from topicmill.operators.vocabulary import Vocabulary, build_vocabulary
from topicmill.session import run_concurrently
from topicmill.settings import COMPACT_VOCABULARY, VocabularyLimits
from topicmill.sources import filesystem
from topicmill.sources.scratch import materialize
from topicmill.sources.sinks import write_tables

# Scores within this margin of the maximum are tied; ties are broken by choosing the smallest code.
TIE_MARGIN = 1e-9
# Up to this many codes, documents are scored against every code map-side, without a shuffle.
MAX_BROADCAST_CODES = 1000


@dataclass(frozen=True)
class NaiveBayesClassifier:
    """A trained naive Bayes classifier that supports any number of codes and terms.

    Attributes:
        codes: ``code, n_docs``, with ``n_codes`` rows whose ``n_docs`` sum to ``n_train``.
        counts: ``term_id, code, tf`` for each observed pair of vocabulary term and code.
    """

    codes: DataFrame
    counts: DataFrame
    vocabulary: Vocabulary
    n_codes: int
    n_train: int
    extra_stopwords: frozenset[str] = frozenset()

    def classify(self, documents_df: DataFrame) -> DataFrame:
        """Replace raw ``text`` with ``predicted, probability, n_known``."""
        return self.predict(
            with_terms(drop_missing_text(documents_df), self.extra_stopwords)
        )

    def predict(self, tokenized_df: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``predicted, probability, n_known``.

        Documents with no in-vocabulary terms are classified by the priors alone. The result is
        empty if the classifier had no training documents.
        """
        passthrough_cols = [name for name in tokenized_df.columns if name != "terms"]
        n_cells = self.n_codes * self.vocabulary.size
        can_broadcast = self.n_codes <= MAX_BROADCAST_CODES and fits_in_memory(n_cells)
        if can_broadcast and n_cells and self.vocabulary.local is not None:
            return self._predict_in_place(tokenized_df, passthrough_cols)
        return self._predict_by_join(tokenized_df, passthrough_cols)

    @cached_property
    def code_sizes(self) -> dict[str, int]:
        """Training document counts for up to ``MAX_BROADCAST_CODES`` codes, in code point order."""
        return dict(sorted(collect_bounded(self.codes, MAX_BROADCAST_CODES, "codes")))

    def _predict_in_place(
        self, tokenized_df: DataFrame, passthrough_cols: list[str]
    ) -> DataFrame:
        scored_df = self._mllib_model.transform(
            vectorizer(self.vocabulary).transform(tokenized_df)
        )
        n_known = array_sum(unwrap_udt("features")["values"]).cast("bigint")
        scores = with_pushdown_barrier(vector_to_array(col("rawPrediction")))
        gaps = transform("scores", lambda score: score - array_max("scores"))
        is_best = transform("gaps", lambda gap: gap >= -TIE_MARGIN)
        best_position = array_position(is_best, True).cast("int")
        probability = exp(element_at("gaps", best_position)) / array_sum(
            transform("gaps", exp)
        )
        scored_df = scored_df.withColumn("n_known", n_known).withColumn(
            "scores", scores
        )
        return scored_df.withColumn("gaps", gaps).select(
            *passthrough_cols,
            element_at(code_array(self.code_sizes), best_position).alias("predicted"),
            probability.alias("probability"),
            "n_known",
        )

    @cached_property
    def _mllib_model(self) -> NaiveBayesModel:
        """An equivalent MLlib model, fitted to each code's mean vector weighted by document count."""
        counts = self.counts.toArrow()
        doc_counts = np.array(list(self.code_sizes.values()))
        labels = pc.index_in(counts["code"], pa.array(self.code_sizes)).to_numpy()
        means = np.zeros((self.n_codes, self.vocabulary.size))
        means[labels, counts["term_id"].to_numpy()] = (
            counts["tf"].to_numpy() / doc_counts[labels]
        )
        means_table = pa.table(
            {
                "label": np.arange(len(doc_counts)),
                "size": doc_counts,
                "mean": to_list_array(means),
            }
        )
        means_df = self.codes.sparkSession.createDataFrame(means_table).coalesce(1)
        features_df = means_df.withColumn("features", array_to_vector(col("mean")))
        disabled_outputs = {"predictionCol": "", "probabilityCol": ""}
        return NaiveBayes(smoothing=1.0, weightCol="size", **disabled_outputs).fit(
            features_df
        )

    def _predict_by_join(
        self, tokenized_df: DataFrame, passthrough_cols: list[str]
    ) -> DataFrame:
        """Predict by joining each document only to the codes it shares a term with.

        The score of any other code depends only on the document's length. A candidate's ``mass``
        is its contribution to the normalizing constant, as a multiple of its own probability.
        """
        vectors = count_vectors(tokenized_df, self.vocabulary).withColumnRenamed(
            "n_tokens", "n_known"
        )
        vectors = materialize(vectors, "vectors")
        doc_cols = [*passthrough_cols, "n_known"]
        salt_key = struct(*passthrough_cols)
        totals_df = self.counts.groupBy("code").agg(F.sum("tf").alias("code_tokens"))
        codes_df = self.codes.join(totals_df, "code", "left").fillna(0, ["code_tokens"])
        codes_df = materialize(
            codes_df.toDF("predicted", "code_docs", "code_tokens"), "codes"
        )
        counts_df = self.counts.withColumnRenamed("code", "predicted")
        weights_df = lookup_join(
            counts_df, codes_df, ["predicted"], spread_by="term_id"
        )

        term_score = F.sum(col("n") * log1p("tf"))
        matched_df = (
            lookup_join(
                explode_vectors(vectors, doc_cols), weights_df, ["term_id"], salt_key
            )
            .groupBy(*doc_cols, *codes_df.columns)
            .agg(
                (self._baseline() + term_score).alias("score"),
                (-expm1(-term_score)).alias("mass"),
            )
            .drop("code_docs", "code_tokens")
        )
        best_by_length_df = self._best_without_evidence(codes_df, vectors)
        baseline_df = lookup_join(
            vectors.select(doc_cols), best_by_length_df, ["n_known"], salt_key
        )
        gap = col("gap")
        doc_window = Window.partitionBy(*doc_cols)
        best_candidate = F.min(when(gap >= -TIE_MARGIN, struct("predicted", gap)))
        probability = exp(best_candidate["gap"]) / F.sum(col("mass") * exp(gap))
        return (
            matched_df.unionByName(baseline_df)
            .withColumn("gap", col("score") - F.max("score").over(doc_window))
            .groupBy(*doc_cols)
            .agg(
                best_candidate["predicted"].alias("predicted"),
                probability.alias("probability"),
            )
            .select(*passthrough_cols, "predicted", "probability", "n_known")
        )

    def _baseline(self) -> Column:
        """Return a code's log score, up to a constant, for a document with no matching terms."""
        denominator = greatest(col("code_tokens") + self.vocabulary.size, lit(1))
        return log1p("code_docs") - col("n_known") * log(denominator)

    def _best_without_evidence(
        self, codes_df: DataFrame, vectors: DataFrame
    ) -> DataFrame:
        """Return the codes with the highest baseline score for each document length.

        The returned codes share the baseline probability mass of all codes. Codes with equal
        document and token counts are grouped, and the longest document bounds the number of
        distinct lengths.
        """
        grouped_by_size = codes_df.groupBy("code_docs", "code_tokens")
        size_groups_df = grouped_by_size.agg(
            F.min("predicted").alias("predicted"), count("*").alias("n_codes")
        )
        gap = col("gap")
        length_window = Window.partitionBy("n_known")
        is_best = gap >= -TIE_MARGIN
        total_mass = F.sum(col("n_codes") * exp(gap)).over(length_window)
        return (
            size_groups_df.withColumn(
                "lengths", vectors.agg(collect_set("n_known")).scalar()
            )
            .withColumn("n_known", explode("lengths"))
            .select("n_known", "predicted", "n_codes", self._baseline().alias("score"))
            .withColumn("gap", col("score") - F.max("score").over(length_window))
            .withColumn(
                "mass", total_mass / F.sum(when(is_best, exp(gap))).over(length_window)
            )
            .where(is_best)
            .select("n_known", "predicted", "score", "mass")
        )

    def save(self, folder: str) -> None:
        """Write the classifier with its vocabulary and stop words to a folder."""
        manifest = {
            "n_codes": self.n_codes,
            "n_train": self.n_train,
            "vocab_size": self.vocabulary.size,
            "extra_stopwords": sorted(self.extra_stopwords),
        }
        tables = {
            "terms": self.vocabulary.table,
            "codes": self.codes,
            "counts": self.counts,
        }
        write_tables(tables, folder, manifest=manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NaiveBayesClassifier:
        """Load a classifier written by ``save``."""
        manifest = filesystem.require_manifest(spark, folder, "n_codes", "classifier")
        return cls(
            spark.read.schema("code STRING, n_docs BIGINT").parquet(f"{folder}/codes"),
            spark.read.schema("term_id INT, code STRING, tf BIGINT").parquet(
                f"{folder}/counts"
            ),
            Vocabulary.load(spark, folder),
            manifest["n_codes"],
            manifest["n_train"],
            frozenset(manifest["extra_stopwords"]),
        )


def train_naive_bayes(
    documents_df: DataFrame,
    limits: VocabularyLimits = COMPACT_VOCABULARY,
    extra_stopwords: Iterable[str] = (),
) -> NaiveBayesClassifier:
    """Train a classifier on documents whose ``code`` and ``text`` are both non-null."""
    stopwords = frozenset(extra_stopwords)
    tokenized_df = with_terms(documents_df.select("code", "text").dropna(), stopwords)
    return train_on_terms(tokenized_df, limits, stopwords)


def train_on_terms(
    tokenized_df: DataFrame,
    limits: VocabularyLimits,
    extra_stopwords: frozenset[str] = frozenset(),
) -> NaiveBayesClassifier:
    """Train a classifier on labelled documents that are already tokenized."""
    return _build_from_counts(
        *count_terms_by(tokenized_df, ["code"]), limits, extra_stopwords
    )


def _build_from_counts(
    term_stats_df: DataFrame,
    codes_df: DataFrame,
    limits: VocabularyLimits,
    extra_stopwords: frozenset[str] = frozenset(),
) -> NaiveBayesClassifier:
    n_codes, n_train = (
        n or 0 for n in codes_df.agg(count("*"), F.sum("n_docs")).first()
    )
    vocabulary = build_vocabulary(
        _sum_by(term_stats_df, ["term"], "tf", "df"), n_train, limits
    )
    in_vocab_df = term_stats_df.join(vocabulary.lookup("term", "term_id"), "term")
    counts_df = in_vocab_df.select("term_id", "code", "tf")
    return NaiveBayesClassifier(
        codes_df, counts_df, vocabulary, n_codes, n_train, extra_stopwords
    )


def _sum_by(df: DataFrame, group_cols: list[str], *sum_cols: str) -> DataFrame:
    return df.groupBy(group_cols).agg(*(F.sum(name).alias(name) for name in sum_cols))


def cross_validate(
    tokenized_df: DataFrame, n_folds: int, limits: VocabularyLimits
) -> DataFrame:
    """Return out-of-fold predictions for labelled documents with a ``fold`` column.

    Terms are counted once, grouped by fold, and each classifier sums the counts of its training
    folds. The documents are read again for prediction, so they should be cached.
    """
    term_stats_df, doc_counts_df = count_terms_by(tokenized_df, ["fold", "code"])

    def predict_fold(fold: int) -> DataFrame:
        is_train = col("fold") != fold
        train_stats_df = _sum_by(
            term_stats_df.where(is_train), ["code", "term"], "tf", "df"
        )
        codes_df = _sum_by(doc_counts_df.where(is_train), ["code"], "n_docs")
        return _build_from_counts(train_stats_df, codes_df, limits).predict(
            tokenized_df.where(~is_train)
        )

    fold_predictions = run_concurrently(
        tokenized_df.sparkSession, predict_fold, range(n_folds)
    )
    return reduce(DataFrame.unionByName, fold_predictions)
